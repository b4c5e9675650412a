"""Edge values of the column parsers, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelflake.functions import parsing as P

CASES = {
    "derive_scrape_date": (
        lambda c: P.derive_scrape_date(c),
        [
            ("2025-07-19 03:47:20", dt.date(2025, 7, 19)),
            ("19-07-2025 03:47:20", None),
            ("not a date", None),
            ("2025-7-9 3:47:20", None),
            ("2025-02-30 10:00:00", None),
            (None, None),
        ],
    ),
    "parse_review_count": (
        lambda c: P.parse_review_count(c),
        [("4,22,091", 422091), ("12,345", 12345), ("12.9", 12), ("(1.2K)", None), (None, 0), ("", None), ("99999999999", None)],
    ),
    "parse_sales_count": (
        lambda c: P.parse_sales_count(c),
        [
            ("400+ bought in past month", 400),
            ("2K+ bought", 2000),
            ("2.5K+", 2000),
            ("3k+", 3),
            ("1,000+", 1),
            ("over 50", 50),
            ("M.R.P:", None),
            (None, 0),
        ],
    ),
    "parse_sales_count_exact": (
        lambda c: P.parse_sales_count_exact(c),
        [
            ("400+ bought", 400),
            ("2K+ bought", 2000),
            ("2.5K+", 2500),
            ("3k+", 3000),
            ("1,000+", 1),
            ("over 50", 0),
            ("M.R.P:", 0),
            (None, 0),
        ],
    ),
    "parse_money": (
        lambda c: P.parse_money(c),
        [
            ("1,03,490", 103490.0),
            ("₹6.84", 6.84),
            ("-5", 5.0),
            ("Rs. 499", 0.499),
            ("1.2.3", None),
            ("free", None),
            ("â‚¹999", 999.0),
            ("₹1,299", 1299.0),
            (None, None),
        ],
    ),
    "short_name": (
        lambda c: P.short_name(c),
        [("a b c d e", "a b c d e"), ("a b c d e f", "a b c d e"), ("a  b c d e f", "a  b c d"), ("a\tb c", "a\tb c")],
    ),
    "repair_rupee": (lambda c: P.repair_rupee(c), [("â‚¹999", "₹999"), ("₹5", "₹5"), ("x", "x")]),
    "standardize_null": (
        lambda c: P.standardize_null(c),
        [("null", None), ("NULL", "NULL"), ("null pointer", "null pointer"), (" null", " null"), ("", "")],
    ),
}


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


@pytest.mark.parametrize("name", sorted(CASES))
def test_single_column_parsers(spark, ansi, name):
    fn, cases = CASES[name]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = {r["i"]: r["out"] for r in df.select("i", fn(F.col("v")).alias("out")).collect()}
    for i, (raw, want) in enumerate(cases):
        assert got[i] == pytest.approx(want) if isinstance(want, float) else got[i] == want, (raw, got[i], want)


def test_star_map(spark, ansi):
    cases = [
        ("{5: '61%', 4: '20%'}", "61%"),
        ("{'5': '20%'}", "20%"),
        ("{4: '1%'}", None),
        ("{5:", None),
        ("[1]", None),
        (None, None),
        ("{5: 'null'}", "null"),
    ]
    df = spark.createDataFrame(cases, "s string, want string")
    got = df.select(P.star_value(P.parse_star_map("s"), 5).alias("g"), "want").collect()
    assert [r["g"] for r in got] == [r["want"] for r in got]


def test_rating_and_star_percent(spark, ansi):
    rows = [
        ("4.3 out of 5", 9, 4.3),
        ("4.25", 9, 4.3),
        ("4.35", 9, 4.4),
        ("unrated", 0, None),
        (None, 0, 0.0),
        (None, 9, None),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "t string, r int, want double")
    got = df.select(P.parse_rating("t", "r").alias("g"), "want").collect()
    assert [r["g"] for r in got] == [r["want"] for r in got]
    pct = [("61%", 9, 61.0), ("61%", 0, 61.0), (None, 0, 0.0), (None, 9, None), ("x%", 9, None)]
    df = spark.createDataFrame(pct, "v string, r int, want double")
    got = df.select(P.parse_star_percent("v", "r").alias("g"), "want").collect()
    assert [r["g"] for r in got] == [r["want"] for r in got]


def test_discount_metrics(spark, ansi):
    rows = [(100.0, 80.0, 20.0, 0.2), (50.0, 100.0, -50.0, -1.0), (0.0, 10.0, -10.0, None)]
    df = spark.createDataFrame(rows, "m double, p double, a double, r double")
    got = df.select(P.discount_amount("m", "p").alias("a"), P.discount_ratio("m", "p").alias("r")).collect()
    assert [(g["a"], g["r"]) for g in got] == [(r[2], r[3]) for r in rows]
