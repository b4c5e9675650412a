"""Stored dimensions, summaries and product keys against plain versions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from shelflake.operators import column_summaries, price_periods
from shelflake.session import new_run_dir

PRICES = "Product_Category string, Product_Name string, Scrape_Date date, price double"


def day(k):
    return dt.date(2025, 1, 1) + dt.timedelta(days=k)


@pytest.fixture(scope="module")
def prices():
    draw = random.Random(3)
    products = [(category, f"p{k}") for k in range(12) for category in ("TVs", None, "tvs")]
    return [(*product, day(k * 9), float(draw.choice([5, 5, 7, 9]))) for product in products for k in range(14) if draw.random() < 0.6]


def plain_periods(rows):
    found = set()
    for product, mine in groupby(sorted(rows, key=lambda r: (str(r[:2]), r[2])), key=lambda r: r[:2]):
        runs = [(price, [r[2] for r in run]) for price, run in groupby(mine, key=lambda r: r[3])]
        ends = [*(dates[0] for _, dates in runs[1:]), None]
        found |= {(*product, dates[0], end, dates[-1], price, end is None) for (price, dates), end in zip(runs, ends)}
    return found


def test_periods_do_not_depend_on_the_order_of_dates(spark, prices):
    path = new_run_dir(spark, "test-periods")
    dates = sorted({row[2] for row in prices})
    random.Random(5).shuffle(dates)
    for batch in ([*dates[:5]], [dates[5]], [dates[2], dates[6]], dates[7:], [dates[0]]):
        price_periods.update_periods(spark, path, spark.createDataFrame([r for r in prices if r[2] in batch], PRICES), folders=3)
    found = price_periods.read_periods(spark, path).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_periods(prices)

    # A date that comes again with other rows replaces what was known of it.
    again = [("TVs", "only", dates[3], 1.0)]
    price_periods.update_periods(spark, path, spark.createDataFrame(again, PRICES), folders=3)
    want = plain_periods([r for r in prices if r[2] != dates[3]] + again)
    assert set(map(tuple, price_periods.read_periods(spark, path).collect())) == want
    price_periods.update_periods(spark, path, spark.createDataFrame([], PRICES), folders=3)
    assert set(map(tuple, price_periods.read_periods(spark, path).collect())) == want


def test_a_product_that_is_gone_leaves_no_rows(spark):
    path = new_run_dir(spark, "test-periods")
    for name in ("a", "b"):
        price_periods.update_periods(spark, path, spark.createDataFrame([("c", name, day(0), 1.0)], PRICES), folders=64)
    assert [row["Product_Name"] for row in price_periods.read_periods(spark, path).collect()] == ["b"]


def test_price_book_keeps_the_last_known_price(spark, prices):
    ends = {}
    for category, _, date, _ in prices:
        ends.setdefault(category, {}).setdefault((date.year, date.month), []).append(date)
    want = set()
    for category, name in {row[:2] for row in prices}:
        mine = {r[2]: r[3] for r in prices if r[:2] == (category, name)}
        for end in map(max, ends[category].values()):
            if known := [date for date in mine if date <= end]:
                want.add((category, name, end, mine[max(known)], max(known), (end - max(known)).days))
    assert set(map(tuple, price_periods.price_book(spark.createDataFrame(prices, PRICES)).collect())) == want


def test_monthly_profile_from_daily_summaries(spark):
    draw = random.Random(6)
    rows = [(day(k % 45), draw.choice([None, 1.5, 2.0, draw.random() * 1000]), None, draw.choice([None, "a", "A", "b"])) for k in range(3000)]
    rows.append((day(100), 4.0, None, "x"))
    path = new_run_dir(spark, "test-summaries")
    frame = spark.createDataFrame(rows, "scrape_date date, price double, unknown int, name string")
    for later in (True, False, True):  # the last one comes again
        column_summaries.renew_summaries(spark, path, frame.where((F.dayofmonth("scrape_date") > 10) == later))
    found = {(r["month"], r["column_name"]): r for r in column_summaries.monthly_profile(spark, path).collect()}
    assert len(found) == 3 * len({row[0].replace(day=1) for row in rows})
    for (month, name), row in found.items():
        values = [r[{"price": 1, "unknown": 2, "name": 3}[name]] for r in rows if r[0].replace(day=1) == month]
        known = sorted(v for v in values if v is not None)
        assert (row["n"], row["nulls"]) == (len(known), len(values) - len(known))
        assert abs(row["distinct_values"] - len(set(known))) <= 0.05 * len(set(known))
        if name != "price":
            assert [row[c] for c in ("mean", "stddev", "min_value", "max_value", "median")] == [None] * 5
            continue
        assert (row["min_value"], row["max_value"]) == (known[0], known[-1])
        assert row["mean"] == pytest.approx(statistics.fmean(known))
        assert row["stddev"] == (pytest.approx(statistics.stdev(known)) if len(known) > 1 else None)
        assert row["median"] in known
        assert sum(v <= row["median"] for v in known) >= 0.49 * len(known) <= sum(v >= row["median"] for v in known) + 1e-9
