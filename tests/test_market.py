"""Market figures, recommendations and text records against hand-written and brute-force results.

All listings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql.types import StringType, StructField, StructType

from shelflake import schemas
from shelflake.operators import market as M
from shelflake.operators import products as P
from shelflake.operators.product_texts import product_texts
from shelflake.plans import refresh
from shelflake.sources.lake import Lake

DAY = dt.date(2025, 1, 6)  # a Monday


def mart(spark, rows):
    """Mart rows from (category, name, days after DAY, price, list price, rating)."""
    full = [
        (name, mrp, price, mrp - price, (mrp - price) / mrp if mrp else None, 0, 10, rating, *[None] * 5, cat, "img", DAY + dt.timedelta(days))
        for cat, name, days, price, mrp, rating in rows
    ]
    return spark.createDataFrame(full, schemas.GOLD_SCHEMA)


def silver(spark, rows):
    """Silver rows from (category, title, days, price, sales, image), with a run file per day."""
    full = [
        (title, 5, image, cat, "", DAY + dt.timedelta(days), *[None] * 5, sales, 4.5, price, price, " ".join(title.split(" ")[:5]), f"data/{days:03}.csv")
        for cat, title, days, price, sales, image in rows
    ]
    return spark.createDataFrame(full, StructType([*schemas.SILVER_SCHEMA, StructField("source_file", StringType())]))


def random_products(seed):
    rnd = random.Random(seed)
    names = [f"{a} {b} {i}" for i, (a, b) in enumerate((a, b) for a in ("Acme", "Zed", "Kite") for b in ("Fan", "Lamp", "Pot"))]
    return [
        (cat, name, day, float(rnd.randint(1, 12)), 20.0, rnd.choice([None, 3.0, 4.0, 4.5]))
        for cat in ("Home", None) for name in names for day in (0, 3, 9) if rnd.random() < 0.8
    ]


def test_every_product_with_a_better_value_gets_one(spark):
    rows = random_products(1)
    at = {(c, n, DAY + dt.timedelta(d)): (p, r) for c, n, d, p, _, r in rows}
    want = {
        key for key, (price, rating) in at.items()
        if rating and any(k[0] == key[0] and k[2] == key[2] and p < price and r and r >= rating for k, (p, r) in at.items())
    }
    days = sorted({key[2] for key in at})
    got = P.recommendation_hits(mart(spark, rows)).collect()
    assert {(r[0], r[1], r[2]) for r in got} == {k for k in want if any(k[0] == o[0] and o[2] > k[2] for o in at)}
    for r in got:
        price, rating = at[(r[0], r[1], r[2])]
        assert r["next_date"] == min(d for d in days if d > r[2] and any(k[0] == r[0] and k[2] == d for k in at))
        assert r["recommended"] and all(at[(r[0], n, r[2])][0] < price and at[(r[0], n, r[2])][1] >= rating for n in r["recommended"])
        hits = sum(at.get((r[0], n, r["next_date"]), (price, 0))[0] < price for n in r["recommended"])
        assert r["hits"] == hits and abs(r["hit_rate"] - hits / len(r["recommended"])) < 1e-9


def test_rows_for_the_words_of_names_are_not_shuffled(spark):
    hits = P.recommendation_hits(mart(spark, random_products(2)))
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Exchange" not in plan[: plan.index("Generate explode")]


def test_a_cheaper_and_better_product_is_recommended_over_a_badly_rated_one(spark):
    rows = [("Fans", "Top", 0, 190.0, 200.0, 4.9), ("Fans", "Poor", 0, 180.0, 200.0, 2.0), ("Fans", "Good", 0, 170.0, 200.0, 4.5)]
    got = {(r["Product_Name"], r["recommended"]) for r in P.recommendations(mart(spark, rows)).collect()}
    assert got == {("Poor", "Good")}


def test_similar_products_are_recommended_first(spark):
    rows = [("Home", "Steel Pot", 0, 90.0, 99.0, 4.0), ("Home", "Iron Pot", 0, 80.0, 99.0, 4.0), ("Home", "Red Lamp", 0, 10.0, 99.0, 5.0)]
    got = P.recommendations(mart(spark, rows)).where("Product_Name = 'Steel Pot'").orderBy("rank").collect()
    assert [r["recommended"] for r in got] == ["Iron Pot", "Red Lamp"]


def test_index_follows_only_products_of_both_weeks(spark):
    rows = [("Home", "Pot", 0, 10.0, 20.0, 4.0), ("Home", "Old", 0, 900.0, 999.0, 4.0), ("Home", "Pot", 15, 15.0, 20.0, 4.0), ("Home", "New", 15, 1.0, 2.0, 4.0), ("Home", "Old", 22, 9.0, 20.0, 4.0)]
    got = [tuple(r)[2:] for r in M.price_index(mart(spark, rows)).orderBy("week_start").collect()]
    assert got == [(0, None, 100.0), (1, 1.5, 150.0), (0, None, 150.0)]


def test_discount_is_compared_with_earlier_prices(spark):
    rows = [("Home", "Pot", d, p, 100.0, 4.0) for d, p in ((0, 40.0), (1, 60.0), (2, 40.0), (2, 40.0))] + [("Home", "New", 2, 1.0, 2.0, 4.0), ("Home", "Gone", 0, 1.0, 2.0, 4.0)]
    assert [tuple(r) for r in M.discount_against_history(mart(spark, rows)).collect()] == [("Home", "Pot", 40.0, 0.6, 50.0, 40.0, 0.2)]


def test_revenue_counts_a_product_once_a_month(spark):
    rows = [("Home", "Pot", 0, 10.0, 100, "a"), ("Home", "Pot", 3, 8.0, 50, "a"), ("Toys", "Car", 0, 2.0, 100, "b"), ("Toys", "Bus", 40, 2.0, 0, "b")]
    got = {tuple(r) for r in M.category_revenue(silver(spark, rows)).collect()}
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert got == {("Home", jan, 1, 100, 800.0, 0.8), ("Toys", jan, 1, 100, 200.0, 0.2), ("Toys", feb, 1, 0, 0.0, None)}


def test_churn_follows_products_and_not_titles(spark):
    inline = "data:image/gif;base64,R0"
    rows = [
        ("Home", "Pot", 0, 1.0, 0, "p.jpg"), ("Home", "Lamp", 0, 1.0, 0, inline), ("Home", "Pan", 0, 1.0, 0, inline),
        ("Home", "Pot renamed", 2, 1.0, 0, "p.jpg"), ("Home", "Mug", 2, 1.0, 0, "m.jpg"), ("Toys", "Car", 1, 1.0, 0, "c.jpg"),
        ("Home", "Lamp", 5, 1.0, 0, inline),
    ]
    got = {tuple(r) for r in M.listing_churn(silver(spark, rows)).collect()}
    assert got == {
        ("data/000.csv", "Home", None, 0, 3, 0), ("data/002.csv", "Home", "data/000.csv", 1, 1, 2),
        ("data/005.csv", "Home", "data/002.csv", 0, 1, 2), ("data/001.csv", "Toys", None, 0, 1, 0),
    }


def test_text_records_state_the_newest_known_facts(spark):
    rows = [("Home", " Steel \n Pot", 0, 5.0, 10, "a"), ("Home", "Steel Pot", 2, 1200.0, None, "a"), ("Home", "Steel Pot", 2, 1300.5, None, "a"), ("Home", " \t", 2, 1.0, 1, "a")]
    [row] = product_texts(silver(spark, rows)).collect()
    assert tuple(row)[:7] == ("Home", "Steel Pot", DAY + dt.timedelta(2), 1200.0, 4.5, 5, None)
    assert row["text"] == "Steel Pot. It is sold under Home. It costs 1200 rupees. Buyers rate it 4.5 out of 5 stars. It has 5 reviews."


def test_text_records_do_not_round_prices(spark):
    rows = [("Home", name, 0, price, 0, "a") for name, price in (("A", 0.499), ("B", 12.5), ("C", 103490.0), ("D", 1e-7))]
    texts = {row["title"]: row["text"] for row in product_texts(silver(spark, rows)).collect()}
    for name, price in (("A", "0.499"), ("B", "12.5"), ("C", "103490"), ("D", "0.0000001")):
        assert f"It costs {price} rupees." in texts[name]


def test_a_refresh_can_keep_fractions_of_a_thousand_sales(spark, tmp_path):
    row = ("data/20250106_080000.csv", "Pot", "5", "4.5", "2.5K+ bought", "10", "20", None, None, "Home", "1", "2025-01-06 08:00:00")
    landed = spark.createDataFrame([row], schemas.LANDED_SCHEMA)
    listing = spark.createDataFrame([(row[0], 1, dt.datetime(2025, 1, 6, 9), False)], "path string, size_bytes long, modified_at timestamp, is_dir boolean")
    for rule, sales in (("production", 2000), ("exact", 2500)):
        latest, _ = refresh.refresh(spark, Lake(str(tmp_path / rule), database=f"rule_{rule}"), landed, listing, sales_rule=rule)
        assert [r["Last_Month_Sales"] for r in latest.collect()] == [sales]
