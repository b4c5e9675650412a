"""Whole-chain jobs: a load taken back and loaded again, and pages loaded twice. All rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

from shelflake import schemas
from shelflake.plans import chain_queries as A
from shelflake.plans import refresh as R
from shelflake.sources import state
from shelflake.sources.lake import Lake


def listings(file: str, stamp: str, prices: list[str]):
    return [(file, f"Acme Kettle {i}", "10", "4.1 out of 5 stars", "null", price, "₹900", "null", "null", "Electric Kettles", str(i), stamp)
            for i, price in enumerate(prices, 1)]


def shelf(spark, lake):
    """Rows of each layer as sorted (date, price), and the marks."""
    silver = [(r["scrape_date"].day, r["Price_After_Discount"]) for r in R.read_silver(spark, lake).collect()]
    gold = [(r["Scrape_Date"].day, r["Current_Price"]) for r in R.read_gold(spark, lake).collect()]
    bronze = [(r["scrape_date"].day, float(r["Price_After_Discount"])) for r in R.read_bronze(spark, lake).collect()]
    assert sorted(silver) == sorted(gold) == sorted(bronze)
    return sorted(gold), {r["mark"].day for r in state.read_marks(spark, lake).collect()}


def test_a_load_taken_back_leaves_no_trace_and_can_be_loaded_again(spark):
    lake = Lake(tempfile.mkdtemp(prefix="undo-"), database="undo_test")
    morning = listings("data/20250502_080000.csv", "2025-05-02 08:00:00", ["100", "200"])
    day_before = listings("data/20250501_080000.csv", "2025-05-01 08:00:00", ["50"])
    # The bad file repeats a row of the morning on the same date and reaches into the next one.
    bad = listings("data/20250502_180000.csv", "2025-05-02 08:00:00", ["100"]) + listings("data/20250502_180000.csv", "2025-05-03 00:10:00", ["7", "8"])[1:]
    frame = lambda rows: spark.createDataFrame(rows, schemas.LANDED_SCHEMA)

    A.load_all_dates(spark, lake, frame(morning + day_before))
    before = shelf(spark, lake)
    assert before == ([(1, 50.0), (2, 100.0), (2, 200.0)], {2})
    load = A.load_all_dates(spark, lake, frame(bad))
    with_bad = shelf(spark, lake)
    assert with_bad == ([(1, 50.0), (2, 100.0), (2, 100.0), (2, 200.0), (3, 8.0)], {3})
    for _ in range(2):
        R.undo_load(spark, lake, load)
        assert shelf(spark, lake) == before
    assert "data/20250502_180000.csv" not in {r["path"] for r in state.read_ledger(spark, lake).collect()}
    A.load_all_dates(spark, lake, frame(bad))
    assert shelf(spark, lake) == with_bad


def test_the_same_pages_load_once(spark):
    lake = Lake(tempfile.mkdtemp(prefix="pages-"), database="pages_test")
    card = ('<div data-cy="asin-faceout-container"><div data-cy="title-recipe"><h2><span>{}</span></h2></div>'
            '<div data-cy="price-recipe"><span class="a-price"><span class="a-price-whole">1,299</span></span></div></div>')
    title = 'Acme 32" TV, "Blue"\nwith stand'
    pages = spark.createDataFrame(
        [(1, "Smart TV", 1, "https://shop.example.test/s?k=tv", dt.datetime(2025, 5, 1, 9), f"<html>{card.format(title)}</html>"),
         (2, "Smart TV", 2, "https://shop.example.test/s?k=tv&page=2", dt.datetime(2025, 5, 1, 9), "<html><![foo no cards</html>")],
        "page_id long, category string, page_no int, url string, captured_at timestamp, html string",
    )
    first = A.load_pages(spark, lake, pages, f"{lake.root}/first").collect()
    assert [(r["Current_Price"], r["MRP"], r["Scrape_Date"]) for r in first] == [(1299.0, 1299.0, dt.date(2025, 5, 1))]
    assert A.load_pages(spark, lake, pages, f"{lake.root}/second").count() == 1
