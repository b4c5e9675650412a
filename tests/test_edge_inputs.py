"""Late, interrupted, empty and broken inputs, with rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelflake import schemas
from shelflake.functions import cards
from shelflake.functions import parsing as P
from shelflake.operators.models import discount_anomalies
from shelflake.operators.pages import search_page_grid
from shelflake.operators.quality import category_coverage
from shelflake.operators.sampling import stratified_sample
from shelflake.plans import layer_queries, refresh, report_queries
from shelflake.session import new_run_dir
from shelflake.sources import state
from shelflake.sources.lake import Lake
from shelflake.sources.tables import append_partitioned
from shelflake.operators.layers import to_bronze


def run_rows(spark, stamp, n, name=None):
    """Listings of one run, every field filled."""
    day = dt.datetime.strptime(stamp, "%Y-%m-%d")
    source = name or f"data/{day:%Y%m%d}_080000.csv"
    row = {c: "x" for c in schemas.RAW_FIELDS} | {"Price_After_Discount": "10", "MRP": "20", "Category": "Fans", "TIMESTAMP": f"{stamp} 08:00:00"}
    rows = [tuple([source, *[str(i) if c == "Product_ID" else row[c] for c in schemas.RAW_FIELDS]]) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, schemas.LANDED_SCHEMA)


def test_a_load_stopped_within_its_write_is_completed(spark):
    lake = Lake(new_run_dir(spark, "stopped"))
    landed = run_rows(spark, "2025-03-01", 5)
    paths = landed.select(F.col("source_file").alias("path")).distinct()
    state.record_intent(paths, lake, "first")
    append_partitioned(spark, to_bronze(landed.where("Product_ID <= '2'"), True), lake.bronze, "scrape_date")
    listing = paths.select("path", F.lit(False).alias("is_dir"))
    for _ in range(2):
        refresh.ingest_new_files(spark, lake, landed, listing)
        assert sorted(r["Product_ID"] for r in refresh.read_bronze(spark, lake).collect()) == list("12345")


def test_nothing_rejected_gives_an_empty_quarantine(spark):
    folder = new_run_dir(spark, "clean")
    run_rows(spark, "2025-03-01", 3).write.parquet(f"{folder}/landed_rows.parquet")
    assert report_queries.quarantine_rejected_rows(spark, folder).count() == 0


def test_unclosed_markup_is_read():
    card = '<div data-cy="asin-faceout-container">' + "<p>" * 5000 + '<span class="a-price-whole">99</span>'
    found = cards.extract_page(card)
    assert [(row["card_html"], row["Price_After_Discount"]) for row in found] == [(card, "99")]


def test_text_rules(spark):
    made = spark.createDataFrame([("{5: '61%'} junk", "2.K"), ("{5: '61%'}", "2.5K+")], "stars string, sales string")
    found = made.select(P.star_value(P.parse_star_map("stars"), 5), P.parse_sales_count("sales")).collect()
    assert [tuple(r) for r in found] == [(None, 2), ("61%", 2000)]


def test_marks_without_a_write_time_count(spark):
    marks = spark.createDataFrame([("silver", "2025-02-03", None)], "stage string, mark string, written_at timestamp")
    assert {r["stage"]: str(r["mark"]) for r in state.mark_dates(marks).collect()} == {"silver": "2025-02-03", "gold": "1970-01-01"}


def test_targets_without_pages_have_no_urls(spark):
    targets = spark.createDataFrame([("a", "a", 0, True), ("b", "b", 2, True)], "category string, search_terms string, max_pages int, active boolean")
    assert [(r["category"], r["page"]) for r in search_page_grid(targets).collect()] == [("b", 1), ("b", 2)]


def test_samples_do_not_depend_on_partitions(spark):
    rows = spark.range(5000).withColumn("Category", F.lit("a"))
    one, other = ({r["id"] for r in stratified_sample(rows.repartition(n), 0.1, 3).collect()} for n in (3, 7))
    assert one == other and 400 < len(one) < 600


def test_a_list_price_of_zero_is_an_anomaly(spark):
    rows = [("a", f"p{i}", dt.date(2025, 1, 1), 5.0, mrp) for i, mrp in enumerate((0.0, 10.0, 10.0))]
    mart = spark.createDataFrame(rows, "Product_Category string, Product_Name string, Scrape_Date date, Current_Price double, MRP double")
    assert {r["Product_Name"]: r["is_anomaly"] for r in discount_anomalies(mart).collect()} == {"p0": True, "p1": False, "p2": False}


def test_coverage_with_many_active_targets(spark):
    n = 100_001
    fields = ", ".join(f"`{name}` string" for name in ["source_file", *schemas.RAW_FIELDS])
    row = {"source_file": "run.csv", "Category": "target 5"}
    landed = spark.createDataFrame([tuple(row.get(name) for name in ["source_file", *schemas.RAW_FIELDS])], fields)
    targets = spark.range(n).selectExpr("concat('target ', id) AS category", "true AS active")
    found = category_coverage(landed, targets).groupBy("status").count().collect()
    assert {r["status"]: r["count"] for r in found} == {"ok": 1, "missing": n - 1}


def test_ratings_can_be_written_although_two_columns_differ_by_case_only(spark):
    base = new_run_dir(spark, "ratings")
    run_rows(spark, "2025-01-06", 3).withColumn("Rating", F.lit("4.25 out of 5")).write.parquet(f"{base}/in/landed_rows.parquet")
    found = layer_queries.parse_rating(spark, f"{base}/in")
    found.write.parquet(f"{base}/out")
    stored = found.sparkSession.read.parquet(f"{base}/out")
    assert [tuple(row) for row in stored.collect()] == [("4.25 out of 5", None, 4.3)]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
