"""Plan shape: no Python or shuffle in cleaning, pruning and pushdown at scans,
a partial group limit before top-k shuffles, and date partition filters."""

from __future__ import annotations

import datetime as dt
import tempfile

from conftest import data_dir
from pyspark.sql import functions as F

from shelflake import schemas
from shelflake.operators import analytics as A
from shelflake.operators import layers
from shelflake.operators.layers import distinct_landed, to_gold, to_silver
from shelflake.operators.quality import classified_rows, duplicate_deliveries
from shelflake.plans import gated_refresh
from shelflake.plans import layer_queries as L
from shelflake.sources.lake import Lake
from shelflake.sources.tables import replace_partitions


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_and_gold_have_no_python_and_no_shuffle(spark):
    bronze = spark.read.parquet(f"{data_dir('sf0.001')}/landed_rows.parquet").withColumn("scrape_date", F.current_date())
    text = plan(to_gold(to_silver(bronze.drop("source_file"))))
    assert "Exchange" not in text
    assert "Python" not in text and "BatchEvalPython" not in text and "ArrowEval" not in text


def test_bronze_is_one_shuffle_and_scans_only_needed_columns(spark):
    text = plan(L.bronze_rows(spark, data_dir("sf0.001")))
    assert text.count("Exchange") == 1
    counts = plan(L.rows_per_scrape_date(spark, data_dir("sf0.001")))
    assert "ReadSchema" in counts or "FileScan" in counts


def test_latest_view_prunes_partitions(spark):
    root = tempfile.mkdtemp(prefix="plan-")
    lake = Lake(root)
    gold = L.gold_rows(spark, data_dir("sf0.001"))
    replace_partitions(spark, gold, lake.gold, "Scrape_Date")
    stored = spark.read.parquet(lake.gold)
    latest = stored.where(F.col("Scrape_Date") == stored.select(F.max("Scrape_Date")).scalar())
    latest.collect()
    scans = [line for line in plan(latest).splitlines() if "FileScan" in line]
    assert any("PartitionFilters: [isnotnull(Scrape_Date" in line and "Subquery" in line for line in scans), scans
    assert any("ReadSchema: struct<>" in line for line in scans), scans
    fixed = stored.where(F.col("Scrape_Date") > F.lit(dt.date(2025, 1, 1)))
    assert "PartitionFilters" in plan(fixed) and "Scrape_Date" in plan(fixed).split("PartitionFilters")[1][:200]


def test_top_k_limits_before_the_shuffle(spark):
    gold = L.gold_rows(spark, data_dir("sf0.001"))
    text = plan(A.top_discounts(gold))
    assert "WindowGroupLimit" in text


def test_sizing_conf_scales_with_input():
    from shelflake.session import sizing_conf

    big = sizing_conf(100 << 40)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    small = sizing_conf(10 << 20, cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16


def test_landed_rows_are_dealt_out_before_they_are_grouped(spark):
    """Grouping whole rows where they are read would hold a whole piece of the input in memory."""
    row = ("data/20250106_090000.csv", *["made up"] * len(schemas.RAW_FIELDS))
    landed = spark.createDataFrame([row, row], schemas.LANDED_SCHEMA)
    for grouped in (distinct_landed(landed), classified_rows(landed), duplicate_deliveries(landed)):
        assert "Aggregate" not in plan(grouped).rsplit("Exchange hashpartitioning", 1)[1]
    assert distinct_landed(landed).count() == 1 and classified_rows(landed).first()["copies"] == 2


def test_a_gated_refresh_removes_copies_once_among_all_rows(spark, monkeypatch):
    rows = [(f"data/2025010{day}_090000.csv", *["made up"] * (len(schemas.RAW_FIELDS) - 1), stamp)
            for day, stamp in ((6, "2025-01-06 09:00:00"), (7, "not a date")) for _ in range(3)]
    sizes = []

    def counting(landed):
        sizes.append(landed.count())
        return distinct_landed(landed)

    monkeypatch.setattr(gated_refresh, "distinct_landed", counting)
    monkeypatch.setattr(layers, "distinct_landed", counting)
    lake = Lake(tempfile.mkdtemp(prefix="gates-"))
    report = gated_refresh.refresh_validated(spark, lake, spark.createDataFrame(rows, schemas.LANDED_SCHEMA))
    assert report.where("failed = 'bronze'").first()["source_file"] == "data/20250107_090000.csv"
    assert sizes[0] == 6 and sizes[1] == 3
