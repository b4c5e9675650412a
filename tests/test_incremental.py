"""Incremental runs: reruns, new and late files, stops and replays, rejects."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shelflake import schemas, settings
from shelflake.plans import refresh as R
from shelflake.plans.layer_queries import layer_counts
from shelflake.sources import state
from shelflake.sources.lake import Lake
from shelflake.sources.tables import SchemaMismatch, append_partitioned, replace_partitions

LISTING = "path string, size_bytes bigint, modified_at timestamp, is_dir boolean"


def run_rows(file: str, stamp: str, n: int, title: str = "Acme Phone Case Blue Slim Fit", price: str | None = "499"):
    """Landed rows of one made-up run file; a few rows carry scraper dirt."""
    rows = []
    for i in range(1, n + 1):
        rows.append(
            (
                file,
                f"{title} {i}",
                "1,234",
                "4.3 out of 5 stars, rating details",
                "2K+ bought in past month",
                price,
                "₹999",
                "null" if i % 3 == 0 else f"https://img.example.test/{i}.jpg",
                "{5: '61%', 4: '20%', 3: '9%', 2: '3%', 1: '7%'}",
                "Phone Cases",
                str(i),
                stamp,
            )
        )
    return rows


def listing_row(path: str, when: str, is_dir: bool = False):
    return (path, 100, dt.datetime.fromisoformat(when), is_dir)


@pytest.fixture
def lake(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    lk = Lake(root, database="t_" + root.rsplit("-", 1)[-1].lower())
    state.bootstrap_state(spark, lk, None, None)
    return lk


def frames(spark, rows, listing):
    return spark.createDataFrame(rows, schemas.LANDED_SCHEMA), spark.createDataFrame(listing, LISTING)


def counts(spark, lake):
    return sorted((r["layer"], r["scrape_date"], r["row_count"]) for r in layer_counts(spark, lake).collect())


def two_runs(spark):
    rows = run_rows("data/20250101_100000.csv", "2025-01-01 10:00:00", 5) + run_rows(
        "data/20250201_100000.csv", "2025-02-01 10:00:00", 4
    )
    rows += rows[:2]  # a repeated delivery of two rows
    listing = [
        listing_row("data/20250101_100000.csv", "2025-01-01 10:05:00"),
        listing_row("data/20250201_100000.csv", "2025-02-01 10:05:00"),
        listing_row("data/readme.txt", "2025-02-01 10:05:00"),
        listing_row("data/old.CSV.bak", "2025-02-01 10:05:00"),
        listing_row("data/archive", "2025-02-01 10:05:00", True),
    ]
    return frames(spark, rows, listing)


def test_first_run_then_rerun_is_a_no_op(spark, lake):
    landed, listing = two_runs(spark)
    view, report = R.refresh(spark, lake, landed, listing)
    assert report.written["bronze"][0] == 9
    assert view.count() == 4
    assert {r["Scrape_Date"] for r in view.collect()} == {dt.date(2025, 2, 1)}
    before = counts(spark, lake)
    view2, report2 = R.refresh(spark, lake, landed, listing)
    assert view2.count() == 0
    assert report2.written["bronze"][0] == 0
    assert counts(spark, lake) == before
    ledger = {r["path"] for r in state.read_ledger(spark, lake).collect()}
    assert ledger == {"data/20250101_100000.csv", "data/20250201_100000.csv"}


@pytest.mark.parametrize("step", R.STEPS)
def test_stop_after_any_step_then_rerun_equals_one_run(spark, step):
    landed, listing = two_runs(spark)
    whole = Lake(tempfile.mkdtemp(prefix="whole-"), database="w_" + step)
    R.refresh(spark, whole, landed, listing)
    stopped = Lake(tempfile.mkdtemp(prefix="stopped-"), database="s_" + step)
    with pytest.raises(R.Stopped):
        R.refresh(spark, stopped, landed, listing, stop_after=step)
    R.refresh(spark, stopped, landed, listing)
    assert counts(spark, stopped) == counts(spark, whole)
    assert state.read_marks(spark, stopped).collect() == state.read_marks(spark, whole).collect()
    assert state.read_ledger(spark, stopped).select("path").distinct().count() == 2


def test_newer_batch_moves_the_view_and_late_file_waits_for_reprocess(spark, lake):
    landed, listing = two_runs(spark)
    R.refresh(spark, lake, landed, listing)
    newer = run_rows("data/20250301_100000.csv", "2025-03-01 10:00:00", 3)
    late = run_rows("data/20250115_100000.csv", "2025-01-15 10:00:00", 2, title="Late Arrival Case")
    more = newer + late
    landed2 = landed.unionByName(spark.createDataFrame(more, schemas.LANDED_SCHEMA))
    listing2 = listing.unionByName(
        spark.createDataFrame(
            [listing_row("data/20250301_100000.csv", "2025-03-01 10:05:00"), listing_row("data/20250115_100000.csv", "2025-03-02 09:00:00")],
            LISTING,
        )
    )
    view, _ = R.refresh(spark, lake, landed2, listing2)
    assert {r["Scrape_Date"] for r in view.collect()} == {dt.date(2025, 3, 1)}
    bronze_dates = {r["scrape_date"] for r in R.read_bronze(spark, lake).collect()}
    silver_dates = {r["scrape_date"] for r in R.read_silver(spark, lake).collect()}
    assert dt.date(2025, 1, 15) in bronze_dates and dt.date(2025, 1, 15) not in silver_dates
    rebuilt = R.reprocess(spark, lake, dt.date(2025, 1, 15))
    assert dt.date(2025, 1, 15) in {r["Scrape_Date"] for r in rebuilt.collect()}
    gold = R.read_gold(spark, lake)
    assert gold.count() == 5 + 4 + 3 + 2
    assert state.current_mark(spark, lake, "silver") == dt.date(2025, 3, 1)


def test_rejected_batch_keeps_the_mark(spark, lake):
    rows = run_rows("data/20250101_100000.csv", "2025-01-01 10:00:00", 3)
    landed, listing = frames(spark, rows, [listing_row("data/20250101_100000.csv", "2025-01-01 10:05:00")])
    R.refresh(spark, lake, landed, listing)
    bad = run_rows("data/20250201_100000.csv", "2025-02-01 10:00:00", 3, price=None)
    bad = [r[:6] + (None,) + r[7:] for r in bad]  # neither price nor list price
    landed2 = landed.unionByName(spark.createDataFrame(bad, schemas.LANDED_SCHEMA))
    listing2 = listing.unionByName(spark.createDataFrame([listing_row("data/20250201_100000.csv", "2025-02-01 10:05:00")], LISTING))
    R.refresh(spark, lake, landed2, listing2)
    assert state.current_mark(spark, lake, "silver") == dt.date(2025, 1, 1)


def test_schema_mismatch_is_refused(spark, lake):
    rows = spark.createDataFrame([("a", dt.date(2025, 1, 1))], "x string, scrape_date date")
    append_partitioned(spark, rows, lake.bronze, "scrape_date")
    wrong = spark.createDataFrame([(1, dt.date(2025, 1, 2))], "x int, scrape_date date")
    with pytest.raises(SchemaMismatch):
        append_partitioned(spark, wrong, lake.bronze, "scrape_date")
    reordered = spark.createDataFrame([("b", "c", dt.date(2025, 1, 2))], "y string, x string, scrape_date date")
    with pytest.raises(SchemaMismatch):
        append_partitioned(spark, reordered, lake.bronze, "scrape_date")
    assert spark.read.parquet(lake.bronze).count() == 1


def test_marks_are_trimmed_and_unreadable_marks_fail(spark):
    marks = spark.createDataFrame(
        [("silver", "2025-03-19\n", dt.datetime(2025, 3, 19)), ("gold", " 2025-01-18 ", dt.datetime(2025, 1, 18))],
        state.MARK_SCHEMA,
    )
    got = {r["stage"]: r["mark"] for r in state.mark_dates(marks).collect()}
    assert got == {"silver": dt.date(2025, 3, 19), "gold": dt.date(2025, 1, 18)}
    missing = state.mark_dates(marks.where(F.col("stage") == "gold")).collect()
    assert {r["stage"]: r["mark"] for r in missing}["silver"] == dt.date.fromisoformat(settings.EPOCH_MARK)
    broken = spark.createDataFrame([("silver", "19/03/2025", dt.datetime(2025, 3, 19))], state.MARK_SCHEMA)
    with pytest.raises(Exception):
        state.mark_dates(broken).collect()


def test_reprocessing_empties_dates_whose_rows_are_now_rejected(spark, lake):
    landed, listing = two_runs(spark)
    R.refresh(spark, lake, landed, listing)
    dates = sorted({r["scrape_date"] for r in R.read_silver(spark, lake).collect()})
    priceless = R.read_bronze(spark, lake).where(F.col("scrape_date") == dates[-1]).withColumns({c: F.lit(None).cast("string") for c in ("Price_After_Discount", "MRP")})
    replace_partitions(spark, priceless.checkpoint(), lake.bronze, "scrape_date")
    R.reprocess(spark, lake, dates[0])
    assert {r["scrape_date"] for r in R.read_silver(spark, lake).collect()} == set(dates[:-1])
    assert {r["Scrape_Date"] for r in R.read_gold(spark, lake).collect()} == set(dates[:-1])
    R.reprocess(spark, lake, dates[-1])
    assert {r["Scrape_Date"] for r in R.read_gold(spark, lake).collect()} == set(dates[:-1])


def test_a_further_load_leaves_the_schema_record_as_it_is(spark, lake):
    path = f"{lake.root}/kept"
    rows = spark.createDataFrame([("a", dt.date(2025, 1, 6))], "name string, day date")
    append_partitioned(spark, rows, path, "day")
    record = spark.read.text(f"{path}/_table_schema").inputFiles()
    append_partitioned(spark, rows, path, "day")
    replace_partitions(spark, rows, path, "day")
    assert spark.read.text(f"{path}/_table_schema").inputFiles() == record
