"""Queries that run the whole chain of layers: month by month, from stored pages, and with a load taken back.

Each takes ``(spark, folder)`` with the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake import schemas
from shelflake.functions import parsing as P
from shelflake.operators.extraction import pages_to_batches
from shelflake.operators.layers import latest_snapshot, to_bronze, to_silver
from shelflake.plans import refresh as R
from shelflake.plans.layer_queries import landed, new_lake
from shelflake.sources import state
from shelflake.sources.lake import Lake
from shelflake.sources.landing import run_files
from shelflake.sources.run_files import read_run_files, write_run_files
from shelflake.sources.tables import read_input

REPLAY_SCHEMA = "month date, files bigint, bronze_rows bigint, mart_rows bigint, skipped bigint, mark date"


def _as_listing(paths: DataFrame) -> DataFrame:
    """A folder listing of run files from their paths alone."""
    return paths.select("path", F.lit(False).alias("is_dir"))


def replay_by_month(spark: SparkSession, lake: Lake, rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Run the chain once for each calendar month in which run files arrived, in time order.

    One row per run: its files, the rows it added to bronze and to the mart, the
    rows that came too late for the mark and are skipped for good, and the mark
    afterwards. A file listed several times arrives with its first listing.
    """
    month = F.to_date(F.trunc(P.utc_wall_clock("modified_at"), "month"))
    arrivals = run_files(listing).groupBy("path").agg(F.min(month).alias("month"))
    # Each run reads its own month's files only.
    staged = f"{lake.root}/arrivals"
    by_file = rows.join(arrivals.withColumnRenamed("path", "source_file"), "source_file")
    by_file.hint("rebalance", "month").write.partitionBy("month").parquet(staged)
    landed_schema = f"{', '.join(f'`{name}` string' for name in schemas.LANDED_SCHEMA.names)}, month date"
    stored = spark.read.schema(landed_schema).parquet(staged)

    runs = []
    for start, files in sorted((r["month"], r["count"]) for r in arrivals.groupBy("month").count().collect()):  # bounded by the calendar
        before = state.current_mark(spark, lake, "silver")
        batch = stored.where(F.col("month") == F.lit(start)).drop("month")
        late = to_silver(to_bronze(batch).where(F.col("scrape_date") <= F.lit(before))).count()
        report = R.RunReport()
        R.ingest_new_files(spark, lake, batch, _as_listing(arrivals.where(F.col("month") == F.lit(start))), report)
        R.run_silver(spark, lake, report=report)
        R.run_gold(spark, lake, report=report)
        after = state.current_mark(spark, lake, "gold")
        runs.append((start, files, report.written["bronze"][0], report.written["gold"][0], late, after))
    return spark.createDataFrame(runs, REPLAY_SCHEMA)


def monthly_schedule_replay(spark: SparkSession, folder: str) -> DataFrame:
    """What each monthly run over the landing history adds, and what it skips for good."""
    return replay_by_month(spark, new_lake(spark, "replay"), landed(spark, folder), read_input(spark, folder, "landing_files"))


def load_pages(spark: SparkSession, lake: Lake, pages: DataFrame, landing: str) -> DataFrame:
    """Take stored result pages to the mart: run files in the new folder ``landing``, then all layers.

    Run files loaded before are skipped, so the same pages add nothing a second time.
    Returns the whole mart.
    """
    write_run_files(pages_to_batches(pages), landing)
    rows = read_run_files(spark, landing)
    R.ingest_new_files(spark, lake, rows, _as_listing(rows.select(F.col("source_file").alias("path")).distinct()))
    R.run_silver(spark, lake)
    R.run_gold(spark, lake)
    return R.read_gold(spark, lake)


def pages_to_dashboard_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard mart of all product cards on the stored result pages."""
    lake = new_lake(spark, "pages-mart")
    return load_pages(spark, lake, read_input(spark, folder, "result_pages"), f"{lake.root}/landing")


def load_all_dates(spark: SparkSession, lake: Lake, rows: DataFrame) -> str | None:
    """Load the run files of ``rows`` and rebuild all their dates, whatever the marks say; returns the load's id."""
    report = R.RunReport()
    loaded = R.ingest_new_files(spark, lake, rows, _as_listing(rows.select(F.col("source_file").alias("path")).distinct()), report)
    oldest = loaded.select(F.min("scrape_date")).first()[0]
    if oldest is not None:
        R.reprocess(spark, lake, oldest)
    return report.load_id


def undo_last_load(spark: SparkSession, folder: str) -> DataFrame:
    """The newest mart snapshot after the last run file was loaded by itself and taken back."""
    lake, rows = new_lake(spark, "undo"), landed(spark, folder)
    last = rows.select(F.max("source_file")).scalar()
    load_all_dates(spark, lake, rows.where(F.col("source_file") < last))
    load_id = load_all_dates(spark, lake, rows.where(F.col("source_file") == last))
    if load_id is not None:
        R.undo_load(spark, lake, load_id)
    return latest_snapshot(R.read_gold(spark, lake))
