"""Incremental stage runners and the end-to-end refresh.

Bronze loads run files the ledger has not seen. Silver and gold each process
the scrape dates after their own stored mark. Every stage is safe to rerun
after a stop at any point:

* Bronze notes the files it is about to load (an *intent*) before appending,
  and adds them to the ledger only after the append commits. A rerun that
  finds an intent without ledger entries checks which of its files reached
  bronze (bronze keeps ``source_file``) and records those instead of
  loading them again.
* Silver and gold replace whole date partitions, so a replay before the mark
  is saved rewrites the same partitions instead of adding copies. The mark is
  saved last, and only when rows were written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelflake import schemas, settings
from shelflake.operators.layers import to_bronze, to_gold, to_silver
from shelflake.sources import state
from shelflake.sources.catalog import register_lake
from shelflake.sources.lake import Lake
from shelflake.sources.landing import list_landing, new_files
from shelflake.sources.run_files import read_listed_files
from shelflake.sources.tables import append_partitioned, clear_partitions, read_table, replace_partitions, table_exists

STEPS = (
    "bronze_intent",
    "bronze_append",
    "ledger_save",
    "silver_write",
    "silver_mark",
    "gold_write",
    "gold_mark",
    "register",
)


class Stopped(Exception):
    """Raised inside a run that was asked to stop after a given step."""


@dataclass
class RunReport:
    """What one refresh did; ``written`` holds rows and newest date per stage."""

    load_id: str | None = None
    written: dict[str, tuple[int, dt.date | None]] = field(default_factory=dict)
    steps: list[str] = field(default_factory=list)


def _step(report: RunReport, name: str, stop_after: str | None) -> None:
    report.steps.append(name)
    if stop_after == name:
        raise Stopped(name)


def _write_metrics(date_col: str) -> list:
    """Rows written, oldest and newest date, collected during the write itself."""
    return [F.count(F.lit(1)).alias("rows"), F.min(date_col).alias("oldest"), F.max(date_col).alias("newest")]


def read_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.bronze, schemas.BRONZE_STORED_SCHEMA, "scrape_date")


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.silver, schemas.SILVER_SCHEMA, "scrape_date")


def read_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.gold, schemas.GOLD_SCHEMA, "Scrape_Date")


def after_mark(df: DataFrame, date_col: str, mark: dt.date, inclusive: bool = False) -> DataFrame:
    """Rows dated strictly after ``mark`` (or on and after it when
    ``inclusive``); on a table partitioned by ``date_col`` this is a
    partition filter, so earlier dates are never read."""
    col = F.col(date_col)
    return df.where(col >= F.lit(mark) if inclusive else col > F.lit(mark))


def _not_yet_stored(spark: SparkSession, lake: Lake, rows: DataFrame) -> DataFrame:
    """Rows without those that an interrupted load has already put into bronze.

    A load may stop at any point of its write, so some rows of its files can be
    there and others not. Its files are in no ledger and are loaded again; the
    listings found in bronze are then left out.
    """
    pending = state.read_intents(spark, lake).join(state.read_ledger(spark, lake), "path", "left_anti")
    if pending.isEmpty():
        return rows
    files = pending.select(F.col("path").alias("source_file"))
    listing = ["source_file", "Category", "Product_ID"]
    stored = read_bronze(spark, lake).join(files, "source_file", "left_semi").select(*listing)
    return rows.join(stored.distinct().checkpoint(), listing, "left_anti").select(*rows.columns)


def _clear_others(spark: SparkSession, stored: DataFrame, path: str, date_col: str, since: dt.date, rebuilt: DataFrame | None) -> None:
    """Empty the dates from ``since`` on that a rebuild left without rows, so that rows it rejects do not stay."""
    dates = after_mark(stored, date_col, since, inclusive=True).select(date_col).distinct()
    if rebuilt is not None:
        dates = dates.join(rebuilt.select(date_col).distinct(), date_col, "left_anti")
    clear_partitions(spark, path, date_col, sorted(row[0] for row in dates.collect()))  # bounded by the calendar


def ingest_new_files(
    spark: SparkSession,
    lake: Lake,
    landed: DataFrame | Callable[[DataFrame], DataFrame],
    listing: DataFrame,
    report: RunReport | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Append rows of run files absent from the ledger to bronze.

    ``landed`` holds the run files' rows (``source_file`` plus the eleven
    texts), or is a function that reads the rows of the files it is given
    (a frame of ``path``), so that only new files are read; ``listing`` is
    the landing folder listing. Returns the bronze rows this load appended,
    read back from the table (empty when nothing is new).
    """
    report = report or RunReport()
    fresh = new_files(listing, state.read_ledger(spark, lake)).select("path")
    empty = spark.createDataFrame([], schemas.BRONZE_SCHEMA)
    if fresh.isEmpty():
        report.written["bronze"] = (0, None)
        return empty
    load_id = uuid.uuid4().hex
    report.load_id = load_id
    interrupted = not state.read_intents(spark, lake).join(fresh, "path", "left_semi").isEmpty()
    state.record_intent(fresh, lake, load_id)
    _step(report, "bronze_intent", stop_after)

    files = state.read_intents(spark, lake).where(F.col("load_id") == load_id).select("path")
    if callable(landed):
        raw = landed(files)
    else:
        raw = landed.join(files.withColumnRenamed("path", "source_file"), "source_file", "left_semi")
    rows = to_bronze(raw, True)
    if interrupted:
        rows = _not_yet_stored(spark, lake, rows)
    obs = Observation(f"bronze-{load_id}")
    append_partitioned(spark, rows, lake.bronze, "scrape_date", (obs, _write_metrics("scrape_date")))
    metrics = obs.get
    report.written["bronze"] = (metrics["rows"], metrics["newest"])
    _step(report, "bronze_append", stop_after)

    state.record_loaded(files, lake, load_id)
    _step(report, "ledger_save", stop_after)
    # Only the partitions between the load's dates are read back; an interrupted load may have written others before.
    stored = read_bronze(spark, lake)
    if not interrupted:
        stored = stored.where(F.col("scrape_date").between(F.lit(metrics["oldest"]), F.lit(metrics["newest"])))
    loaded = stored.join(files.withColumnRenamed("path", "source_file"), "source_file", "left_semi")
    return loaded.select(*schemas.BRONZE_COLUMNS)


def run_silver(
    spark: SparkSession,
    lake: Lake,
    reprocess_from: dt.date | None = None,
    placeholder: str = settings.PLACEHOLDER_IMAGE_URL,
    report: RunReport | None = None,
    stop_after: str | None = None,
    sales_rule: str = "production",
) -> DataFrame:
    """Clean bronze dates after the silver mark (or from ``reprocess_from``).

    Written date partitions are replaced. The mark moves to the newest date
    written, after the write; when every row is rejected nothing is written
    and the mark stays. ``sales_rule`` is that of ``to_silver``. Returns the
    silver rows of the processed dates.
    """
    report = report or RunReport()
    mark = state.current_mark(spark, lake, "silver")
    bronze = read_bronze(spark, lake)
    if reprocess_from is not None:
        batch = after_mark(bronze, "scrape_date", reprocess_from, inclusive=True)
    else:
        batch = after_mark(bronze, "scrape_date", mark)
    empty = spark.createDataFrame([], schemas.SILVER_SCHEMA)
    if batch.isEmpty():
        if reprocess_from is not None:
            _clear_others(spark, read_silver(spark, lake), lake.silver, "scrape_date", reprocess_from, None)
        report.written["silver"] = (0, None)
        return empty
    rows = to_silver(batch.select(*schemas.BRONZE_COLUMNS), placeholder, sales_rule)
    obs = Observation(f"silver-{uuid.uuid4().hex}")
    replace_partitions(spark, rows, lake.silver, "scrape_date", (obs, _write_metrics("scrape_date")))
    metrics = obs.get
    report.written["silver"] = (metrics["rows"], metrics["newest"])
    if reprocess_from is not None:
        _clear_others(spark, read_silver(spark, lake), lake.silver, "scrape_date", reprocess_from, rows)
    _step(report, "silver_write", stop_after)
    if metrics["rows"] == 0:
        return empty
    state.save_mark(spark, lake, "silver", metrics["newest"])
    _step(report, "silver_mark", stop_after)
    since = reprocess_from if reprocess_from is not None else mark
    return after_mark(read_silver(spark, lake), "scrape_date", since, inclusive=reprocess_from is not None)


def run_gold(
    spark: SparkSession,
    lake: Lake,
    reprocess_from: dt.date | None = None,
    report: RunReport | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Project silver dates after the gold mark into the mart and register it.

    The catalog tables and latest view are registered whenever the gold
    table exists, even when this run writes nothing.
    """
    report = report or RunReport()
    mark = state.current_mark(spark, lake, "gold")
    silver = read_silver(spark, lake)
    if reprocess_from is not None:
        batch = after_mark(silver, "scrape_date", reprocess_from, inclusive=True)
    else:
        batch = after_mark(silver, "scrape_date", mark)
    empty = spark.createDataFrame([], schemas.GOLD_SCHEMA)
    if batch.isEmpty():
        if reprocess_from is not None:
            _clear_others(spark, read_gold(spark, lake), lake.gold, "Scrape_Date", reprocess_from, None)
        report.written["gold"] = (0, None)
        if table_exists(spark, lake.gold):
            register_lake(spark, lake)
        return empty
    rows = to_gold(batch)
    obs = Observation(f"gold-{uuid.uuid4().hex}")
    replace_partitions(spark, rows, lake.gold, "Scrape_Date", (obs, _write_metrics("Scrape_Date")))
    metrics = obs.get
    report.written["gold"] = (metrics["rows"], metrics["newest"])
    if reprocess_from is not None:
        _clear_others(spark, read_gold(spark, lake), lake.gold, "Scrape_Date", reprocess_from, rows)
    _step(report, "gold_write", stop_after)
    state.save_mark(spark, lake, "gold", metrics["newest"])
    _step(report, "gold_mark", stop_after)
    register_lake(spark, lake)
    _step(report, "register", stop_after)
    since = reprocess_from if reprocess_from is not None else mark
    return after_mark(read_gold(spark, lake), "Scrape_Date", since, inclusive=reprocess_from is not None)


def refresh(
    spark: SparkSession,
    lake: Lake,
    landed: DataFrame,
    listing: DataFrame,
    stop_after: str | None = None,
    placeholder: str = settings.PLACEHOLDER_IMAGE_URL,
    sales_rule: str = "production",
) -> tuple[DataFrame, RunReport]:
    """Run bronze, silver, gold and the view in order; return the latest snapshot.

    Each stage reads what the previous one wrote and skips itself when it
    has no input. The result is the latest view over the gold rows this run
    wrote, or empty when gold wrote nothing. ``stop_after`` names a step in
    ``STEPS`` after which the run stops (raising ``Stopped``), for
    rehearsing recovery; rerunning completes the work without losing or
    repeating rows.
    """
    report = RunReport()
    ingest_new_files(spark, lake, landed, listing, report, stop_after)
    run_silver(spark, lake, None, placeholder, report, stop_after, sales_rule)
    run_gold(spark, lake, None, report, stop_after)
    if report.written.get("gold", (0, None))[0] == 0:
        return spark.createDataFrame([], schemas.GOLD_SCHEMA), report
    view = spark.table(f"`{lake.database}`.`{settings.LATEST_VIEW}`")
    return view.select(*[f"`{c}`" for c in schemas.GOLD_COLUMNS]), report


def reprocess(
    spark: SparkSession,
    lake: Lake,
    since: dt.date,
    placeholder: str = settings.PLACEHOLDER_IMAGE_URL,
    sales_rule: str = "production",
) -> DataFrame:
    """Rebuild silver and gold partitions from ``since`` on from all bronze rows.

    Same-day and late files are included; earlier partitions are untouched. A
    date whose rows are now all rejected ends without rows.
    Both marks end at the newest date written.
    """
    run_silver(spark, lake, since, placeholder, sales_rule=sales_rule)
    return run_gold(spark, lake, since)


def _rewrite_dates(spark: SparkSession, rows: DataFrame, path: str, date_col: str, dates: list[dt.date]) -> None:
    """Let the table hold exactly ``rows`` on ``dates``."""
    replace_partitions(spark, rows, path, date_col)
    filled = {row[0] for row in rows.select(date_col).distinct().collect()}  # bounded by the calendar
    clear_partitions(spark, path, date_col, [date for date in dates if date not in filled])


def undo_load(
    spark: SparkSession,
    lake: Lake,
    load_id: str,
    placeholder: str = settings.PLACEHOLDER_IMAGE_URL,
    sales_rule: str = "production",
) -> None:
    """Take a load's files out of every layer, as if they had never been loaded.

    Only the load's own scrape dates are rewritten, from the bronze rows of all
    other files. Both marks go back to the newest date left, and the files
    count as new again. Bronze is rewritten after silver and gold, and the
    ledger last, so an undo that was stopped can be run again. Undoing a load twice
    changes nothing more.
    """
    files = state.read_ledger(spark, lake).where(F.col("load_id") == load_id).select(F.col("path").alias("source_file"))
    if files.isEmpty():
        return
    bronze = read_bronze(spark, lake)
    touched = bronze.join(files, "source_file", "left_semi").select("scrape_date").distinct()
    dates = sorted(row[0] for row in touched.collect())  # bounded by the calendar
    if dates:
        others = bronze.where(F.col("scrape_date").isin(dates)).join(files, "source_file", "left_anti")
        # Written out first, since the table that these rows are read from is rewritten.
        kept = others.select(*schemas.BRONZE_STORED_SCHEMA.names).checkpoint()
        silver = to_silver(kept.select(*schemas.BRONZE_COLUMNS), placeholder, sales_rule)
        _rewrite_dates(spark, silver, lake.silver, "scrape_date", dates)
        _rewrite_dates(spark, to_gold(silver), lake.gold, "Scrape_Date", dates)
        _rewrite_dates(spark, kept, lake.bronze, "scrape_date", dates)
    for stage, table, column in (("silver", read_silver(spark, lake), "scrape_date"), ("gold", read_gold(spark, lake), "Scrape_Date")):
        newest = table.select(F.max(column)).first()[0]
        state.save_mark(spark, lake, stage, newest or dt.date.fromisoformat(settings.EPOCH_MARK))
    state.take_off_ledger(spark, lake, load_id)


def ingest_landing_folder(
    spark: SparkSession,
    lake: Lake,
    landing_dir: str,
    prefix: str = "data/",
    report: RunReport | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Load the run CSVs of a landing folder that the ledger has not seen.

    The folder is listed (metadata only) and only the new files are read,
    so a run costs in proportion to what arrived, not to the folder's
    history.
    """
    listing = list_landing(spark, landing_dir, prefix)
    return ingest_new_files(
        spark,
        lake,
        lambda files: read_listed_files(spark, landing_dir, files, prefix),
        listing,
        report,
        stop_after,
    )
