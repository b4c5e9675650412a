"""Queries over the landed tables: the layers, their parsers and job state.

Each query takes ``(spark, folder)``, where ``folder`` holds the input tables
as ``<name>.parquet``, and returns a DataFrame. Queries whose job writes
tables build a fresh lake under the cluster's shared checkpoint folder and
return what the job wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake import schemas, settings
from shelflake.functions import parsing as P
from shelflake.operators.cleaning import standardize_nulls
from shelflake.operators.layers import latest_snapshot, to_bronze, to_gold, to_silver
from shelflake.plans import refresh as R
from shelflake.session import new_run_dir
from shelflake.sources import state
from shelflake.sources.catalog import register_lake
from shelflake.sources.lake import Lake
from shelflake.sources.landing import ledger_after_load, new_files_in_order
from shelflake.sources.tables import append_partitioned, overwrite_table, read_input, replace_partitions


def landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "landed_rows")


def bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct landed row with a parseable stamp (no writes)."""
    return to_bronze(landed(spark, folder))


def silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    return to_silver(bronze_rows(spark, folder))


def gold_rows(spark: SparkSession, folder: str) -> DataFrame:
    return to_gold(silver_rows(spark, folder))


def new_lake(spark: SparkSession, label: str) -> Lake:
    """A fresh lake with its own database name under the shared folder."""
    root = new_run_dir(spark, label)
    return Lake(root, database=f"{settings.DATABASE}_{root.rsplit('-', 1)[-1]}")


# --- layers -----------------------------------------------------------------


def bronze_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the whole bronze table from every landed run file."""
    lake = new_lake(spark, "bronze-full")
    overwrite_table(spark, to_bronze(landed(spark, folder), keep_source=True), lake.bronze, "scrape_date")
    return R.read_bronze(spark, lake).select(*schemas.BRONZE_COLUMNS)


def silver_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and type all bronze rows into the silver table."""
    lake = new_lake(spark, "silver")
    replace_partitions(spark, silver_rows(spark, folder), lake.silver, "scrape_date")
    return R.read_silver(spark, lake)


def gold_dashboard_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver and the mart, register both and the latest view; return the mart."""
    lake = new_lake(spark, "gold")
    replace_partitions(spark, silver_rows(spark, folder), lake.silver, "scrape_date")
    replace_partitions(spark, to_gold(R.read_silver(spark, lake)), lake.gold, "Scrape_Date")
    register_lake(spark, lake)
    return spark.table(f"`{lake.database}`.`{settings.GOLD_TABLE}`").select(*[f"`{c}`" for c in schemas.GOLD_COLUMNS])


def latest_snapshot_view(spark: SparkSession, folder: str) -> DataFrame:
    """Mart rows on the newest scrape date of the whole mart, via the stored view."""
    lake = new_lake(spark, "latest")
    replace_partitions(spark, gold_rows(spark, folder), lake.gold, "Scrape_Date")
    register_lake(spark, lake)
    view = spark.table(f"`{lake.database}`.`{settings.LATEST_VIEW}`")
    return view.select(*[f"`{c}`" for c in schemas.GOLD_COLUMNS])


def latest_snapshot_in_memory(spark: SparkSession, folder: str) -> DataFrame:
    """The latest snapshot computed without writing any table."""
    return latest_snapshot(gold_rows(spark, folder))


# --- parsers over distinct values ----------------------------------------------


def derive_scrape_date(spark: SparkSession, folder: str) -> DataFrame:
    stamps = landed(spark, folder).select("TIMESTAMP").where(F.col("TIMESTAMP").isNotNull()).distinct()
    return stamps.select("TIMESTAMP", P.derive_scrape_date("TIMESTAMP").alias("scrape_date"))


def format_run_time(spark: SparkSession, folder: str) -> DataFrame:
    files = read_input(spark, folder, "landing_files")
    return files.select(
        "path",
        P.format_run_time("modified_at", settings.RUN_STAMP_FORMAT).alias("stamp"),
        P.format_run_time("modified_at", settings.FILE_STEM_FORMAT).alias("stem"),
        P.format_run_time("modified_at", settings.MARK_FORMAT).alias("mark"),
    )


def parse_star_map(spark: SparkSession, folder: str) -> DataFrame:
    texts = landed(spark, folder).select("Star_Rating_Percentage").where(F.col("Star_Rating_Percentage").isNotNull())
    m = P.parse_star_map("Star_Rating_Percentage")
    return texts.distinct().select(
        "Star_Rating_Percentage", *[P.star_value(m, k).alias(f"s{k}") for k in range(5, 0, -1)]
    )


def _distinct_cleaned(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return landed(spark, folder).select(P.standardize_null(column).alias(column)).distinct()


def parse_review_count(spark: SparkSession, folder: str) -> DataFrame:
    values = _distinct_cleaned(spark, folder, "Number_of_Reviews")
    return values.select("Number_of_Reviews", P.parse_review_count("Number_of_Reviews").alias("reviews"))


def parse_sales_count(spark: SparkSession, folder: str) -> DataFrame:
    values = _distinct_cleaned(spark, folder, "Bought_Last_Month")
    return values.select("Bought_Last_Month", P.parse_sales_count("Bought_Last_Month").alias("bought"))


def parse_sales_count_exact(spark: SparkSession, folder: str) -> DataFrame:
    values = _distinct_cleaned(spark, folder, "Bought_Last_Month")
    return values.select("Bought_Last_Month", P.parse_sales_count_exact("Bought_Last_Month").alias("bought"))


def _cleaned_reviews() -> Column:
    return P.parse_review_count(P.standardize_null(F.col("Number_of_Reviews")))


def parse_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct rating text with its value; the columns ``Rating`` and ``rating`` differ by case only.

    So the result belongs to a session that tells them apart, without which it could not be written to a table.
    """
    exact = spark.newSession()
    for name in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        exact.conf.set(name, spark.conf.get(name))
    exact.conf.set("spark.sql.caseSensitive", "true")
    pairs = landed(exact, folder).select(
        P.standardize_null("Rating").alias("Rating"), _cleaned_reviews().alias("reviews")
    )
    return pairs.distinct().select("Rating", "reviews", P.parse_rating("Rating", "reviews").alias("rating"))


def parse_money(spark: SparkSession, folder: str) -> DataFrame:
    rows = landed(spark, folder)
    texts = (
        rows.select(P.standardize_null("Price_After_Discount").alias("raw"))
        .unionByName(rows.select(P.standardize_null("MRP").alias("raw")))
        .where(F.col("raw").isNotNull())
        .distinct()
    )
    return texts.select("raw", P.parse_money("raw").alias("amount"))


def parse_star_percent(spark: SparkSession, folder: str) -> DataFrame:
    m = P.parse_star_map("Star_Rating_Percentage")
    values = F.array(*[P.standardize_null(P.star_value(m, k)) for k in range(5, 0, -1)])
    pairs = landed(spark, folder).select(F.explode(values).alias("value"), _cleaned_reviews().alias("reviews"))
    return pairs.distinct().select("value", "reviews", P.parse_star_percent("value", "reviews").alias("percent"))


def short_name(spark: SparkSession, folder: str) -> DataFrame:
    titles = landed(spark, folder).select("Title").where(F.col("Title").isNotNull() & (F.col("Title") != "null"))
    return titles.distinct().select("Title", P.short_name("Title").alias("Product_Name"))


def repair_text(spark: SparkSession, folder: str) -> DataFrame:
    rows = landed(spark, folder)
    parts = [
        rows.select(F.lit(c).alias("field"), F.col(c).alias("raw")) for c in ("MRP", "Price_After_Discount", "Title")
    ]
    values = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("raw").isNotNull()).distinct()
    fixed = F.when(F.col("field") == "Title", P.valid_text("raw")).otherwise(P.repair_rupee("raw"))
    return values.select("field", "raw", fixed.alias("repaired"))


def default_image(spark: SparkSession, folder: str) -> DataFrame:
    urls = landed(spark, folder).select("Image_URL").distinct()
    image = F.coalesce(P.standardize_null("Image_URL"), F.lit(settings.PLACEHOLDER_IMAGE_URL))
    return urls.select("Image_URL", image.alias("image"))


# --- row-level cleaning steps -------------------------------------------------


def standardize_nulls_query(spark: SparkSession, folder: str) -> DataFrame:
    return standardize_nulls(bronze_rows(spark, folder))


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = standardize_nulls(bronze_rows(spark, folder)).where(F.col("Title").isNotNull())
    return cleaned.select("Title", "Category", "Product_ID", "TIMESTAMP", "scrape_date")


def impute_price_pair(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = standardize_nulls(bronze_rows(spark, folder))
    p, m = P.parse_money("Price_After_Discount"), P.parse_money("MRP")
    typed = cleaned.select("Category", "Product_ID", "TIMESTAMP", p.alias("_p"), m.alias("_m"))
    return typed.where(F.col("_p").isNotNull() | F.col("_m").isNotNull()).select(
        "Category",
        "Product_ID",
        "TIMESTAMP",
        F.coalesce("_p", "_m").alias("price"),
        F.coalesce("_m", "_p").alias("mrp"),
    )


# --- landing folder, ledger and marks -------------------------------------------


def new_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    listing = read_input(spark, folder, "landing_files")
    return new_files_in_order(listing, read_input(spark, folder, "seen_files"))


def read_stage_marks(spark: SparkSession, folder: str) -> DataFrame:
    return state.mark_dates(read_input(spark, folder, "stage_marks"))


def _bootstrapped(spark: SparkSession, folder: str, label: str, ledger: bool = True) -> Lake:
    lake = new_lake(spark, label)
    seen = read_input(spark, folder, "seen_files") if ledger else None
    state.bootstrap_state(spark, lake, seen, read_input(spark, folder, "stage_marks"))
    return lake


def bronze_ingest_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load run files absent from the ledger into bronze; return the rows appended."""
    lake = _bootstrapped(spark, folder, "ingest")
    listing = read_input(spark, folder, "landing_files")
    return R.ingest_new_files(spark, lake, landed(spark, folder), listing)


def ledger_update(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after loading the new files: old paths plus loaded ones."""
    lake = _bootstrapped(spark, folder, "ledger")
    listing = read_input(spark, folder, "landing_files")
    R.ingest_new_files(spark, lake, landed(spark, folder), listing)
    ledger = state.read_ledger(spark, lake)
    return ledger_after_load(ledger, ledger.limit(0))


def advance_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Each stage's next mark from the rows it would write now (nothing is written)."""
    marks = read_stage_marks(spark, folder)
    silver = silver_rows(spark, folder).select(F.col("scrape_date").alias("d"), F.lit("silver").alias("stage"))
    gold = gold_rows(spark, folder).select(F.col("Scrape_Date").alias("d"), F.lit("gold").alias("stage"))
    rows = silver.unionByName(gold).join(F.broadcast(marks), "stage").where(F.col("d") > F.col("mark"))
    written = rows.groupBy("stage").agg(F.max("d").alias("newest"), F.count(F.lit(1)).alias("rows_written"))
    return marks.join(written, "stage", "left").select(
        "stage",
        F.col("mark").alias("old_mark"),
        F.coalesce("newest", "mark").alias("new_mark"),
        F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"),
    )


def silver_incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bronze dates after the silver mark; write them and advance the mark."""
    lake = _bootstrapped(spark, folder, "silver-run", ledger=False)
    overwrite_table(spark, to_bronze(landed(spark, folder), keep_source=True), lake.bronze, "scrape_date")
    return R.run_silver(spark, lake)


def gold_incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """Append mart rows for silver dates after the gold mark and advance it."""
    lake = _bootstrapped(spark, folder, "gold-run", ledger=False)
    replace_partitions(spark, silver_rows(spark, folder), lake.silver, "scrape_date")
    return R.run_gold(spark, lake)


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, silver, gold and the view in one command; the latest snapshot."""
    lake = _bootstrapped(spark, folder, "refresh")
    listing = read_input(spark, folder, "landing_files")
    result, _ = R.refresh(spark, lake, landed(spark, folder), listing)
    return result


def layer_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows per layer and scrape date, read back from the lake's tables."""
    parts = [
        R.read_bronze(spark, lake).select(F.lit("bronze").alias("layer"), F.col("scrape_date")),
        R.read_silver(spark, lake).select(F.lit("silver").alias("layer"), F.col("scrape_date")),
        R.read_gold(spark, lake).select(F.lit("gold").alias("layer"), F.col("Scrape_Date").alias("scrape_date")),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("layer", "scrape_date").agg(F.count(F.lit(1)).alias("row_count"))


def restart_after_stop(spark: SparkSession, folder: str, stop_after: str = "bronze_append") -> DataFrame:
    """Stop a refresh after ``stop_after``, rerun it, and count rows per layer and date."""
    lake = _bootstrapped(spark, folder, "restart")
    listing = read_input(spark, folder, "landing_files")
    rows = landed(spark, folder)
    try:
        R.refresh(spark, lake, rows, listing, stop_after=stop_after)
    except R.Stopped:
        pass
    R.refresh(spark, lake, rows, listing)
    return layer_counts(spark, lake)


def reprocess_from_date(spark: SparkSession, folder: str, since: dt.date | None = None) -> DataFrame:
    """Run the incremental chain, then rebuild silver and gold from ``since``.

    Without ``since`` the stored silver mark is used, which pulls in the
    same-day and late rows an incremental run skips.
    """
    lake = _bootstrapped(spark, folder, "reprocess")
    overwrite_table(spark, to_bronze(landed(spark, folder), keep_source=True), lake.bronze, "scrape_date")
    R.run_silver(spark, lake)
    R.run_gold(spark, lake)
    if since is None:
        since = read_stage_marks(spark, folder).where(F.col("stage") == "silver").first()["mark"]
    return R.reprocess(spark, lake, since)


def schema_checked_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append bronze rows in two halves by date, each checked against the table."""
    lake = new_lake(spark, "append")
    rows = to_bronze(landed(spark, folder), keep_source=True)
    middle = rows.select(F.min("scrape_date").alias("lo"), F.max("scrape_date").alias("hi")).first()
    if middle["lo"] is not None:
        split = middle["lo"] + (middle["hi"] - middle["lo"]) / 2
        append_partitioned(spark, rows.where(F.col("scrape_date") <= F.lit(split)), lake.bronze, "scrape_date")
        append_partitioned(spark, rows.where(F.col("scrape_date") > F.lit(split)), lake.bronze, "scrape_date")
    stored = R.read_bronze(spark, lake)
    return stored.groupBy("scrape_date").agg(F.count(F.lit(1)).alias("row_count"))


def rows_per_scrape_date(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_rows(spark, folder).groupBy("scrape_date").agg(F.count(F.lit(1)).alias("row_count"))


def max_scrape_date(spark: SparkSession, folder: str) -> DataFrame:
    """Newest scrape date and row count of each layer, computed in one pass."""
    bronze = bronze_rows(spark, folder)
    silver = to_silver(bronze)
    parts = [
        bronze.agg(F.lit("bronze").alias("layer"), F.max("scrape_date").alias("max_date"), F.count(F.lit(1)).alias("row_count")),
        silver.agg(F.lit("silver").alias("layer"), F.max("scrape_date").alias("max_date"), F.count(F.lit(1)).alias("row_count")),
        to_gold(silver).agg(F.lit("gold").alias("layer"), F.max("Scrape_Date").alias("max_date"), F.count(F.lit(1)).alias("row_count")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
