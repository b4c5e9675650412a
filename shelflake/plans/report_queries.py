"""Report queries: data quality, dashboard analytics and estimates.

Each takes ``(spark, folder)`` with the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelflake import schemas
from shelflake.operators import analytics as A
from shelflake.operators import quality as Q
from shelflake.operators.layers import to_bronze, to_gold, to_silver
from shelflake.operators.pages import duplicate_captures, search_page_grid as page_grid
from shelflake.operators.sampling import approx_distinct, approx_quartiles, stratified_sample
from shelflake.plans import refresh as R
from shelflake.plans.layer_queries import gold_rows, landed, new_lake, read_stage_marks, silver_rows
from shelflake.sources.catalog import catalog_objects, register_lake
from shelflake.sources.tables import read_input, read_table, replace_partitions

# --- quality -------------------------------------------------------------------


def null_profile_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return Q.null_profile(to_bronze(landed(spark, folder)))


def null_profile_gold(spark: SparkSession, folder: str) -> DataFrame:
    return Q.null_profile(gold_rows(spark, folder))


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Q.column_summary(silver_rows(spark, folder).drop("scrape_date"))


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.file_quality(landed(spark, folder), read_input(spark, folder, "landing_files"))


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write every rejected distinct landed row next to silver; return the table."""
    lake = new_lake(spark, "quarantine")
    Q.rejected_rows(landed(spark, folder)).write.mode("overwrite").partitionBy("reason").parquet(lake.quarantine)
    columns = ["source_file", "Category", "Product_ID", "reason", "Title", "Price_After_Discount", "MRP", "TIMESTAMP"]
    schema = StructType([StructField(name, StringType()) for name in columns])
    return read_table(spark, lake.quarantine, schema, "reason")


def preview_bronze(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first bronze rows in run file and listing order."""
    rows = to_bronze(landed(spark, folder), keep_source=True)
    order = [F.col("source_file"), F.col("Category"), F.col("Product_ID").try_cast("int"), F.col("Product_ID")]
    return Q.preview(rows, n, order).select("source_file", *schemas.BRONZE_COLUMNS)


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_deliveries(landed(spark, folder))


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    bronze = to_bronze(landed(spark, folder), keep_source=True)
    mark = read_stage_marks(spark, folder).where(F.col("stage") == "silver")
    return Q.late_files(bronze, read_input(spark, folder, "landing_files"), mark)


def category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return Q.category_coverage(landed(spark, folder), read_input(spark, folder, "scrape_targets"))


# --- dashboard analytics ---------------------------------------------------------


def category_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_daily_summary(gold_rows(spark, folder))


def latest_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return A.latest_per_category(gold_rows(spark, folder))


def top_discounts_latest(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_discounts(gold_rows(spark, folder))


def best_rated_in_budget(spark: SparkSession, folder: str) -> DataFrame:
    return A.best_rated_in_budget(gold_rows(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    return A.price_history(gold_rows(spark, folder))


def price_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return A.price_drop_alerts(gold_rows(spark, folder))


def product_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return A.product_first_last_seen(gold_rows(spark, folder))


def new_and_dropped_products(spark: SparkSession, folder: str) -> DataFrame:
    return A.new_and_dropped(gold_rows(spark, folder))


def review_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return A.review_velocity(gold_rows(spark, folder))


def search_rank_tracking(spark: SparkSession, folder: str) -> DataFrame:
    return A.search_rank(landed(spark, folder))


def negative_discount_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.negative_discounts(gold_rows(spark, folder))


def histogram_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    return A.histogram_rating_gap(gold_rows(spark, folder))


# --- pages and catalog ---------------------------------------------------------


def search_page_grid(spark: SparkSession, folder: str) -> DataFrame:
    return page_grid(read_input(spark, folder, "scrape_targets"))


def duplicate_page_captures(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_captures(read_input(spark, folder, "result_pages"))


def register_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver and gold, register them and the latest view; list the objects."""
    lake = new_lake(spark, "catalog")
    replace_partitions(spark, silver_rows(spark, folder), lake.silver, "scrape_date")
    replace_partitions(spark, to_gold(R.read_silver(spark, lake)), lake.gold, "Scrape_Date")
    register_lake(spark, lake)
    register_lake(spark, lake)
    return catalog_objects(spark, lake.database)


# --- estimates and samples -------------------------------------------------------


def approx_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct(silver_rows(spark, folder), "Category", "Product_Name", "approx_products")


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_quartiles(gold_rows(spark, folder), "Product_Category", "Current_Price")


def stratified_listing_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    listing = ("source_file", "Category", "Product_ID")  # tells listings apart that are equal otherwise
    rows = to_silver(to_bronze(landed(spark, folder), keep_source=True), carry=(listing[0], listing[2]))
    sample = stratified_sample(rows, fraction, seed, list(listing))
    return sample.select("Category", "Product_Name", "Price_After_Discount", "scrape_date")

