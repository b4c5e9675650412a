"""Queries about markets over time, and marts built beside the dashboard's.

Each takes ``(spark, folder)`` with the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import market as M
from shelflake.operators.layers import to_bronze, to_silver
from shelflake.operators.product_texts import product_texts
from shelflake.operators.products import recommendation_hits
from shelflake.plans.gated_refresh import refresh_validated
from shelflake.plans.layer_queries import bronze_rows, gold_rows, landed, new_lake, silver_rows
from shelflake.sources.tables import overwrite_table


def validated_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all layers with a gate before each; report how far every run file came."""
    return refresh_validated(spark, new_lake(spark, "validated"), landed(spark, folder))


def product_text_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Write one text record per product as a gold table and return the table."""
    mart = new_lake(spark, "texts").text_mart
    texts = product_texts(silver_rows(spark, folder))
    overwrite_table(spark, texts, mart, "last_seen")
    stored = spark.read.schema(texts.schema).parquet(mart)
    return stored.select(*texts.columns)


def category_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated revenue and market share per category, with fractions of a thousand sales kept."""
    return M.category_revenue(to_silver(bronze_rows(spark, folder), sales_rule="exact"))


def price_index_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """How prices of a category move from week to week, whatever products come and go."""
    return M.price_index(gold_rows(spark, folder))


def listing_churn_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Products kept, new and gone in each run of a category."""
    return M.listing_churn(to_silver(to_bronze(landed(spark, folder), keep_source=True), carry=("source_file",)))


def recommendation_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """How well recommendations hold on the next scrape date."""
    return recommendation_hits(gold_rows(spark, folder))


def discount_against_history(spark: SparkSession, folder: str) -> DataFrame:
    """Claimed discounts beside those against each product's usual price."""
    return M.discount_against_history(gold_rows(spark, folder))
