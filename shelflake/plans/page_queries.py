"""Queries over stored result pages and run-file CSVs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import extraction as X
from shelflake.operators.layers import distinct_landed
from shelflake.plans.layer_queries import landed, new_lake
from shelflake.sources.run_files import read_run_files, write_run_files
from shelflake.sources.tables import read_input


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "result_pages")


def extract_cards(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_cards(_pages(spark, folder))


def extract_card_fields(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_card_fields(_pages(spark, folder))


def extract_star_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_star_histogram(_pages(spark, folder))


def extraction_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return X.extraction_quality(_pages(spark, folder))


def pages_to_run_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Turn stored pages into run batches, write one CSV folder per run, read back."""
    lake = new_lake(spark, "page-runs")
    target = f"{lake.root}/landing"
    write_run_files(X.pages_to_batches(_pages(spark, folder)), target)
    return read_run_files(spark, target)


def csv_export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the distinct landed rows as one CSV folder per run file and read them back."""
    lake = new_lake(spark, "csv")
    target = f"{lake.root}/landing"
    write_run_files(distinct_landed(landed(spark, folder)), target)
    return read_run_files(spark, target)
