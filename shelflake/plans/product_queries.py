"""Queries about products: identity, categories, anomalies, recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import models as M
from shelflake.operators import products as P
from shelflake.plans.layer_queries import gold_rows, silver_rows

# Runs before this date train the title classifier; later runs are held out.
CLASSIFIER_SPLIT = dt.date(2025, 7, 1)


def product_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return P.identity_clusters(silver_rows(spark, folder))


def category_from_title_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return M.category_from_title(silver_rows(spark, folder), CLASSIFIER_SPLIT)


def discount_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    return M.discount_anomalies(gold_rows(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return P.recommendations(gold_rows(spark, folder))
