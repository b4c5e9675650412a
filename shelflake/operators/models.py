"""Learned models: category from title, and discount anomalies.

Both are trained with distributed Spark jobs: the classifier with Spark ML
(tokenize, hash, naive Bayes: one aggregation pass), the anomaly
model with per-category robust statistics from mergeable quantile sketches.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.operators.joins import checked_broadcast

# Size of the hashed word space: large enough for title vocabularies, small
# enough that per-task naive Bayes buffers (features x classes) stay small.
HASH_FEATURES = 1 << 16


def train_category_classifier(train: DataFrame, smoothing: float = 0.2):
    """Fit title → category: lower-cased word tokens, hashed counts, multinomial naive Bayes.

    Naive Bayes models word counts directly, so no IDF weighting is applied.
    """
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="Category", outputCol="label", handleInvalid="skip"),
            RegexTokenizer(inputCol="Title", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="features", numFeatures=HASH_FEATURES),
            NaiveBayes(
                featuresCol="features", labelCol="label", weightCol="weight", smoothing=smoothing, modelType="multinomial"
            ),
        ]
    )
    # Listings recur across runs: train once per distinct (title, category),
    # weighted by how often it was seen, and keep that small frame cached
    # across the fitting passes.
    pairs = (
        train.where(F.col("Category").isNotNull() & F.col("Title").isNotNull())
        .groupBy("Title", "Category")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        return pipeline.fit(pairs)
    finally:
        pairs.unpersist()


def predict_categories(model, titles: DataFrame) -> DataFrame:
    """Predicted category for each row of ``titles`` (column ``Title``)."""
    labels = model.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    features = PipelineModel(model.stages[1:])
    return to_name.transform(features.transform(titles)).select("Title", "predicted")


def category_from_title(silver: DataFrame, split: dt.date) -> DataFrame:
    """Train on rows before ``split``; predict each distinct later title."""
    train = silver.where(F.col("scrape_date") < F.lit(split)).select("Title", "Category")
    held = silver.where(F.col("scrape_date") >= F.lit(split)).select("Title").distinct()
    return predict_categories(train_category_classifier(train), held)


def discount_anomalies(mart: DataFrame, threshold: float = 3.5, accuracy: int = 10_000) -> DataFrame:
    """Flag listings whose price-to-list-price ratio is unusual for their category.

    Per category the model learns the median ratio and its interquartile
    range, scaled to a standard deviation (IQR / 1.349); a listing's robust
    z-score is its distance from the median in those units. Listings above
    ``threshold``, or priced above their list price, are flagged. All three
    quartiles come from one pass of a mergeable quantile sketch, so a hot
    category costs no more than a small one.
    """
    rows = mart.withColumn("ratio", F.try_divide(F.col("Current_Price"), F.col("MRP")))
    quartiles = F.percentile_approx("ratio", [0.25, 0.5, 0.75], accuracy)
    model = rows.groupBy("Product_Category").agg(quartiles.alias("q")).select(
        "Product_Category",
        F.col("q")[1].alias("median"),
        ((F.col("q")[2] - F.col("q")[0]) / F.lit(1.349)).alias("spread"),
    )
    z = F.when(F.col("spread") > 0, F.abs(F.col("ratio") - F.col("median")) / F.col("spread"))
    return rows.join(checked_broadcast(model), "Product_Category").select(
        "Product_Category",
        "Product_Name",
        "Scrape_Date",
        "Current_Price",
        "MRP",
        "ratio",
        "median",
        "spread",
        z.alias("score"),
        # A list price of 0 has no ratio and cannot be right; without a spread only the ratio counts.
        (F.coalesce(z > threshold, F.lit(False)) | F.coalesce(F.col("ratio") > 1, F.col("MRP") == 0, F.lit(False))).alias("is_anomaly"),
    )
