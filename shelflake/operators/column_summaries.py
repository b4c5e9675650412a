"""Stored daily summaries of every column, combined into reports over any range of dates.

A summary holds counts, sums, extremes and two sketches, all of which add up: a
report over a month reads one row per date and column, however many listings
there were, and a date that arrives late or again renews only its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from shelflake.sources.tables import read_table, replace_partitions

# Ranks in a quantile sketch of this size are off by about 0.3 percent, distinct counts by 1.6.
_QUANTILE_SIZE = 1000
_DISTINCT_LOG_SIZE = 12

SCHEMA = StructType()
for _type, _names in {
    "string": ["column_name"],
    "long": ["n", "nulls"],
    "double": ["total", "squares", "min_value", "max_value"],
    "binary": ["quantiles", "distinct"],
    "date": ["scrape_date"],
}.items():
    for _name in _names:
        SCHEMA.add(_name, _type)


def _summary(name: str, number: bool) -> Column:
    """Of one column and date; ``squares`` are those of the distances from the date's mean."""
    column = F.col(f"`{name}`")
    value = column.cast("double") if number else F.lit(None).cast("double")
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(column).alias("n"),
        F.count_if(column.isNull()).alias("nulls"),
        F.sum(value).alias("total"),
        (F.var_pop(value) * F.count(value)).alias("squares"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (F.kll_sketch_agg_double(value, _QUANTILE_SIZE) if number else F.lit(None).cast("binary")).alias("quantiles"),
        F.hll_sketch_agg(column.cast("string"), _DISTINCT_LOG_SIZE).alias("distinct"),
    )


def renew_summaries(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Store the summaries of all dates in ``rows``, which holds every row of those dates."""
    columns = [field for field in rows.schema.fields if field.name != "scrape_date"]
    names = [f"c{k}" for k in range(len(columns))]
    summaries = [_summary(field.name, isinstance(field.dataType, NumericType)).alias(name) for field, name in zip(columns, names)]
    daily = rows.groupBy("scrape_date").agg(*summaries).select(F.inline(F.array(*names)), "scrape_date")
    replace_partitions(spark, daily, path, "scrape_date")


def monthly_profile(spark: SparkSession, path: str) -> DataFrame:
    """Counts, moments, extremes, median and distinct values of every column per month, from the stored summaries alone."""
    stored = read_table(spark, path, SCHEMA, "scrape_date")
    merged = stored.groupBy(F.trunc("scrape_date", "month").alias("month"), "column_name").agg(
        F.sum("n").alias("n"),
        F.sum("nulls").alias("nulls"),
        F.sum("total").alias("total"),
        F.collect_list(F.when(F.col("total").isNotNull(), F.struct("n", "total", "squares"))).alias("days"),  # 31 at most
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("quantiles", _QUANTILE_SIZE).alias("quantiles"),
        F.hll_union_agg("distinct").alias("distinct"),
    )
    mean = F.col("total") / F.when(F.col("n") > 0, F.col("n"))
    apart = F.aggregate("days", F.lit(0.0), lambda sum_, day: sum_ + day.squares + day.n * F.pow(day.total / day.n - F.col("mean"), 2))
    known = F.col("total").isNotNull()
    return merged.withColumn("mean", mean).select(
        "month",
        "column_name",
        "n",
        "nulls",
        "mean",
        F.when(known & (F.col("n") > 1), F.sqrt(apart / (F.col("n") - 1))).alias("stddev"),
        "min_value",
        "max_value",
        F.when(known, F.kll_sketch_get_quantile_double("quantiles", F.lit(0.5))).alias("median"),
        F.when(F.col("n") > 0, F.hll_sketch_estimate("distinct")).otherwise(0).alias("distinct_values"),
    )
