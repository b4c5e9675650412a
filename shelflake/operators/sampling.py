"""Approximate figures and review samples.

Sketches keep per-group state small and mergeable, so a category holding a
third of all rows costs no more than any other: ``approx_count_distinct`` is
a HyperLogLog++ sketch and ``percentile_approx`` a mergeable quantile
summary, both combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch. At 0.02 the
# error stays within 5% (2.5 standard deviations) about 99% of the time.
DISTINCT_RSD = 0.02

# Quantile summary accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group: str, column: str, alias: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.groupBy(group).agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(alias))


def approx_quartiles(df: DataFrame, group: str, column: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx(column, [0.25, 0.5, 0.75], accuracy)
    return df.groupBy(group).agg(q.alias("_q")).select(
        group,
        F.col("_q")[0].cast("double").alias("p25"),
        F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p75"),
    )


def stratified_sample(df: DataFrame, fraction: float, seed: int, key: list[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With one fraction for every stratum, an independent draw per row is a
    stratified sample: each category keeps about ``fraction`` of its rows.
    The draw is a hash of the seed and the row's ``key`` columns (all of them by
    default), so the same seed gives the same rows however they are stored or
    partitioned; rows of equal key are kept or left out together.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{name}`") for name in key or df.columns]), F.lit(1 << 30))
    return df.where(draw < int(fraction * (1 << 30)))
