"""Distributed 1-based numbering of rows in a given order, overall or per group.

A window over a whole frame, or over one very large group, would pull all of
its rows into one task. Instead the frame is range-partitioned by the sort,
so a large group spreads over several partitions; each partition counts its
rows per group (one small row per partition and group); a running sum over
those counts gives each group's offset in each partition; and a row's
number is that offset plus its place among its group's rows in the
partition, where they are contiguous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.session import shared_dir

# monotonically_increasing_id puts the partition index in the upper 31 bits.
_PARTITION_SHIFT = 33


def sequence_number(df: DataFrame, order: list[str], name: str, groups: list[str] | None = None) -> DataFrame:
    """Add column ``name``: each row's 1-based position in ``order`` within its group.

    Without ``groups`` the whole frame is one group. The sorted frame is
    checkpointed to the shared folder, so the numbering does not depend on
    re-running the sort; ``groups`` plus ``order`` should make rows unique
    for a repeatable result.
    """
    groups = list(groups or [])
    shared_dir(df.sparkSession)
    sorted_df = df.orderBy(*groups, *order).withColumn("_rowid", F.monotonically_increasing_id()).checkpoint(eager=True)
    with_part = sorted_df.withColumn("_part", F.shiftright("_rowid", _PARTITION_SHIFT))
    keys = ["_part", *groups]
    counts = with_part.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_rowid").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)],
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    # Group values may be NULL, so the keys are matched null-safely.
    match = [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(keys)]
    numbered = with_part.join(offsets, match).drop(*[f"_o{i}" for i in range(len(keys))])
    number = F.col("_offset") + (F.col("_rowid") - F.col("_first")) + 1
    return numbered.withColumn(name, number.cast("bigint")).drop("_rowid", "_part", "_offset", "_first")


def global_sequence(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number the whole frame 1..n in ``order``."""
    return sequence_number(df, order, name)
