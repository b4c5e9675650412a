"""Joins against small derived tables, broadcast only after checking their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.session import shared_dir

# Largest derived table sent whole to every executor. Rows here are one per
# category, per category and date, or per category and price band: a few
# dozen bytes each, so the cap keeps a broadcast under a few megabytes.
BROADCAST_MAX_ROWS = 50_000


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast if it holds at most ``max_rows`` rows.

    The table is written once to the shared checkpoint folder and counted
    there, so its size is known before the join is planned, it is not
    computed again for the join, and nothing stays cached afterwards. Above
    the cap it is returned unmarked and the join shuffles both sides, with
    adaptive execution splitting skewed partitions.
    """
    shared_dir(small.sparkSession)
    kept = small.checkpoint(eager=True)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return kept
