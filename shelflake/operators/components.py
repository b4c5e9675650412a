"""Connected components of a graph, by spreading labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.session import shared_dir


def connected(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in links ``(a, b)``; a component is named by its least node.

    Each round a node takes the least label among its neighbours' and its own,
    then the label of that label, which halves long chains. It ends when a
    round changes nothing, however many that takes.
    """
    shared_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component"))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        stepped = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        hops = stepped.select(F.col("node").alias("component"), F.col("component").alias("hop"))
        jumped = stepped.join(hops, "component").select("node", "old", F.col("hop").alias("component")).checkpoint()
        labels = jumped.select("node", "component")
        if jumped.where(F.col("component") != F.col("old")).isEmpty():
            return labels
