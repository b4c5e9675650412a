"""Mix sources to target weights by systematic sampling.

Every source has a target in words, and each of its documents the same
expected number of copies: the source's target over its size. Documents are
put in order within their source, the expected copies are summed along that
order from one random offset, and a document is taken once for every whole
number that the running sum crosses. Ordering by size bounds the difference
between the words taken and the target by the size of the longest document.

The order is a range-partitioned sort, so a source that holds a large share of
the corpus is spread over many tasks; only counts per partition are summed up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflake.llm.text import WORD, content_key, filled, with_results
from shelflake.operators.sequence import sequence_number

# Expected copies and offsets are whole multiples of 2**-24, so the running sum
# is exact for up to 10**11 documents of a source.
_STEPS = 1 << 24


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> Column:
    """Weights dealt out in turn to the sources in code-point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, max_repeat: float) -> DataFrame:
    """One row per source: its size and its target in words.

    The total is ``total_share`` times all words, shared by weight. No target
    exceeds ``max_repeat`` times its source; what that cuts off is shared among
    the others by weight, which ends at one common level of words per weight.
    Sources are ordered by the level at which they reach their limit, and
    running sums over that order give the level directly. The windows run over
    one row per source, not over documents.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = per_source.select("source", "source_size", cyclic_weights(per_source, weights).alias("weight")).select(
        "*", (F.col("source_size") * float(max_repeat)).alias("limit")
    )
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * float(total_share)
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    levels = limits.select("*", level.alias("level"))
    reached = F.max(F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(reached * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    total_share: float = 1.5,
    max_repeat: float = 2.0,
    seed: int = 7,
    keep_text: bool = True,
) -> DataFrame:
    """Every document with its ``size`` in words and the ``copies`` to take.

    Adds ``size``, ``source_size``, ``target`` and ``copies``, replacing input
    columns of those names. A NULL text has size 0, documents without a source
    form a source of their own, and a source without words takes no copies.
    Repeated rows count as documents of their own. An empty table gives no
    rows. With ``keep_text`` off the text is dropped before the sort.
    """
    text = filled("text")
    columns = [F.col(f"`{name}`") for name in docs.columns if keep_text or name.lower() != "text"]
    rows = docs.select(
        F.struct(*columns).alias("row"),
        F.col("source"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size"),
        content_key(F.col("doc_id"), text).alias("key"),
    )
    targets = source_targets(rows, weights, total_share, max_repeat)
    placed = sequence_number(rows, ["size", "key"], "place", ["source"])
    priced = placed.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    step = F.floor(F.coalesce(F.try_divide(F.col("target"), F.col("source_size").cast("double")), F.lit(0.0)) * _STEPS)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(_STEPS))
    crossed = priced.select(
        "row", "size", "source_size", "target", step.alias("step"), offset.alias("offset"), F.col("place").alias("place")
    )

    def crossings(place: Column) -> Column:
        return F.shiftright(place * F.col("step") + F.col("offset"), 24)

    copies = crossings(F.col("place")) - crossings(F.col("place") - 1)
    return with_results(crossed.withColumn("copies", copies), "row", ["size", "source_size", "target", "copies"])


def mix_sources(docs: DataFrame, **parameters: object) -> DataFrame:
    """The mixed corpus: each document repeated as often as the mix takes it.

    Columns are those of ``docs``; see ``plan_mix`` for the parameters.
    """
    whole = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document")
    planned = plan_mix(docs.select(whole, "doc_id", "text", "source"), keep_text=False, **parameters)
    repeats = planned.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeats.select("document.*")
