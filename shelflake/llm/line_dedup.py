"""Drop lines that many documents share.

Lines are compared by a key: stripped at both ends, A-Z lower-cased. Every
document counts once for each of its keys, partial counts are summed before
the shuffle, and keys found in too many documents lose all their lines. The
lines travel as hashes with their positions; only at the end does the text meet
the positions to drop, in one join on the text's own hash. The smaller side of each
join is written out first: Spark splits a line or text that is very frequent over
several tasks only where no aggregation feeds the join directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.llm.text import SPACES, content_key, filled, lower_ascii, with_results
from shelflake.session import shared_dir


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _keys(text: Column) -> Column:
    """A hash for each line's key, NULL for a line of spaces only."""
    return F.transform(_lines(lower_ascii(text)), lambda line: _key(F.btrim(line, F.lit(SPACES))))


def _key(line: Column) -> Column:
    return F.when(line != "", content_key(line))


def _keep_flags(dropped: Column) -> Column:
    """True and False by position, up to the last of the sorted positions in ``dropped``."""

    def run(at: Column, i: Column) -> Column:
        kept = at - F.coalesce(F.get(dropped, i - 1), F.lit(-1)) - 1
        return F.concat(F.array_repeat(F.lit(True), kept), F.array(F.lit(False)))

    return F.flatten(F.transform(dropped, run))


def drop_common_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Documents without the lines whose key occurs in ``min_documents`` documents or more.

    Replaces ``text`` and adds ``n_lines`` (before dropping) and ``n_dropped``.
    A NULL or empty text is one empty line. Lines of spaces only have no key
    and stay. Each row counts as a document, repeated rows too. A document
    that loses all lines keeps an empty text. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    text = filled("text")
    keyed = docs.select(content_key(text).alias("doc"), _keys(text).alias("keys"))
    keyed = keyed.where(F.exists("keys", lambda key: key.isNotNull())).checkpoint()
    found = keyed.select(F.explode(F.array_distinct("keys")).alias("key"))
    common = found.where("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents).select("key").checkpoint()
    placed = keyed.select("doc", F.posexplode("keys").alias("at", "key")).where("key is not null")
    drops = placed.join(common, "key", "left_semi").groupBy("doc").agg(F.sort_array(F.collect_set("at")).alias("dropped")).checkpoint()

    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), content_key(text).alias("doc"))
    # Positions are small and spread evenly, so they are hashed; a merge join would sort whole texts.
    flagged = rows.join(drops.hint("shuffle_hash"), "doc", "left").select("row", _lines(filled("row.text")).alias("lines"), _keep_flags(F.col("dropped")).alias("keep"))
    # Both results read the flags, so these are computed once for each text and not once for each line.
    kept = F.filter("lines", lambda line, i: F.coalesce(F.get("keep", i), F.lit(True)))
    cleaned = flagged.select(
        "row",
        F.array_join(kept, "\n").alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.size(F.filter("keep", lambda k: ~k)), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
    return with_results(cleaned, "row", ["text", "n_lines", "n_dropped"])
