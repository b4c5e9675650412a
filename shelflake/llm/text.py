"""Text helpers shared by the corpus operators, as column expressions.

Words are runs of characters other than the six ASCII spaces, and letters are
lower-cased for A-Z only, so results do not depend on a locale or a Unicode
version. Content is identified by two independent 64-bit hashes, since one
would collide by chance in corpora of billions of texts.
"""

from __future__ import annotations

import shelflake
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ship this package's code to executors by value, so their Python workers
# need not have the package installed or on their path.
cloudpickle.register_pickle_by_value(shelflake)

SPACES = "\t\n\x0b\f\r "
WORD = r"[^\x20\x09-\x0D]+"
_GAP = r"[\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def filled(text: str | Column) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, all other characters as they are."""
    return F.translate(text, _UPPER, _UPPER.lower())


def words(text: Column) -> Column:
    """The text's words in order; an empty array for a text without words."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _GAP))


def content_key(*columns: Column) -> Column:
    """128 bits that identify the values, as a struct of two longs."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit("second"), *columns).alias("b"))


def with_results(rows: DataFrame, row: str, results: list[str]) -> DataFrame:
    """The input's own columns, kept in struct ``row``, followed by ``results``.

    Operators keep their input row packed while they work, so that a column of
    the input never clashes with a working column. An input column named like
    a result is replaced by it.
    """
    taken = {name.lower() for name in results}
    kept = [F.col(f"{row}.`{name}`").alias(name) for name in rows.schema[row].dataType.names if name.lower() not in taken]
    return rows.select(*kept, *results)
