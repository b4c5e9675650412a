"""Quality rules: base counts, and distance from how a language is written.

A document is compared with a reference of its language in two histograms: the
classes of its characters (small and capital letters, digits, punctuation,
symbols) and its most common words. The Jensen-Shannon distance is 0 for equal
histograms and 1 for disjoint ones. Short documents have noisy histograms, so
each comparison applies from a minimum length only.

References are counted from the corpus itself, over all documents that pass the
base rules and consist mostly of plain letters, and blended with the counts of all languages together, so that a
language with little text is not judged by its few documents alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflake.llm.text import WORD, filled, with_results, words
from shelflake.session import shared_dir

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it "
    "der die und das den von zu mit ist ein "
    "le la les des et que une est pour dans "
    "el los las de y en un por con se"
).split()

# Characters other than letters and white space, sorted into classes below.
_NO_MARK = r"[\p{L}\p{M}\s]+"
_NO_CAPITAL = r"[^\p{Lu}]+"
_CLASSES = {"digits": r"[^\p{N}]+", "stops": r"[^.,;:!?'\"()-]+", "symbols": r"[^#*$%&|<>]+"}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _count_chars(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")).cast("bigint")


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word windows that occur twice or more in the text.

    Windows are compared by hash. Where some repeat, they are sorted by hash
    with their positions, so that equal ones are neighbours; the positions of
    repeated windows, in order, then tell how many words they cover together.
    """
    windows = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    hashed = rows.withColumn("windows", F.when(F.size("words") >= 3, F.slice(windows, F.lit(1), F.size("words") - 2)))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    ordered = hashed.withColumn("placed", F.when(repeats, placed))
    again = F.filter(
        "placed",
        lambda x, i: F.coalesce(x["hash"] == F.get("placed", i - 1)["hash"], F.lit(False))
        | F.coalesce(x["hash"] == F.get("placed", i + 1)["hash"], F.lit(False)),
    )
    starts = ordered.withColumn("starts", F.array_sort(F.transform(again, lambda x: x["at"])))
    covered = F.transform("starts", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - at, F.lit(3))))
    total = F.aggregate(covered, F.lit(0).cast("bigint"), lambda total, n: total + n)
    return starts.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("bigint"))).drop("windows", "placed", "starts")


def _histograms(rows: DataFrame) -> DataFrame:
    """Add ``characters`` and ``common``: counts by character class, and by common word with all others last.

    The common words of a text are written as one character each, so that
    counting one of them is a search in a short string.
    """
    listed = F.array(*[F.lit(word) for word in COMMON_WORDS])
    letter = F.transform(F.filter("words", lambda w: w.isin(COMMON_WORDS)), lambda w: F.char(F.array_position(listed, w) + 47))
    coded = rows.withColumn("coded", F.array_join(letter, ""))
    found = [F.length("coded") - F.length(F.replace("coded", F.lit(chr(48 + i)), F.lit(""))) for i in range(len(COMMON_WORDS))]
    known = [_count_chars(F.col("marks"), pattern) for pattern in _CLASSES.values()]
    letters = F.col("word_chars") - F.length("marks") - F.col("capitals")
    others = F.length("marks") - reduce(Column.__add__, known)
    characters = F.array(letters, F.col("capitals"), *known, others)
    common = F.array(*found, F.col("n_words") - F.length("coded"))
    return coded.select("*", characters.cast("array<double>").alias("characters"), common.cast("array<double>").alias("common"))


def measure(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Counts of every document: the input packed as ``row``, its ``lang``, the base counts and both histograms."""
    text = filled("text")
    columns = [F.col(f"`{name}`") for name in docs.columns if keep_text or name.lower() != "text"]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    rows = docs.select(
        F.struct(*columns).alias("row"),
        F.col("lang"),
        words(text).alias("words"),
        F.regexp_replace(text, _NO_MARK, "").alias("marks"),
        _count_chars(text, _NO_CAPITAL).alias("capitals"),
        lines.alias("lines"),
    ).select(
        "*",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        _count_chars(F.col("marks"), _CLASSES["symbols"]).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
    )
    counted = _histograms(_repeated_words(rows.drop("lines")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counted.select("row", "lang", *BASE_COUNTS, base_failed.alias("base_failed"), "characters", "common")


def language_references(measured: DataFrame, prior_words: float = 5000.0, min_plain_share: float = 0.85) -> DataFrame:
    """One row per language: its histograms as shares, blended with ``prior_words`` words of the whole corpus."""
    plain = F.get("characters", F.lit(0)) >= min_plain_share * F.col("word_chars")
    sound = measured.where(~F.col("base_failed") & plain)
    size = len(_CLASSES) + 3, len(COMMON_WORDS) + 1
    sums = [F.sum(F.get(name, F.lit(i))).alias(f"{name}{i}") for name, n in zip(("characters", "common"), size) for i in range(n)]
    per_language = sound.groupBy("lang").agg(*sums)
    # One row per language, so the window over all of them is small.
    together = per_language.select("*", *[F.sum(c).over(Window.partitionBy()).alias(f"all_{c}") for c in per_language.columns if c != "lang"])

    def shares(name: str, n: int) -> Column:
        own = F.array(*[F.col(f"{name}{i}") for i in range(n)])
        every = F.array(*[F.col(f"all_{name}{i}") for i in range(n)])
        return _blend(own, every, prior_words)

    return together.select("lang", *[shares(name, n).alias(f"usual_{name}") for name, n in zip(("characters", "common"), size)])


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda total, n: total + n)


def _blend(own: Column, every: Column, prior: float) -> Column:
    total, overall = _total(own), _total(every)
    return F.zip_with(own, every, lambda n, m: (n + prior * m / overall) / (total + prior))


def jensen_shannon(counts: Column, shares: Column) -> Column:
    """Distance of a histogram of counts from one of shares, 0 to 1; NULL for an empty histogram."""
    total = _total(counts)

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    parts = F.zip_with(counts, shares, lambda n, q: part(n / total, q) + part(q, n / total))
    return F.when(total > 0, F.sqrt(F.greatest(F.lit(0.0), _total(parts) / 2)))


def judge(
    measured: DataFrame,
    references: DataFrame,
    max_characters: float = 0.18,
    max_common: float = 0.19,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Add ``characters_distance``, ``common_distance`` and ``kept`` to measured documents.

    A document is kept if it passes the base rules and is not strange. From
    ``min_words`` words on, it is strange if both its character classes and its
    common words are further than the limits from its language. Sound texts can
    be off in one of the two, such as those with many figures or names. Where even
    a text without any listed word is near its language, as in languages that use
    none of them, the character classes decide alone.
    """
    usual = references.withColumnRenamed("lang", "of")
    compared = measured.join(usual, F.col("lang").eqNullSafe(F.col("of")), "left")
    distances = compared.withColumns(
        {
            "characters_distance": jensen_shannon(F.col("characters"), F.col("usual_characters")),
            "common_distance": jensen_shannon(F.col("common"), F.col("usual_common")),
        }
    )
    unlisted = F.array(*[F.lit(0.0)] * len(COMMON_WORDS), F.lit(1.0))
    untold = jensen_shannon(unlisted, F.col("usual_common")) <= max_common
    far = (F.col("characters_distance") > max_characters) & (untold | (F.col("common_distance") > max_common))
    strange = F.coalesce(far, F.lit(False)) & (F.col("n_words") >= min_words)
    return distances.withColumn("kept", ~F.col("base_failed") & ~strange)


def score_quality(docs: DataFrame, keep_text: bool = True, **limits: float) -> DataFrame:
    """Every document with its base counts, distances and the verdict ``kept``.

    A NULL or empty text has no words and fails the base rules. Documents with
    a NULL language are compared with each other. Repeated rows are judged one
    by one, an empty table gives no rows, and input columns named like a
    result are replaced. The measured rows are checkpointed, since references
    and verdicts both come from them; with ``keep_text`` off they hold no text.
    """
    shared_dir(docs.sparkSession)
    measured = measure(docs, keep_text).checkpoint()
    judged = judge(measured, language_references(measured), **limits)
    return with_results(judged, "row", [*BASE_COUNTS, "base_failed", "characters_distance", "common_distance", "kept"])
