"""Toxicity scores from two class-conditional Kneser-Ney character models.

Toxic expressions are often inflected or compounded, so words are modelled by
their characters: each from the three before it in the word. One model is
trained on toxic texts and one on ordinary ones. Both discount what they have
seen and back off to the same lower-order model, which counts in how many
contexts a sequence occurs over both classes; so a sequence that is merely rare
does not speak for either class.

A word's evidence is the difference of its two log-likelihoods. A text's score
comes from the evidence beyond a margin, per word, so that long texts do not
score higher by their length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shelflake.llm.word_batches import in_slices, lower_words

# Characters are told apart as 64 symbols, and sequences of four as 24 bits. That
# bounds the model whatever the corpus: at most 2**24 sequences.
_BITS = 6
_ORDER = 4
_DISCOUNT = 0.75

# Labelled rows that a model is fitted on, about; more are thinned out evenly.
MAX_LABELLED = 200_000


def symbol_table() -> np.ndarray:
    """A symbol for each code point: 0 ends a word, 1 is any non-letter, a-z have their own, others share."""
    symbols = np.ones(0x110000, dtype=np.uint8)
    for code in range(0x80, 0x110000):
        if unicodedata.category(chr(code))[0] == "L":
            symbols[code] = 28 + code * 7 % 36
    symbols[ord("a") : ord("z") + 1] = np.arange(2, 28)
    symbols[ord("\n")] = 0
    return symbols


def sequences(words: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The four-symbol sequence that ends at each character of the words, their ends included, and its word."""
    if not words:
        return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
    codes = np.frombuffer(("\n".join(words) + "\n").encode("utf-32-le"), dtype=np.uint32)
    symbols = table[codes].astype(np.int32)
    first = np.append(True, symbols[:-1] == 0)
    places = np.arange(len(codes))
    depth = places - np.maximum.accumulate(np.where(first, places, 0))
    found = symbols.copy()
    for back in range(1, _ORDER):
        found[back:] |= np.where(depth[back:] >= back, symbols[:-back], 0) << (_BITS * back)
    return found, np.cumsum(first) - 1


class Evidence:
    """Log-likelihood of toxic over ordinary text, by sequence and by context for sequences never seen."""

    def __init__(self, table: np.ndarray, found: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> None:
        self.table = table
        contexts, context = np.unique(found >> _BITS, return_inverse=True)
        shorter, short = np.unique(found & ((1 << _BITS * (_ORDER - 1)) - 1), return_inverse=True)
        before = np.bincount(short)
        _, group = np.unique(shorter >> _BITS, return_inverse=True)
        shared = (before / np.bincount(group, weights=before)[group])[short]
        seen, unseen = [], []
        for counts in (ordinary, toxic):
            total = np.bincount(context, weights=counts)
            kinds = np.bincount(context, weights=counts > 0)
            left = np.where(total > 0, _DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            seen.append(np.maximum(counts - _DISCOUNT, 0) / np.maximum(total, 1)[context] + left[context] * shared)
            unseen.append(left)
        self.by_context = np.zeros(1 << _BITS * (_ORDER - 1), dtype=np.float32)
        self.by_context[contexts] = np.log(unseen[1] / unseen[0])
        self.found = found
        self.by_sequence = np.log(seen[1] / seen[0]).astype(np.float32)

    def of(self, words: list[str]) -> np.ndarray:
        """The evidence of each word."""
        found, word = sequences(words, self.table)
        if not len(self.found):
            return np.zeros(len(words))
        at = np.minimum(np.searchsorted(self.found, found), len(self.found) - 1)
        values = np.where(self.found[at] == found, self.by_sequence[at], self.by_context[found >> _BITS])
        return np.bincount(word, weights=values, minlength=len(words))


def _count(words: list[str], at: np.ndarray, toxic: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
    """How often each sequence occurs in ordinary and in toxic texts, given the word and class at each place."""
    found, word = sequences(words, table)
    distinct, place = np.unique(found, return_inverse=True)
    columns = [distinct]
    for places in (at[~toxic], at[toxic]):
        weights = np.bincount(places, minlength=len(words))[word]
        columns.append(np.bincount(place, weights=weights, minlength=len(distinct)))
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["sequence", "ordinary", "toxic"])


def _excess(docs: DataFrame, evidence: Evidence, margin: float) -> DataFrame:
    """Add ``excess`` to documents: each word's evidence beyond the margin, averaged over all words."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(evidence))
    kept = docs.select([F.col(f"`{name}`") for name in docs.columns if name.lower() != "excess"])
    at = kept.columns.index("text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = object.__new__(Evidence)
        vars(model).update(shared.value)
        for batch in in_slices(batches, at):
            words, places, counts = lower_words(batch.column(at))
            beyond = np.maximum(model.of(words) - margin, 0)[places]
            total = np.bincount(np.repeat(np.arange(len(counts)), counts), weights=beyond, minlength=len(counts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(total / np.maximum(counts, 1))], names=[*batch.schema.names, "excess"])

    return kept.mapInArrow(measure, StructType([*kept.schema.fields, StructField("excess", DoubleType())]))


def _best_cut(excess: np.ndarray, toxic: np.ndarray, default: float) -> float:
    """The excess from which calling a text toxic gives the best F1, or ``default`` without texts of both classes."""
    if toxic.all() or not toxic.any():
        return default
    order = np.argsort(-excess, kind="stable")
    values, hits = excess[order], np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(len(values)) + 1 + toxic.sum())
    f1[:-1][values[:-1] == values[1:]] = 0  # equal values cannot be parted
    best = int(f1.argmax())
    below = values[best + 1] if best + 1 < len(values) else 0.0
    return float((values[best] + below) / 2) or default


class Scorer:
    """The fitted evidence, its margin, and the excess at which a text counts as toxic."""

    def __init__(self, evidence: Evidence, margin: float, cut: float) -> None:
        self.evidence, self.margin, self.cut = evidence, margin, cut


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, margin: float = 1.5) -> Scorer:
    """Fit both models on labelled documents, and the cut between the classes on a fifth kept apart.

    ``labels`` holds doc_id and toxic (0 or 1). Of more than ``max_labelled``
    labelled rows, an even share by hash of the id is taken, which bounds the
    table sent to the tasks; all texts of those rows are counted in full.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic is not null")
    share = min(1.0, max_labelled / max(1, usable.count()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    taken = usable.where(draw < int(share * 1_000_000)).withColumn("apart", F.pmod(draw, F.lit(5)) == 0)
    labelled = docs.select("doc_id", "text").join(F.broadcast(taken), "doc_id").select("text", "toxic", "apart")
    shared = docs.sparkSession.sparkContext.broadcast(symbol_table())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 0):
            words, at, counts = lower_words(batch.column(0))
            toxic = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(bool), counts)
            yield _count(words, at, toxic, shared.value)

    found = labelled.where("not apart").select("text", "toxic").mapInArrow(count, "sequence long, ordinary long, toxic long")
    model = found.groupBy("sequence").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toPandas()
    model = model.sort_values("sequence")
    evidence = Evidence(shared.value, model["sequence"].to_numpy(np.int32), model["ordinary"].to_numpy(float), model["toxic"].to_numpy(float))
    apart = _excess(labelled.where("apart").select("text", "toxic"), evidence, margin).select("excess", "toxic").toPandas()
    return Scorer(evidence, margin, _best_cut(apart["excess"].to_numpy(float), apart["toxic"].to_numpy(bool), default=0.1))


def score_toxicity(docs: DataFrame, scorer: Scorer, at_cut: float = 0.3) -> DataFrame:
    """Add ``score``, 0 to 1, to documents; only their text is looked at.

    A text whose excess lies at the fitted cut scores ``at_cut``. A NULL or empty
    text scores 0. All rows are kept and an input column ``score`` is replaced.
    """
    half = scorer.cut * (1 - at_cut) / at_cut
    kept = docs.select([F.col(f"`{name}`") for name in docs.columns if name.lower() != "score"])
    measured = _excess(kept, scorer.evidence, scorer.margin)
    return measured.withColumn("score", F.col("excess") / (F.col("excess") + half)).drop("excess")


def held_out(doc_id: Column) -> Column:
    """Rows kept from training, to measure on: a quarter of all ids."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2
