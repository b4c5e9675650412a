"""Draw documents that resemble a target corpus.

Every run of one to three words falls into a hashed bucket. A bucket's gain is
the log ratio of its shares in the target and in all documents; a document's
weight is the sum over its runs. Random noise per document turns the highest
scores into a draw without replacement, in proportion to the weights.

The lowest score drawn is found without sorting all documents. Each task names
the middle of its remaining keys; the middle of those, weighted by how many keys
each task still has, splits all keys so that a guaranteed share of them can be
left out. What remains in the end is the exact cutoff, and only what lies above
it is sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.llm.word_batches import in_slices, words_between
from shelflake.operators.sequence import sequence_number
from shelflake.session import shared_dir

BUCKETS = 10_000
LONGEST = 3

# Words are ASCII letters and digits and all other characters beyond ASCII.
_BETWEEN = bytes(c for c in range(128) if not chr(c).isalnum())

Key = tuple[int, int]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of words in the texts, its text, and the number of words of each text.

    A-Z are lower-cased. A run is hashed as its words joined by one space; the
    hash of a longer run goes on from that of the shorter one.
    """
    words, text, _ = words_between(pc.ascii_lower(texts), _BETWEEN)
    sizes = np.bincount(text, minlength=len(texts))
    found = words.dictionary_encode()
    spelled = found.dictionary.cast(pa.large_binary()).to_pylist()
    at = found.indices.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(crc32, spelled), dtype=np.uint32, count=len(spelled))[at]
    following = np.array([b" " + word for word in spelled] or [b""], dtype=object)[at].tolist()
    buckets, texts_of = [hashes % BUCKETS], [text]
    for more in range(1, LONGEST):
        longer = map(crc32, following[more:], hashes.tolist())
        hashes = np.fromiter(longer, dtype=np.uint32, count=max(0, len(text) - more))
        inside = text[more:] == text[: len(text) - more]
        buckets.append(hashes[inside] % BUCKETS)
        texts_of.append(text[more:][inside])
    return np.concatenate(buckets), np.concatenate(texts_of), sizes


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many runs of words all texts have in each bucket. Every task sends one row a bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, dtype=np.int64)
        for batch in in_slices(batches, 0, 4 << 20):
            totals += np.bincount(features(batch.column(0))[0], minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(BUCKETS, dtype=np.int64)
    totals[[row["bucket"] for row in rows]] = [row["n"] for row in rows]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's shares, rounded down, with one run added to every bucket."""
    every, wanted = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((float(t) + 1) * every / ((float(s) + 1) * wanted) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, fixed by seed and id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)`` for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1, 4 << 20):
            buckets, text, sizes = features(batch.column(1))
            order = np.argsort(text, kind="stable")
            upto = np.append(0, np.cumsum(shared.value[buckets[order]]))
            counts = np.bincount(text, minlength=len(batch))
            ends = np.cumsum(counts)
            weights = upto[ends] - upto[ends - counts]
            luck = np.fromiter(map(noise, batch.column(0).to_pylist(), repeat(seed)), dtype=np.int64, count=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (sizes, counts, weights, weights + luck))], names=names)

    schema = "doc_id long, n_words long, n_features long, weight long, score long"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, schema)


def _middle(keys: np.ndarray) -> Key:
    """The lower median of keys, which are rows of two numbers."""
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    return tuple(keys[order[(len(keys) - 1) // 2]].tolist())


def _weighted_middle(medians: Iterable[tuple[Key, int]]) -> Key:
    """The least median that at least half of all keys belong to, or to lesser ones."""
    ordered = sorted(medians)
    half, seen = sum(n for _, n in ordered) / 2, 0
    for key, n in ordered:
        seen += n
        if seen >= half:
            break
    return key


def cutoff(keys: DataFrame, wanted: int) -> Key | None:
    """The ``wanted``-th least key ``(a, b)``; None for no key or none wanted.

    Each round tells the keys below, at and above the pivot apart, and brings
    the number and the middle of each side back, three rows a task. At least a
    quarter of the remaining keys goes in every round.
    """
    low: Key | None = None
    high: Key | None = None
    pivot: Key | None = None
    while True:

        def halves(batches: Iterator[pa.RecordBatch], low: Key | None = low, high: Key | None = high, pivot: Key | None = pivot) -> Iterator[pa.RecordBatch]:
            parts = [np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns], axis=1) for batch in batches]
            found = np.concatenate(parts) if parts else np.zeros((0, 2), dtype=np.int64)

            def below(key: Key) -> np.ndarray:
                return (found[:, 0] < key[0]) | ((found[:, 0] == key[0]) & (found[:, 1] < key[1]))

            left = np.ones(len(found), dtype=bool)
            if low is not None:
                left &= ~below(low) & (found != low).any(axis=1)
            if high is not None:
                left &= below(high)
            side = np.ones(len(found), dtype=np.int64)
            if pivot is not None:
                side = np.where(below(pivot), 0, np.where((found == pivot).all(axis=1), 1, 2))
            rows = [(s, int(mine.sum()), *_middle(found[mine])) for s in range(3) if (mine := left & (side == s)).any()]
            yield pa.RecordBatch.from_pylist([dict(zip("snab", row)) for row in rows], schema=pa.schema([(c, pa.int64()) for c in "snab"]))

        rows = keys.mapInArrow(halves, "s long, n long, a long, b long").collect()
        sides = [[((row["a"], row["b"]), row["n"]) for row in rows if row["s"] == s] for s in range(3)]
        if pivot is None:
            if wanted < 1 or wanted > sum(n for _, n in sides[1]):
                return None
            pivot = _weighted_middle(sides[1])
            continue
        below, equal = (sum(n for _, n in side) for side in sides[:2])
        if wanted <= below:
            high, pivot = pivot, _weighted_middle(sides[0])
        elif wanted <= below + equal:
            return pivot
        else:
            wanted -= below + equal
            low, pivot = pivot, _weighted_middle(sides[2])


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Rank the documents drawn to resemble ``target``; both have a column ``text``.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred
    are drawn, rounded down: those of highest score, the lesser id first among
    equal scores. Returns every row's doc_id, ``n_features`` (its runs of one to
    three words), ``weight``, ``score`` and ``rank`` from 1, NULL if not drawn. A
    NULL or empty text has no words and weight 0. Rows without an id are never
    drawn. Rows that repeat an id and text have the same score and each count.
    Very long texts count in full. An empty table gives no rows, and an empty
    target makes rare runs count most.
    """
    shared_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = score_documents(docs, gains, seed).checkpoint()
    able = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    results = ["doc_id", "n_features", "weight", "score"]
    keys = scored.where(able).select((-F.col("score")).alias("a"), F.col("doc_id").alias("b"))
    wanted = percent * keys.count() // 100
    last = cutoff(keys, wanted)
    if last is None:
        return scored.select(*results, F.lit(None).cast("bigint").alias("rank"))
    drawn = able & ((-F.col("score") < last[0]) | ((-F.col("score") == last[0]) & (F.col("doc_id") <= last[1])))
    ranked = sequence_number(scored.where(drawn).select(*results, (-F.col("score")).alias("order")), ["order", "doc_id"], "rank")
    # Equal rows may share the last place; only as many as are wanted get it.
    winners = ranked.select(*results, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    return winners.union(scored.where(~F.coalesce(drawn, F.lit(False))).select(*results, F.lit(None).cast("bigint")))
