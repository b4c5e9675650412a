"""Language-model scores by masked pseudo-likelihood.

Every word is predicted from the two words on each side of it; the sum of the
log-probabilities scores the text. A word's probability has two factors. A small
network predicts the word's class, which is a code of ten bits in two halves of
five, from the classes around it. The word's share of all words of its class is
counted over the whole corpus, so that a rare word scores lower than a frequent
one of the same class.

Every task trains a copy of the network on all words of its documents, and Spark
averages the copies weight by weight, each by the words it has seen. The counts
have a row for each distinct word and grow with the corpus. The most frequent
words, which take most places, are sent to all tasks; the others are joined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from shelflake.llm.text import with_results
from shelflake.llm.word_batches import in_slices, lower_words
from shelflake.session import shared_dir

_HALF = 32
_CODES = _HALF * _HALF
_EDGE = _CODES  # stands for a place before or after the text
_SIDES = (-2, -1, 1, 2)
_BATCH = 4096

# Sums each half of the scores when multiplied with them.
_HALVES = np.repeat(np.eye(2, dtype=np.float32), _HALF, axis=0)


class Network:
    """Sums an embedding for each neighbour, applies tanh, and predicts both halves of the word's code."""

    def __init__(self, hidden: int = 48, seed: int = 1) -> None:
        self.hidden = hidden
        self.shapes = [(len(_SIDES), _CODES + 1, hidden), (hidden,), (hidden, 2 * _HALF), (2 * _HALF,)]
        draw = np.random.default_rng(seed)
        self.use(np.concatenate([0.1 * draw.standard_normal(np.prod(shape), dtype=np.float32) for shape in self.shapes]))

    def use(self, weights: np.ndarray) -> None:
        """Take over all weights from one long array; the layers are views of it."""
        self.weights = weights.astype(np.float32)
        ends = np.cumsum([np.prod(shape) for shape in self.shapes])
        self.embed, self.bias, self.out, self.out_bias = (
            part.reshape(shape) for part, shape in zip(np.split(self.weights, ends[:-1]), self.shapes)
        )

    def _forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hidden values, scores of each half's values, and their exponentials, for the neighbours of n words."""
        total = self.embed[0][around[0]]
        for side in range(1, len(_SIDES)):
            total += self.embed[side][around[side]]
        total += self.bias
        hidden = np.tanh(total, out=total)
        scores = hidden @ self.out
        scores += self.out_bias
        np.clip(scores, -40, 40, out=scores)  # the exponentials and their sums stay finite
        return hidden, scores, np.exp(scores)

    def log_likelihood(self, codes: np.ndarray, around: np.ndarray) -> np.ndarray:
        """The log-probability of each word's code given its neighbours."""
        _, scores, powers = self._forward(around)
        every = np.arange(len(codes))
        own = scores[every, codes // _HALF] + scores[every, _HALF + codes % _HALF]
        return own - np.log(powers @ _HALVES).sum(axis=1)

    def gradient(self, codes: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Gradient of the mean negative log-likelihood, laid out like the weights."""
        hidden, _, error = self._forward(around)
        every = np.arange(len(codes))
        error *= (1 / (error @ _HALVES)) @ _HALVES.T
        error[every, codes // _HALF] -= 1
        error[every, _HALF + codes % _HALF] -= 1
        error /= len(codes)
        inner = (error @ self.out.T) * (1 - hidden * hidden)
        embed = np.zeros_like(self.embed)
        for side in range(len(_SIDES)):
            order = np.argsort(around[side], kind="stable")
            found = around[side][order]
            firsts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            embed[side][found[firsts]] = np.add.reduceat(inner[order], firsts)
        return np.concatenate([embed.ravel(), inner.sum(axis=0), (hidden.T @ error).ravel(), error.sum(axis=0)])


@dataclass
class Model:
    """The network, the count ``n`` of every distinct ``word``, and the words of each class."""

    network: Network
    words: DataFrame
    class_sizes: np.ndarray


def windows(words: list[str], at: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of every word and the codes around it (one row per side), for words as ``lower_words`` gives them."""
    coded = np.fromiter((zlib.crc32(word.encode()) % _CODES for word in words), dtype=np.int16, count=len(words))
    codes = coded[at]
    text = np.repeat(np.arange(len(counts)), counts)
    around = np.full((len(_SIDES), len(codes)), _EDGE, dtype=np.int16)
    for row, side in zip(around, _SIDES):
        here, there = (slice(-side, None), slice(None, side)) if side < 0 else (slice(None, -side), slice(side, None))
        row[here] = np.where(text[here] == text[there], codes[there], _EDGE)
    return codes, around


def count_words(docs: DataFrame) -> DataFrame:
    """Each distinct word of all documents and how often it occurs, as ``word`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 0):
            words, at, _ = lower_words(batch.column(0))
            found = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(np.bincount(at, minlength=len(words)))], names=["word", "n"])
            yield found.filter(pc.greater(found.column("n"), 0))

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, hidden: int = 48, rate: float = 0.1) -> Model:
    """The network after one pass over all words of all documents, and the counts of these words."""
    shared_dir(docs.sparkSession)
    words = count_words(docs).checkpoint()
    code = F.pmod(F.crc32(F.col("word").cast("binary")), F.lit(_CODES))
    sizes = words.groupBy(code.alias("code")).agg(F.sum("n").alias("n")).toPandas()
    class_sizes = np.zeros(_CODES)
    class_sizes[sizes["code"].to_numpy(dtype=int)] = sizes["n"].to_numpy(dtype=float)
    return Model(train_network(docs, hidden, rate), words, class_sizes)


def train_network(docs: DataFrame, hidden: int, rate: float) -> Network:
    """Train a copy on the documents of each task, in parallel, and average the copies."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = Network(hidden), 0
        squares = np.full_like(network.weights, 1e-6)
        for batch in in_slices(batches, 0):
            codes, around = windows(*lower_words(batch.column(0)))
            for begin in range(0, len(codes), _BATCH):
                part = slice(begin, begin + _BATCH)
                gradient = network.gradient(codes[part], around[:, part])
                squares += gradient * gradient
                network.weights -= rate * gradient / np.sqrt(squares)
            seen += len(codes)
        if seen:
            columns = [np.arange(len(network.weights)), network.weights.astype(float), np.full(len(network.weights), seen)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["place", "weight", "words"])

    copies = docs.select("text").mapInArrow(learn, "place long, weight double, words long")
    mean = F.sum(F.col("weight") * F.col("words")) / F.sum("words")
    average = copies.groupBy("place").agg(mean.alias("weight")).toPandas().sort_values("place")
    network = Network(hidden)
    if len(average):
        network.use(average["weight"].to_numpy())
    return network


def _frequent(words: DataFrame, most: int) -> pa.Table:
    """The words from some count on, as many as ``most`` allows."""
    step = F.floor(8 * F.log2("n"))
    steps = words.groupBy(step.alias("step")).count().toPandas().sort_values("step", ascending=False)
    fit = steps["step"][steps["count"].cumsum() <= most]
    return words.where(step >= int(fit.min())).toArrow() if len(fit) else words.limit(0).toArrow()


def score(docs: DataFrame, model: Model, keep_text: bool = True, shared_words: int = 1 << 18) -> DataFrame:
    """Add ``n_words``, ``log_likelihood`` and ``mean_log_likelihood`` to documents.

    The last is per word, and NULL for a NULL or empty text, whose sum is 0. All
    rows are kept, and input columns named like a result are replaced. A word that
    the model has not seen counts as one seen once. At most ``shared_words`` words
    are sent to all tasks, which does not change the scores. The rows are
    checkpointed, without their text if ``keep_text`` is off.
    """
    shared_dir(docs.sparkSession)
    frequent = _frequent(model.words, shared_words)
    known_words, known_logs = frequent.column("word").combine_chunks(), np.log(frequent.column("n").to_numpy().astype(float))
    hidden = model.network.hidden
    shared = docs.sparkSession.sparkContext.broadcast((model.network.weights, np.log(model.class_sizes + 1), known_words, known_logs))
    columns = [F.col(f"`{name}`") for name in docs.columns if keep_text or name.lower() != "text"]
    rows = docs.select(F.struct(*columns).alias("row"), "text")
    schema = StructType([rows.schema["row"]]).add("n_words", LongType()).add("known", DoubleType()).add("others", ArrayType(StringType()))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, class_logs, frequent_words, frequent_logs = shared.value
        network = Network(hidden)
        network.use(weights)
        for batch in in_slices(batches, 1):
            words, at, counts = lower_words(batch.column(1))
            codes, around = windows(words, at, counts)
            parts = [slice(begin, begin + 4 * _BATCH) for begin in range(0, len(codes), 4 * _BATCH)]
            found = np.concatenate([np.zeros(0), *(network.log_likelihood(codes[part], around[:, part]) for part in parts)])
            distinct = pa.array(words, pa.string())
            place = pc.fill_null(pc.index_in(distinct, value_set=frequent_words), -1).to_numpy()
            found += np.append(frequent_logs, 0.0)[place][at] - class_logs[codes]
            text = np.repeat(np.arange(len(counts)), counts)
            total = np.bincount(text, weights=found, minlength=len(counts))
            other = place[at] < 0
            ends = np.append(0, np.cumsum(np.bincount(text[other], minlength=len(counts))))
            others = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), distinct.take(pa.array(at[other])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.array(total), others], names=schema.names)

    scored = rows.mapInArrow(rate, schema).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    # The logarithm of one is zero, so words seen once or never need no partner.
    counted = scored.select("id", F.explode("others").alias("word")).join(model.words.where("n > 1"), "word")
    joined = scored.join(counted.groupBy("id").agg(F.sum(F.log("n")).alias("joined")), "id", "left")
    total = F.col("known") + F.coalesce("joined", F.lit(0.0))
    results = joined.select("row", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"))
    return with_results(results, "row", ["n_words", "log_likelihood", "mean_log_likelihood"])
