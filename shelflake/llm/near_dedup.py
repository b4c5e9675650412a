"""Near duplicates: documents that share most of their word shingles.

1. Every text becomes the set of its shingle hashes and a fast similarity sketch
   of that set. Equal sets form one node from here on, named by its least id,
   so copies cost nothing.
2. Nodes that agree in a whole band of their sketches meet in a bucket. A pair at
   the threshold meets in at least one bucket with probability 1 - 3e-6.
3. In each bucket, nodes are compared with one leader, on their full sets. Those
   found similar join its component.
4. Where a bucket still holds several components, the nodes of different ones are
   held against each other by the parity of their shingles: a table of bits in
   which every shingle flips one. Two tables differ in no more bits than the sets
   do in shingles, so pairs whose tables differ too much are no links and go
   unlisted. The others are compared on their full sets. So no link is lost, and
   texts just below the threshold cost a few bit operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.operators.components import connected
from shelflake.llm.word_batches import in_slices
from shelflake.session import shared_dir

BANDS, ROWS = 32, 5
_BINS = BANDS * ROWS

# 64-bit numbers in a parity table. It tells sets of up to about as many shingles apart as it has bits.
_PARITY = 16


def _mix(values: np.ndarray, seed: int) -> np.ndarray:
    """A different well-mixed 64-bit hash of each value for each seed."""
    x = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, joined and sorted within each text, and the text of each.

    Words are separated by ASCII white space, with A-Z lower-cased. A text with
    fewer than ``width`` words has one shingle of them all, one without words none.
    """
    plain = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    split = pc.ascii_split_whitespace(plain)
    found = split.flatten().dictionary_encode()
    distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), dtype=np.uint64, count=len(distinct))
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    words = hashes[found.indices.to_numpy()]
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))  # words from here to the end of the text

    shingles = _mix(words, 0)
    for k in range(1, width):
        longer = np.flatnonzero(left > k)
        shingles[longer] = _mix(shingles[longer] ^ words[longer + k], k)
    whole = (left >= width) | (left == counts[text])
    empty = pc.equal(plain, "").to_numpy(zero_copy_only=False)
    keep = whole & ~empty[text]
    shingles, text = shingles[keep], text[keep]
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    first = np.append(True, (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1]))[: len(text)]
    return shingles[first], text[first]


def sketches(shingles: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """A fast similarity sketch of each set: one value per bin, equal in two sets as often as they are similar.

    In each round every element falls into one bin, and a bin keeps the least
    value of the first round that reaches it. A set leaves when its bins are
    full; the last rounds put all elements into one bin each, so all sets do.
    """
    bins = np.full(texts * _BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for turn in range(2 * _BINS):
        if not len(text):
            break
        values = _mix(shingles, turn + 100)
        place = values % np.uint64(_BINS) if turn < _BINS else turn - _BINS
        np.minimum.at(bins, text * _BINS + np.asarray(place).astype(np.int64), (values >> np.uint64(10)) | np.uint64(turn << 54))
        full = bins.reshape(texts, _BINS).max(axis=1) < np.iinfo(np.uint64).max
        waiting = ~full[text]
        shingles, text = shingles[waiting], text[waiting]
    return bins.reshape(texts, _BINS)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def parities(shingles: np.ndarray, text: np.ndarray, texts: int) -> pa.ListArray:
    """For each set, which bits an odd number of its shingles fall on."""
    bits = _mix(shingles, 7)
    table = np.zeros(texts * _PARITY, dtype=np.uint64)
    np.bitwise_xor.at(table, text * _PARITY + (bits >> np.uint64(6)).astype(np.int64) % _PARITY, np.uint64(1) << (bits & np.uint64(63)))
    return _lists(table, np.full(texts, _PARITY))


def _identities(shingles: np.ndarray, text: np.ndarray, texts: int) -> list[pa.Array]:
    """Two hashes of each whole set, independent of the order of its elements."""
    sums = []
    for seed in (1, 2):
        upto = np.append(np.uint64(0), np.cumsum(_mix(shingles, seed)))
        ends = np.searchsorted(text, np.arange(texts + 1))
        sums.append(pa.array((upto[ends[1:]] - upto[ends[:-1]]).view(np.int64)))
    return sums


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id, n_shingles, the identity of its ``set`` and a hash per band."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1, 4 << 20):
            texts = len(batch)
            shingles, text = shingle_sets(batch.column(1), width)
            rows = sketches(shingles, text, texts).reshape(texts, BANDS, ROWS)
            bands = _mix(np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (texts, BANDS)), 3)
            for k in range(ROWS):
                bands = _mix(bands ^ rows[:, :, k], k)
            columns = [
                batch.column(0),
                pa.array(np.bincount(text, minlength=texts)),
                *_identities(shingles, text, texts),
                _lists(bands.ravel(), np.full(texts, BANDS)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "a", "b", "bands"])

    schema = "doc_id long, n_shingles long, a long, b long, bands array<long>"
    found = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sketch, schema)
    return found.select("doc_id", "n_shingles", F.struct("a", "b").alias("set"), "bands")


def _full_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``(node, shingles, parity)`` for the given nodes, from their documents."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1, 4 << 20):
            shingles, text = shingle_sets(batch.column(1), width)
            columns = [batch.column(0), _lists(shingles, np.bincount(text, minlength=len(batch))), parities(shingles, text, len(batch))]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "shingles", "parity"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("node"), "text").join(nodes.hint("shuffle_hash"), "node", "left_semi")
    return texts.mapInArrow(read, "node long, shingles array<long>, parity array<long>")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose full sets reach the similarity."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    joined = pairs.join(one, "a").join(other, "b").select("a", "b", both.alias("both"), (F.size("left") + F.size("right")).alias("sizes"))
    return joined.where(100 * F.col("both") >= percent * (F.col("sizes") - F.col("both"))).select("a", "b")


def _contested(members: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, each with the bucket's largest: its name and a leader."""
    sizes = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("leader"))
    main = F.max(F.struct("size", "component", "leader")).alias("main")
    buckets = sizes.groupBy("bucket").agg(main, F.count(F.lit(1)).alias("components")).where("components > 1")
    return members.join(buckets.select("bucket", "main"), "bucket")


def link_nodes(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Enough links between similar nodes to connect all that belong together, given ``(bucket, node, n)``."""
    alone = _contested(members.withColumn("component", F.col("node")))
    stars = alone.select(F.col("main.leader").alias("a"), F.col("node").alias("b")).where("a != b").distinct()
    links = _similar(stars, sets, percent).checkpoint()

    found = members.join(connected(links), "node", "left")
    apart = _contested(found.withColumn("component", F.coalesce("component", "node"))).join(sets.select("node", "parity"), "node").checkpoint()
    bits = [F.col("parity")[k].alias(f"bits{k}") for k in range(_PARITY)]
    others = apart.where(F.col("component") != F.col("main.component")).select("bucket", "node", "n", "component", *bits)
    rest = apart.select("bucket", F.col("node").alias("b"), F.col("n").alias("m"), F.col("component").alias("with"), F.struct(*bits).alias("its"))
    rest = rest.select("bucket", "b", "m", "with", *(F.col(f"its.bits{k}").alias(f"its{k}") for k in range(_PARITY)))
    # Linked sets differ in at most this share of their shingles, counted in both.
    differ = sum(F.bit_count(F.col(f"bits{k}").bitwiseXOR(F.col(f"its{k}"))) for k in range(_PARITY))
    near = (F.col("component") != F.col("with")) & ((100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("m")))
    sized = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    pairs = others.join(rest.hint("shuffle_hash"), "bucket").where(sized & near).select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b"))
    return links.union(_similar(pairs.distinct(), sets, percent))


def mark_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The component of near duplicates of each document, without its text.

    Two documents are linked if the sets of their ``width``-word shingles share
    at least ``percent`` percent of all shingles in either. Returns, for every
    row, doc_id, ``n_shingles``, ``component_id`` (the least id that links lead
    to) and ``kept``, true for the document of that id. A text with fewer words
    has them all as one shingle. A NULL or empty text and one without words is
    linked with nothing. Rows without an id are linked with equal shingle sets
    only. An id is taken to name one text. Rows that repeat the id that stays all stay. An empty table gives no
    rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    sketched = sketch_documents(docs, width).checkpoint()
    nodes = sketched.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    dealt = nodes.where("node is not null").select("node", "n", F.explode("bands").alias("bucket"))
    crowded = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("bucket")
    met = dealt.join(crowded, "bucket", "left_semi").checkpoint()
    sets = _full_sets(docs, met.select("node").distinct(), width).checkpoint()
    components = connected(link_nodes(met, sets, percent))
    ids = nodes.select("set", "node").join(components, "node", "left").select("set", F.coalesce("component", "node").alias("component_id"))
    placed = sketched.select("doc_id", "n_shingles", "set").join(ids, "set", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    marked = placed.select("doc_id", "n_shingles", component.alias("component_id"))
    return marked.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that have a near duplicate of smaller id linked to them.

    Rows without an id stay.
    """
    dropped = mark_near_duplicates(docs, width, percent).where(~F.col("kept")).select("doc_id")
    # Ids are hashed; a merge join would sort whole texts.
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)
