"""Byte-level BPE: texts to token ids and back.

Texts are split into pre-tokens many at a time (see ``pretokens``). Equal
pre-tokens of a batch are merged once, and each Python worker remembers those it
has merged before. The tiktoken library joins the pairs of a single pre-token. Ids travel as packed little-endian unsigned 32-bit integers,
with the byte offset at which each token ends, so that any stretch of tokens can
be traced to its bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from shelflake.llm.pretokens import Splitter, grouped
from shelflake.llm.word_batches import in_slices

ID = np.dtype("<u4")

# Merged pre-tokens that a worker remembers; it starts afresh beyond that.
_REMEMBERED = 60_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a token in base64 and its id, which is also its merge rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Codec:
    """Encodes texts and decodes ids with one vocabulary; shared by the tasks of a worker."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._forget()

    @cached_property
    def _splitter(self) -> Splitter:
        return Splitter()

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        """Takes any input as one pre-token, so that it only merges."""
        return tiktoken.Encoding("one-piece", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={})

    def _forget(self) -> None:
        """Merged pre-tokens: the place of each, and by place where its ids end in one long array."""
        self._places: dict[str, int] = {}
        self._ends = np.zeros(1, dtype=np.int64)
        self._ids = np.zeros(0, dtype=ID)

    def _merge(self, pieces: list[str]) -> np.ndarray:
        """The places of distinct pre-tokens, after merging those not seen before."""
        if len(self._places) >= _REMEMBERED:
            self._forget()
        places = np.fromiter(map(self._places.get, pieces, repeat(-1)), dtype=np.int64, count=len(pieces))
        new = np.flatnonzero(places < 0)
        if len(new):
            fresh = [pieces[i] for i in new.tolist()]
            merged = list(map(self._merger.encode_ordinary, fresh))
            places[new] = np.arange(len(self._places), len(self._places) + len(new))
            self._places.update(zip(fresh, places[new].tolist()))
            sizes = np.fromiter(map(len, merged), dtype=np.int64, count=len(merged))
            self._ends = np.append(self._ends, self._ends[-1] + np.cumsum(sizes))
            self._ids = np.append(self._ids, np.fromiter(chain.from_iterable(merged), dtype=ID, count=sizes.sum()))
        return places

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and how many each text has."""
        found, totals = [np.zeros(0, dtype=ID)], np.zeros(len(texts), dtype=np.int64)
        for owners, parts in grouped(texts, 1 << 19):
            pieces, counts = self._splitter.split(parts)
            if not len(pieces):
                continue
            distinct = pieces.dictionary_encode()
            places = self._merge(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())[distinct.indices.to_numpy()]
            begins = self._ends[places]
            sizes = self._ends[places + 1] - begins
            ends = np.cumsum(sizes)
            found.append(self._ids[np.repeat(begins - (ends - sizes), sizes) + np.arange(ends[-1])])
            np.add.at(totals, owners, np.diff(np.append(0, ends)[np.cumsum(counts)], prepend=0))
        return np.concatenate(found), totals

    @cached_property
    def _widths(self) -> np.ndarray:
        widths = np.zeros(max(self.tokens, default=0) + 1, dtype=ID)
        widths[list(self.tokens)] = list(map(len, self.tokens.values()))
        return widths

    def ends(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The byte offset within its text at which each token ends, for joined ids of several texts."""
        ends = np.append(0, np.cumsum(self._widths[ids], dtype=np.int64))
        return (ends[1:] - np.repeat(ends[np.cumsum(counts) - counts], counts)).astype(ID)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype=ID).tolist()))

    def decode_span(self, ids: bytes, ends: bytes, begin: int, end: int) -> bytes:
        """Bytes ``begin`` to ``end`` of a text, decoding only the tokens that cover them."""
        stops = np.frombuffer(ends, dtype=ID)
        first, last = np.searchsorted(stops, begin, side="right"), np.searchsorted(stops, end) + 1
        offset = int(stops[first - 1]) if first else 0
        return self.decode(ids[first * ID.itemsize : last * ID.itemsize])[begin - offset : end - offset]


def worker_codec(shared: Broadcast) -> Codec:
    """The worker's codec. It stays with the broadcast ranks, so later tasks find what earlier ones merged."""
    if "codec" not in shared.value:
        shared.value["codec"] = Codec(shared.value["ranks"])
    return shared.value["codec"]


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The rank file's content for all tasks: a vocabulary, whatever the size of the corpus."""
    return spark.sparkContext.broadcast({"ranks": read_ranks(path)})


def packed(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """One binary value per row, from joined values and how many of them each row has."""
    offsets = np.append(0, np.cumsum(counts)) * values.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values.tobytes())])


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``token_ids``, ``token_ends`` and ``n_tokens`` to documents.

    Ids and ends are packed little-endian unsigned 32-bit integers; an end is the
    byte offset in the text. A NULL or empty text has no tokens. All rows are
    kept, repeated ones too, and input columns named like a result are replaced.
    """
    shared = share_ranks(docs.sparkSession, ranks_path)
    results = StructType([StructField("token_ids", BinaryType()), StructField("token_ends", BinaryType()), StructField("n_tokens", LongType())])
    taken = {name.lower() for name in results.names}
    kept = docs.select([F.col(f"`{name}`") for name in docs.columns if name.lower() not in taken])
    at = kept.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(shared)
        for batch in in_slices(batches, at, 1 << 20):
            texts = batch.column(at).fill_null("").to_numpy(zero_copy_only=False).tolist()
            ids, counts = codec.encode(texts)
            added = [packed(ids, counts), packed(codec.ends(ids, counts), counts), pa.array(counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *results.names])

    return kept.mapInArrow(encode, StructType([*kept.schema.fields, *results.fields]))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``token_ids`` by ``decoded``, the UTF-8 bytes of the text; NULL ids give no bytes."""
    shared = share_ranks(encoded.sparkSession, ranks_path)
    kept = encoded.select([F.col(f"`{name}`") for name in encoded.columns if name.lower() not in ("token_ids", "decoded")])
    schema = StructType([*kept.schema.fields, StructField("decoded", BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(shared)
        for batch in in_slices(batches, len(schema) - 1):
            decoded = [codec.decode(ids or b"") for ids in batch.column(len(schema) - 1).to_numpy(zero_copy_only=False).tolist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(decoded, pa.binary())], names=schema.names)

    return encoded.select(*kept.columns, "token_ids").mapInArrow(decode, schema)
