"""Pack token ids into rows of equal length for training.

Documents longer than a row are split into full rows and a rest; rests and short
documents share rows. Each task encodes its documents and packs them in blocks by best fit
decreasing: longest first, each into the open row with the least room that still
fits. A segment tree over the amounts of room finds that row in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.llm.bpe import packed, share_ranks, worker_codec
from shelflake.llm.word_batches import in_slices


class Room:
    """Open rows by the room they have left, in a segment tree of counts."""

    def __init__(self, length: int) -> None:
        self.width = 1 << length.bit_length()
        self.counts = [0] * (2 * self.width)
        self.rows: list[list[int]] = [[] for _ in range(self.width)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.width
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The open row with the least room of at least ``size``, and its room."""
        node = size + self.width
        while not self.counts[node]:
            while node & 1:  # a right child: go up until there is something to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.width
        self._count(room, -1)
        return self.rows[room].pop(), room


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Indexes of the pieces in each row; every size is at most ``length``."""
    rows: list[list[int]] = []
    open_rows = Room(length)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = open_rows.take(size)
        row, room = found or (len(rows), length)
        if found is None:
            rows.append([])
        rows[row].append(piece)
        open_rows.put(room - size, row)
    return rows


def _pack(ids: np.ndarray, counts: np.ndarray, owners: list[int | None], length: int, pad: int) -> dict[str, pa.Array]:
    """Columns of packed rows for one block of documents, given their joined ids."""
    full, rest = counts // length, counts % length
    pieces = full + ((rest > 0) | (counts == 0))
    owner = np.repeat(np.arange(len(counts)), pieces)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    sizes = np.where(part < full[owner], length, rest[owner])
    source = (np.cumsum(counts) - counts)[owner] + part * length

    rows = best_fit(sizes, length)
    order = np.concatenate(rows)
    per_row = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
    size, row = sizes[order], np.repeat(np.arange(len(rows)), per_row)
    ends = np.cumsum(size)
    used = np.bincount(row, weights=size, minlength=len(rows)).astype(np.int64)
    begin = ends - size - (np.cumsum(used) - used)[row]

    within = np.arange(ends[-1]) - np.repeat(ends - size, size)
    target = np.repeat(row * length + begin, size) + within
    matrix = np.full(len(rows) * length, pad, dtype=ids.dtype)
    matrix[target] = ids[np.repeat(source[order], size) + within]
    positions = np.zeros(len(rows) * length, dtype=ids.dtype)
    positions[target] = within

    offsets = np.append(0, np.cumsum(per_row)).astype(np.int32)
    edges = np.insert(begin + size, offsets[:-1], 0).astype(np.int32)

    def lists(values: pa.Array, at: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(at, pa.int32()), values)

    return {
        "token_ids": packed(matrix, np.full(len(rows), length)),
        "positions": packed(positions, np.full(len(rows), length)),
        "segment_ends": lists(pa.array(edges), offsets + np.arange(len(offsets), dtype=np.int32)),
        "doc_ids": lists(pa.array([owners[i] for i in owner[order].tolist()], pa.int64()), offsets),
        "doc_parts": lists(pa.array(part[order], pa.int32()), offsets),
    }


SCHEMA = "token_ids binary, positions binary, segment_ends array<int>, doc_ids array<long>, doc_parts array<int>"


def pack_documents(docs: DataFrame, ranks_path: str, length: int = 2048, pad: int = 0, id_type: str = "<u2", block_tokens: int = 1 << 22) -> DataFrame:
    """Rows of ``length`` token ids that together hold every document once.

    ``token_ids`` and ``positions`` are packed integers of ``id_type``; stacked,
    they are the matrices a trainer reads. Positions start again at 0 with every
    segment. ``segment_ends`` are the cumulative segment lengths from 0 on, and
    what follows the last is padding. Segment k belongs to document
    ``doc_ids[k]`` and is its part ``doc_parts[k]``; a document's parts in order
    give its ids back. A NULL or empty text is a segment of length 0. Repeated
    rows are packed one by one, and an empty table gives no rows.
    """
    kind = np.dtype(id_type)
    shared = share_ranks(docs.sparkSession, ranks_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(shared)
        if max(codec.tokens, default=0) > np.iinfo(kind).max:
            raise ValueError(f"token id {max(codec.tokens)} does not fit {kind}")
        ids: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        owners: list[int | None] = []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(_pack(np.concatenate(ids), np.concatenate(counts), owners, length, pad))

        for batch in in_slices(batches, 1):
            found, each = codec.encode(batch.column(1).fill_null("").to_numpy(zero_copy_only=False).tolist())
            ids.append(found.astype(kind))
            counts.append(each)
            owners += batch.column(0).to_pylist()
            if sum(map(len, ids)) >= block_tokens:
                yield block()
                ids, counts, owners = [], [], []
        if owners:
            yield block()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, SCHEMA)
