"""Exact duplicates: an owner for every distinct text, found with radix tries.

Texts that agree but for the case of A-Z are equal. Each task first puts the
texts it reads into a compressed radix trie, whose terminal nodes hold the id
that stays and the number of rows. So a text with very many copies leaves each
task once. The distinct texts are then dealt out by length and content hash and
merged in tries again, comparing full byte strings. Documents find their owner
by digest; that join carries ids and digests only.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.llm.text import with_results
from shelflake.llm.word_batches import in_slices

# Bytes that a trie holds in memory before it gives up a subtree: its labels and, for each node, its objects.
TRIE_BYTES = 64 << 20
NODE_BYTES = 300

Entry = tuple[bytes, int | None, int]


def _shared_length(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """A label, the nodes that follow by their first byte, and for a terminal its owner and rows."""

    __slots__ = ("label", "next", "owner", "rows")

    def __init__(self, label: bytes, owner: int | None = None, rows: int = 0) -> None:
        self.label, self.owner, self.rows = label, owner, rows
        self.next: dict[int, Node] = {}


class Trie:
    """A compressed radix trie from byte strings to the id that stays and the number of rows."""

    def __init__(self, prefer: Callable[[int, int], int]) -> None:
        self.root = Node(b"")
        self.prefer = prefer
        self.sizes: dict[int, int] = defaultdict(int)
        self.size = 0

    def _grow(self, first: int, size: int) -> None:
        self.sizes[first] += size
        self.size += size

    def add(self, key: bytes, owner: int | None, rows: int) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.next.get(key[at])
            if child is None:
                child = node.next[key[at]] = Node(key[at:])
                self._grow(key[0], len(key) - at + NODE_BYTES)
            elif not key.startswith(child.label, at):
                same = _shared_length(child.label, key[at : at + len(child.label)])
                upper = node.next[key[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                upper.next[child.label[0]] = child
                self._grow(key[0], NODE_BYTES)
                child = upper
            node, at = child, at + len(child.label)
        if node.rows and owner is not None and node.owner is not None:
            owner = self.prefer(node.owner, owner)
        node.owner = node.owner if owner is None else owner
        node.rows += rows

    def _walk(self, top: Node, before: bytes) -> Iterator[Entry]:
        waiting = [(top, before)]
        while waiting:
            node, key = waiting.pop()
            key += node.label
            if node.rows:
                yield key, node.owner, node.rows
            waiting += [(child, key) for child in node.next.values()]

    def entries(self) -> Iterator[Entry]:
        return self._walk(self.root, b"")

    def take_largest(self) -> tuple[int, Iterator[Entry]]:
        """Remove the largest subtree below the root; its first byte and its entries."""
        first = max(self.sizes, key=self.sizes.__getitem__)
        self.size -= self.sizes.pop(first)
        return first, self._walk(self.root.next.pop(first), b"")


def combined(entries: Iterator[Entry], prefer: Callable[[int, int], int], limit: int) -> Iterator[Entry]:
    """Entries with most equal texts joined; a text may recur when its subtree was given up early."""
    trie = Trie(prefer)
    for entry in entries:
        trie.add(*entry)
        if trie.size > limit:
            yield from trie.take_largest()[1]
    yield from trie.entries()


class Spill:
    """Entries in a temporary file, and the bytes that all their keys begin with."""

    def __init__(self) -> None:
        self.file = TemporaryFile()
        self.shared: bytes | None = None

    def add(self, entry: Entry) -> None:
        if self.shared is None:
            self.shared = entry[0]
        elif not entry[0].startswith(self.shared):
            self.shared = self.shared[: _shared_length(self.shared, entry[0])]
        pickle.dump(entry, self.file)

    def entries(self) -> Iterator[Entry]:
        with self.file as file:
            file.seek(0)
            while True:
                try:
                    yield pickle.load(file)
                except EOFError:
                    return


def merged(entries: Iterator[Entry], prefer: Callable[[int, int], int], limit: int) -> Iterator[Entry]:
    """Entries with all equal texts joined.

    Subtrees beyond the limit go to temporary files, one for each first byte, and
    are merged after the others. There, what all keys of a file begin with is
    skipped at once, and the next byte tells them apart.
    """
    waiting = [(b"", entries)]
    while waiting:
        before, source = waiting.pop()
        trie, spilled = Trie(prefer), {}
        for key, owner, rows in source:
            rest = key[len(before) :]
            if rest and rest[0] in spilled:
                spilled[rest[0]].add((key, owner, rows))
                continue
            trie.add(rest, owner, rows)
            if trie.size > limit:
                first, subtree = trie.take_largest()
                spilled[first] = Spill()
                for end, kept, count in subtree:
                    spilled[first].add((before + end, kept, count))
        yield from ((before + end, owner, rows) for end, owner, rows in trie.entries())
        waiting += [(spill.shared, spill.entries()) for spill in spilled.values()]


def _bodies(texts: pa.Array) -> list[bytes]:
    """The compared form of each text: UTF-8 with A-Z lower-cased."""
    return [text.lower() for text in texts.fill_null("").cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()]


def _batches(entries: Iterator[Entry], row: Callable[[Entry], tuple], schema: pa.Schema, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for entry in entries:
        rows.append(row(entry))
        size += len(entry[0]) + 100
        if size > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def text_owners(docs: DataFrame, keep: str = "smallest", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per distinct text: its ``digest``, the id that stays (``keep_id``) and its rows (``group_size``)."""
    prefer = {"smallest": min, "largest": max}[keep]
    local = pa.schema([("size", pa.int64()), ("digest", pa.binary()), ("body", pa.binary()), ("owner", pa.int64()), ("rows", pa.int64())])
    final = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((body, i, 1) for b in in_slices(batches, 1) for i, body in zip(b.column(0).to_pylist(), _bodies(b.column(1))))
        return _batches(combined(found, prefer, trie_bytes), lambda e: (len(e[0]), hashlib.sha256(e[0]).digest(), *e), local)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ([b.column(k).to_numpy(zero_copy_only=False).tolist() if k == 0 else b.column(k).to_pylist() for k in range(3)] for b in in_slices(batches, 0))
        found = (entry for each in columns for entry in zip(*each))
        return _batches(merged(found, prefer, trie_bytes), lambda e: (hashlib.sha256(e[0]).digest(), *e[1:]), final)

    distinct = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(combine, "size long, digest binary, body binary, owner long, rows long")
    dealt = distinct.repartition("size", "digest").select("body", "owner", "rows")
    return dealt.mapInArrow(merge, "digest binary, keep_id long, group_size long")


def mark_duplicates(docs: DataFrame, keep: str = "smallest", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Every document with its group of equal texts.

    Adds ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest of
    the compared form in hex. ``keep`` says whether the smallest or the largest
    id of a group stays. A NULL text equals the empty text. A row without an id
    stays only where no row of its group has one; rows that repeat the id that
    stays all stay. An empty table gives no rows.
    """
    names = [name for name in docs.columns if name.lower() != "text_sha256"]
    schema = docs.select(*[F.col(f"`{name}`") for name in names]).schema.add("text_sha256", "binary")
    at = names.index("text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, at):
            digests = [hashlib.sha256(body).digest() for body in _bodies(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.binary())], names=schema.names)

    rows = docs.select(*[F.col(f"`{name}`") for name in names]).mapInArrow(digest, schema)
    packed = rows.select(F.struct(*[F.col(f"`{name}`") for name in names]).alias("row"), F.col("text_sha256").alias("digest"))
    joined = packed.join(text_owners(docs, keep, trie_bytes), "digest")
    return with_results(
        joined.withColumns({"kept": F.col("row.doc_id").eqNullSafe(F.col("keep_id")), "text_sha256": F.lower(F.hex("digest"))}),
        "row",
        ["keep_id", "group_size", "kept", "text_sha256"],
    )
