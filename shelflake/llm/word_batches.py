"""Texts inside tasks: Arrow batches of bounded size, and the words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def in_slices(batches: Iterator[pa.RecordBatch], text: int, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, which is column number ``text``, or of a list's items there.

    What a task holds at once then depends on this size and on its longest text.
    """
    for batch in batches:
        column = batch.column(text)
        measure = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        sizes = pc.fill_null(measure(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
        for begin, end in pairwise([0, *cuts.tolist(), len(batch)]):
            yield batch.slice(begin, end - begin)
            pa.default_memory_pool().release_unused()


def lower_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct lower-case words, the word at each place of the joined texts, and the words of each text.

    Words are separated by ASCII white space. A NULL text has none.
    """
    filled = pc.ascii_trim_whitespace(pc.utf8_lower(texts.fill_null("")))
    split = pc.ascii_split_whitespace(filled)
    counts = np.where(pc.equal(filled, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(split).to_numpy(zero_copy_only=False))
    found = split.flatten().dictionary_encode()
    at = found.indices.to_numpy()
    keep = np.repeat(counts > 0, pc.list_value_length(split).to_numpy(zero_copy_only=False))
    return found.dictionary.to_numpy(zero_copy_only=False).tolist(), at[keep], counts.astype(np.int64)


def words_between(texts: pa.Array, spaces: bytes, breaks: bytes = b"") -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts in order, and for each the number of its text and of its piece.

    Words are the longest runs of bytes in neither ``spaces`` nor ``breaks``, which
    must be ASCII. A piece ends at a break and at the end of a text. A NULL text has none.
    """
    filled = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    first, last = (int(offsets[0]), int(offsets[-1])) if len(filled) else (0, 0)
    if first == last:
        return pa.array([], pa.large_string()), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    data = np.frombuffer(filled.buffers()[2], dtype=np.uint8)[first:last]
    inside = np.ones(256, dtype=bool)
    inside[list(spaces + breaks)] = False
    word = inside[data]
    begins = np.append(True, ~word[:-1])
    begins[(offsets[:-1] - first)[np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(word & begins)
    ends = np.flatnonzero(word & np.append(begins[1:] | ~word[1:], True)) + 1
    text = np.searchsorted(offsets - first, starts, side="right") - 1
    # Words and the gaps between them alternate in the same bytes; every other one is a word.
    bounds = np.stack([starts, ends], axis=1).ravel() + first
    both = pa.Array.from_buffers(pa.large_string(), max(0, len(bounds) - 1), [None, pa.py_buffer(bounds), filled.buffers()[2]])
    piece = text
    if breaks:
        cut = np.zeros(256, dtype=bool)
        cut[list(breaks)] = True
        piece = text + np.cumsum(cut[data], dtype=np.int64)[starts]
    return both.take(pa.array(np.arange(0, len(both), 2))), text, piece
