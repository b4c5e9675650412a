"""Split texts into pre-tokens without a regular expression.

The byte-level vocabularies used here expect texts cut into contractions, words,
numbers, runs of other characters and white space, where a word, number or run
takes one space before it. This module finds those cuts for many texts at once.

Every character gets a class, and every class stands for a function from the
kind of token open before the character to the one open after it. Composing
such functions is associative and there are few distinct ones, so a table of
compositions scans all blocks of a long character array in step; one pass over
the blocks then gives the state before each character, and with it the cuts.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa

_SPACES = "\t\n\x0b\f\r \x85\xa0                　"

# Classes of characters. A mark is an apostrophe that may begin a contraction of
# one or two letters. A space or gap stands right before a visible character;
# other white space is inner.
LETTER, NUMBER, OTHER, MARK1, MARK2, SPACE, GAP, INNER = range(8)
_CLASSES = 8

# Kinds of open token: none, letters, numbers, others, one space, white space,
# and contractions that lack one or two letters.
NONE, LETTERS, NUMBERS, OTHERS, AFTER_SPACE, WHITE, LACKS1, LACKS2 = range(8)
_STATES = 8

_BLOCK = 256


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of class ``kind``, and whether the character begins a token."""
    if state in (LACKS1, LACKS2):
        return (LACKS1 if state == LACKS2 else NONE), False
    if kind in (MARK1, MARK2) and state not in (OTHERS, AFTER_SPACE):
        return (LACKS1 if kind == MARK1 else LACKS2), True
    if kind == SPACE:
        return AFTER_SPACE, True
    if kind == GAP:
        return NONE, True
    if kind == INNER:
        return WHITE, state != WHITE
    after = {LETTER: LETTERS, NUMBER: NUMBERS}.get(kind, OTHERS)
    return after, state not in (after, AFTER_SPACE)


class Splitter:
    """Finds the cuts between pre-tokens; holds the class and composition tables."""

    def __init__(self) -> None:
        kinds = {"L": LETTER, "N": NUMBER}
        self.classes = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], dtype=np.uint8)
        self.classes[[ord(c) for c in _SPACES]] = INNER
        # A first character of a text starts from no open token, whatever came before.
        steps = [[_step(s, k) for s in range(_STATES)] for k in range(_CLASSES)]
        steps += [[_step(NONE, k)] * _STATES for k in range(_CLASSES)]
        self.begins = np.array([[begins for _, begins in row] for row in steps], dtype=bool)
        functions = [tuple(after for after, _ in row) for row in steps]
        known = list(dict.fromkeys(functions))
        for f in known:  # grows while it runs, until every composition is known
            for g in functions:
                both = tuple(g[s] for s in f)
                if both not in known:
                    known.append(both)
        place = {f: i for i, f in enumerate(known)}
        self.function = np.array([place[f] for f in functions], dtype=np.int32)
        self.results = np.array(known, dtype=np.uint8)
        composed = [[place[tuple(g[s] for s in f)] for g in functions] for f in known]
        self.compose = np.array(composed, dtype=np.int32).ravel()

    def _kinds(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The class of each character, from it and up to two characters after it in the same text."""
        kinds = self.classes[codes]
        last = np.zeros(len(codes), dtype=bool)
        last[np.cumsum(lengths)[lengths > 0] - 1] = True
        visible_next = np.append(kinds[1:] != INNER, False) & ~last
        before_visible = (kinds == INNER) & visible_next
        kinds[before_visible] = GAP
        kinds[before_visible & (codes == ord(" "))] = SPACE
        marks = np.flatnonzero((codes == ord("'")) & ~last)
        first = codes[marks + 1]
        kinds[marks[np.isin(first, [ord(c) for c in "stmd"])]] = MARK1
        longer = marks[~last[marks + 1]]
        pair = codes[longer + 1].astype(np.int64) << 32 | codes[longer + 2]
        kinds[longer[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = MARK2
        return kinds

    def starts(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Positions at which a pre-token begins in the code points of texts of these ``lengths``, joined."""
        if not len(codes):
            return np.zeros(0, dtype=np.intp)
        kinds = self._kinds(codes, lengths)
        firsts = (np.cumsum(lengths) - lengths)[lengths > 0]
        kinds[firsts] += _CLASSES
        # Blocks stand side by side, so that each step extends all of them by one character.
        blocks = -(-len(codes) // _BLOCK)
        padded = np.zeros(blocks * _BLOCK, dtype=np.uint8)
        padded[: len(codes)] = kinds
        columns = np.ascontiguousarray(padded.reshape(blocks, _BLOCK).T)
        scan = np.empty(columns.shape, dtype=np.int32)
        scan[0] = self.function[columns[0]]
        for k in range(1, _BLOCK):
            np.take(self.compose, scan[k - 1] * (2 * _CLASSES) + columns[k], out=scan[k], mode="clip")
        # The state before each block, from those of the blocks before it.
        into = np.array(list(accumulate(scan[-1].tolist(), lambda state, f: int(self.results[f, state]), initial=NONE))[:-1])
        before = np.vstack([into[None], np.take(self.results.ravel(), scan[:-1] * _STATES + into)])
        begins = np.take(self.begins.ravel(), columns * np.int32(_STATES) + before)
        return np.flatnonzero(begins.T.ravel()[: len(codes)])

    def split(self, texts: list[str]) -> tuple[pa.LargeStringArray, np.ndarray]:
        """All pre-tokens of the texts in order, and how many each text has."""
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        cuts = self.starts(codes, lengths)
        counts = np.diff(np.searchsorted(cuts, np.cumsum(lengths)), prepend=0)
        data = joined.encode()
        if len(data) == len(codes):
            at = cuts
        else:
            widths = 1 + (codes >= 0x80).astype(np.int8) + (codes >= 0x800) + (codes >= 0x10000)
            at = (np.cumsum(widths, dtype=np.int64) - widths)[cuts]
        offsets = np.append(at, len(data)).astype(np.int64)
        return pa.Array.from_buffers(pa.large_string(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]), counts


def sections(text: str, size: int) -> Iterator[str]:
    """The text in parts of at least ``size`` characters, cut where a pre-token surely begins.

    That is at a space right after a visible character. Memory for a very long
    text then depends on the part, not on the text.
    """
    begin, end = 0, size
    while (end := text.find(" ", end)) >= 0:
        if text[end - 1].isspace():
            end += 1
            continue
        yield text[begin:end]
        begin, end = end, end + size
    yield text[begin:]


def grouped(texts: list[str], size: int = 1 << 20) -> Iterator[tuple[list[int], list[str]]]:
    """The texts' sections in groups of about ``size`` characters, each with the index of its text."""
    owners, parts, total = [], [], 0
    for i, text in enumerate(texts):
        for part in sections(text, size) if len(text) > size else (text,):
            owners.append(i)
            parts.append(part)
            total += len(part)
            if total >= size:
                yield owners, parts
                owners, parts, total = [], [], 0
    if parts:
        yield owners, parts
