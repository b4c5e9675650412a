"""BPE for vocabularies with word ends, by backtracking over longest matches.

A segmentation of a word is what merging pairs in rank order would give exactly
when each two neighbouring tokens are compatible: merging the two together leaves
them as they are. So the encoder takes the longest token that matches, checks it
against the token before it, and falls back to a shorter one, or to the token
before, where they clash. A place that led nowhere is not tried again, so the
time is linear in the word.

Whether two tokens are compatible depends on the merges along their touching
edges, which a table holds for every token. The answers are kept in a table too.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from shelflake.llm.pretokens import INNER, LETTER, NUMBER, OTHER, Splitter, grouped
from shelflake.llm.word_batches import in_slices

# Encoded words, and compatible pairs, that a worker remembers; it starts afresh beyond that.
_REMEMBERED = 400_000

_NEVER = 1 << 62


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, and that byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class WordEncoder:
    """Encodes single words with the merges of one tokenizer definition.

    Inside, a word is a string with one character per byte; the byte that ends
    the word is raised by 256, so that word ends are symbols like any other.
    """

    def __init__(self, model: dict) -> None:
        end, bytes_of = model["end_of_word_suffix"], _byte_symbols()

        def symbols(token: str) -> str:
            body = token.removesuffix(end)
            plain = "".join(chr(bytes_of[c]) for c in body)
            return plain if body == token else plain[:-1] + chr(256 + ord(plain[-1]))

        self.ids = {symbols(token): i for token, i in model["vocab"].items()}
        self.merges: dict[tuple[int, int], int] = {}
        right, left, made = {}, {}, {}
        for rank, pair in enumerate(model["merges"]):
            one, two = (self.ids[symbols(token)] for token in (pair.split(" ") if isinstance(pair, str) else pair))
            whole = self.ids[symbols("".join(pair.split(" ") if isinstance(pair, str) else pair))]
            self.merges[one, two] = rank
            left[whole], right[whole], made[whole] = one, two, rank
        # The parts that stand at a token's edge while it is merged, each with the rank at which it is used up.
        self.ends = {i: self._edge(i, right, made) for i in self.ids.values()}
        self.begins = {i: self._edge(i, left, made) for i in self.ids.values()}
        self.sizes = {i: len(text) for text, i in self.ids.items()}
        self._shorter: dict[int, int | None] = {}
        self._texts = {i: text for text, i in self.ids.items()}
        self._compatible: dict[tuple[int, int], bool] = {}

    @staticmethod
    def _edge(token: int, part: dict[int, int], made: dict[int, int]) -> list[tuple[int, int]]:
        edge, until = [], _NEVER
        while token is not None:
            edge.append((token, until))
            until, token = made.get(token, 0), part.get(token)
        return edge

    @cached_property
    def _matches(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            automaton.add_word(text, i)
        automaton.make_automaton()
        return automaton

    def compatible(self, one: int, two: int) -> bool:
        """Whether merging the text of both tokens gives these two tokens.

        It does not if parts at their edges merge before either is used up. Of
        equal merges the one further left comes first.
        """
        known = self._compatible.get((one, two))
        if known is None:
            if len(self._compatible) >= _REMEMBERED:
                self._compatible.clear()
            ranks = ((self.merges.get((a, b), _NEVER), until, upto) for a, until in self.ends[one] for b, upto in self.begins[two])
            known = self._compatible[one, two] = not any(rank < until and rank <= upto and rank < _NEVER for rank, until, upto in ranks)
        return known

    def _prefix(self, token: int) -> int | None:
        """The longest token that begins this one."""
        if token not in self._shorter:
            text = self._texts[token]
            found = (self.ids.get(text[:size]) for size in range(len(text) - 1, 0, -1))
            self._shorter[token] = next((i for i in found if i is not None), None)
        return self._shorter[token]

    def encode(self, word: bytes) -> list[int]:
        """The ids of one word that is not empty."""
        text = word[:-1].decode("latin-1") + chr(256 + word[-1])
        whole = self.ids.get(text)
        tokens = [i for _, i in self._matches.iter_long(text)] if whole is None else [whole]
        if all(map(self.compatible, tokens, tokens[1:])):
            return tokens
        return self._backtrack(text)

    def _backtrack(self, text: str) -> list[int]:
        tokens: list[int] = []
        at, dead = 0, set()
        token = next(self._matches.iter_long(text))[1]
        while True:
            end = at + self.sizes[token]
            if end not in dead and (not tokens or self.compatible(tokens[-1], token)):
                tokens.append(token)
                if end == len(text):
                    return tokens
                at, token = end, next(self._matches.iter_long(text, end))[1]
                continue
            while (shorter := self._prefix(token)) is None:
                dead.add(at)
                token = tokens.pop()
                at -= self.sizes[token]
            token = shorter


class Codec:
    """Encodes texts and decodes ids with one tokenizer definition; shared by the tasks of a worker."""

    def __init__(self, definition: str) -> None:
        stated = json.loads(definition)
        self._encoder = WordEncoder(stated["model"])
        self._special = {token["content"]: token["id"] for token in stated["added_tokens"]}
        self._cut = regex.compile("(" + "|".join(regex.escape(text) for text in sorted(self._special, key=len, reverse=True)) + ")") if self._special else None
        strings = dict(chain(((i, token) for token, i in stated["model"]["vocab"].items()), ((i, text) for text, i in self._special.items())))
        # All tokens in one run of characters, found by their offsets.
        self._tokens = pa.array([strings.get(i, "") for i in range(max(strings) + 1)])
        self._splitter = Splitter()
        self._forget()

    def _forget(self) -> None:
        """Encoded words: the place of each, and by place where its ids end in one long array."""
        self._places: dict[bytes, int] = {}
        self._ends = np.zeros(1, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.int32)

    def _encoded(self, words: list[bytes]) -> np.ndarray:
        """The places of distinct words, after encoding those not seen before."""
        if len(self._places) >= _REMEMBERED:
            self._forget()
        places = np.fromiter(map(self._places.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        new = np.flatnonzero(places < 0)
        if len(new):
            fresh = [words[i] for i in new.tolist()]
            found = list(map(self._encoder.encode, fresh))
            places[new] = np.arange(len(self._places), len(self._places) + len(new))
            self._places.update(zip(fresh, places[new].tolist()))
            sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            self._ends = np.append(self._ends, self._ends[-1] + np.cumsum(sizes))
            self._ids = np.append(self._ids, np.fromiter(chain.from_iterable(found), dtype=np.int32, count=sizes.sum()))
        return places

    def _words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The words of normalised texts in order, and how many each text has.

        Words are runs of letters, single digits, runs of other visible
        characters, and contractions, which begin at an apostrophe.
        """
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        if not len(codes):
            return pa.array([], pa.large_binary()), np.zeros(len(texts), dtype=np.int64)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        kinds = self._splitter.classes[codes]
        first = np.zeros(len(codes) + 3, dtype=bool)
        first[(np.cumsum(lengths) - lengths)] = True
        first[len(codes) :] = True
        begins = first[: len(codes)] | np.append(True, kinds[1:] != kinds[:-1]) | (kinds == NUMBER)
        marks = np.flatnonzero((codes == ord("'")) & begins & ~first[1 : len(codes) + 1])
        after = np.append(codes, [0, 0])
        short = np.isin(after[marks + 1], [ord(c) for c in "stmd"])
        long = np.isin(after[marks + 1].astype(np.int64) << 32 | after[marks + 2], [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]) & ~first[marks + 2]
        begins[marks[short | long] + 1] = False
        ends = np.append(marks[short] + 2, marks[long & ~short] + 3)
        begins[ends[ends < len(codes)]] = True
        starts = np.flatnonzero(begins)
        visible = kinds[starts] != INNER
        data = joined.encode()
        at = starts
        if len(data) != len(codes):
            widths = 1 + (codes >= 0x80).astype(np.int8) + (codes >= 0x800) + (codes >= 0x10000)
            at = (np.cumsum(widths, dtype=np.int64) - widths)[starts]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(at, len(data)).astype(np.int64)), pa.py_buffer(data)])
        counts = np.diff(np.searchsorted(starts[visible], np.cumsum(lengths)), prepend=0)
        return pieces.filter(pa.array(visible)), counts

    @staticmethod
    def _normal(text: str) -> str:
        """Composed and in lower case, letter by letter: a sigma that ends a word is like any other."""
        return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and how many each text has."""
        owners, plain, special = list(range(len(texts))), texts, {}
        if self._cut and any("<" in text and self._cut.search(text) for text in texts):
            owners, plain = [], []
            for i, text in enumerate(texts):
                for part in self._cut.split(text):
                    if part in self._special:
                        special[len(plain)] = self._special[part]
                    owners.append(i)
                    plain.append("" if part in self._special else part)
        found, totals = [np.zeros(0, dtype=np.int32)], np.zeros(len(texts), dtype=np.int64)
        for places, parts in grouped(plain):
            words, counts = self._words(list(map(self._normal, parts)))
            distinct = words.dictionary_encode()
            at = self._encoded(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()]
            begins = self._ends[at]
            sizes = self._ends[at + 1] - begins
            ends = np.cumsum(sizes)
            ids = self._ids[np.repeat(begins - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
            counted = np.diff(np.append(0, ends)[np.cumsum(counts)], prepend=0)
            marked = [k for k, place in enumerate(places) if place in special]
            ids = np.insert(ids, np.cumsum(counted)[marked], [special[places[k]] for k in marked])
            counted[marked] += 1
            found.append(ids)
            np.add.at(totals, np.asarray(owners)[places], counted)
        return np.concatenate(found), totals

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each row, joined by one space."""
        tokens = self._tokens.take(ids.flatten())
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        rows = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), tokens)
        return pc.binary_join(rows, " ")


def _share(spark: SparkSession, path: str) -> Broadcast:
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"definition": file.read()})


def _codec(shared: Broadcast) -> Codec:
    """The worker's codec. It stays with the broadcast definition, so later tasks find what earlier ones encoded."""
    if "codec" not in shared.value:
        shared.value["codec"] = Codec(shared.value["definition"])
    return shared.value["codec"]


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``: what the tokenizer in a .json file gives for the whole text.

    The tokenizer must split as :class:`Codec` does, with byte-level symbols and
    a suffix for word ends. Special strings inside a text become their one
    token; none are added around it. A NULL or empty text has no tokens. A very
    long text is worked on in parts. All rows are kept, repeated ones too, and
    input columns named like a result are replaced.
    """
    shared = _share(docs.sparkSession, tokenizer_path)
    kept = docs.select([F.col(f"`{name}`") for name in docs.columns if name.lower() not in ("token_ids", "n_tokens")])
    schema = StructType([*kept.schema.fields, StructField("token_ids", ArrayType(IntegerType())), StructField("n_tokens", LongType())])
    at = kept.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in in_slices(batches, at, 4 << 20):
            ids, counts = codec.encode(batch.column(at).fill_null("").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(counts)], names=schema.names)

    return kept.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``: the tokens of ``token_ids`` joined by one space, word ends marked; NULL ids give an empty text."""
    shared = _share(encoded.sparkSession, tokenizer_path)
    kept = encoded.select([F.col(f"`{name}`") for name in encoded.columns if name.lower() != "decoded"])
    schema = StructType([*kept.schema.fields, StructField("decoded", StringType())])
    at = kept.columns.index("token_ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in in_slices(batches, at):
            yield pa.RecordBatch.from_arrays([*batch.columns, codec.decode(batch.column(at))], names=schema.names)

    return kept.mapInArrow(decode, schema)
