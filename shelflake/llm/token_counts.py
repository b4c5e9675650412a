"""Count a tokenizer's tokens without building them.

Most pre-tokens of ordinary text are single tokens. Which strings of the
vocabulary come out of the tokenizer as one token is established once, by
encoding every one of them; a string can be in the vocabulary and still be split,
so this must be shown and not assumed. Counting then only has to look up each
pre-token, and the tokenizer merges those that are left, each once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from shelflake.llm.pretokens import Splitter, grouped
from shelflake.llm.word_batches import in_slices

_REMEMBERED = 300_000


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Strings of the vocabulary that the tokenizer encodes as exactly one token."""
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    ids = sorted(set(tokenizer.get_vocab(with_added_tokens=False).values()))
    strings = [text for text in tokenizer.decode_batch([[i] for i in ids]) if text and "\ufffd" not in text and text not in special]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [text for text, found in zip(strings, encoded) if len(found.ids) == 1]


class Counter:
    """Counts tokens with one byte-level tokenizer; shared by the tasks of a worker."""

    def __init__(self, definition: str, whole: list[str]) -> None:
        self._definition = definition
        self._whole = whole
        self._forget()

    def _forget(self) -> None:
        self._sizes = dict.fromkeys(self._whole, 1)

    @cached_property
    def _splitter(self) -> Splitter:
        return Splitter()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _special(self) -> regex.Pattern | None:
        """Special strings, which are one token wherever they stand in a text."""
        found = [regex.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        return regex.compile("|".join(sorted(found, key=len, reverse=True))) if found else None

    def _pieces(self, pieces: list[str]) -> np.ndarray:
        """How many tokens each distinct pre-token has."""
        if len(self._sizes) >= len(self._whole) + _REMEMBERED:
            self._forget()
        sizes = np.fromiter(map(self._sizes.get, pieces, repeat(0)), dtype=np.int64, count=len(pieces))
        new = np.flatnonzero(sizes == 0)
        if len(new):
            fresh = [pieces[i] for i in new.tolist()]
            sizes[new] = [len(found.ids) for found in self._tokenizer.encode_batch_fast(fresh, add_special_tokens=False)]
            self._sizes.update(zip(fresh, sizes[new].tolist()))
        return sizes

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        totals = np.zeros(len(texts), dtype=np.int64)
        owners, plain = range(len(texts)), texts
        if self._special:
            # Texts are cut at special strings first, as the tokenizer does.
            cut = [self._special.split(text) for text in texts]
            totals += [len(parts) - 1 for parts in cut]
            owners = [i for i, parts in enumerate(cut) for _ in parts]
            plain = [part for parts in cut for part in parts]
        for places, parts in grouped(plain):
            pieces, counts = self._splitter.split(parts)
            distinct = pieces.dictionary_encode()
            sizes = self._pieces(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())[distinct.indices.to_numpy()]
            upto = np.append(0, np.cumsum(sizes))[np.cumsum(counts)]
            np.add.at(totals, np.asarray(owners)[places], np.diff(upto, prepend=0))
        return totals


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer's file and its whole tokens for all tasks; both have the size of the vocabulary."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    return spark.sparkContext.broadcast({"definition": definition, "whole": whole_tokens(Tokenizer.from_str(definition))})


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens`` to documents: what the byte-level tokenizer in a .json file gives for the whole text.

    Special strings inside a text count as the one token they stand for; none
    are added around it. A NULL or empty text has no tokens. All rows are kept,
    and an input column ``n_tokens`` is replaced.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)
    kept = docs.select([F.col(f"`{name}`") for name in docs.columns if name.lower() != "n_tokens"])
    schema = StructType([*kept.schema.fields, StructField("n_tokens", LongType())])
    at = kept.columns.index("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value
        if "counter" not in state:  # later tasks of the worker find what earlier ones counted
            state["counter"] = Counter(state["definition"], state["whole"])
        for batch in in_slices(batches, at):
            texts = batch.column(at).fill_null("").to_numpy(zero_copy_only=False).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(state["counter"].count(texts))], names=schema.names)

    return kept.mapInArrow(count, schema)
