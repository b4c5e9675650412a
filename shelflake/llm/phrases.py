"""Phrases whose words go together, from counts of all runs of words.

Every word begins a run that goes on for a few words or to the end of its piece.
All such runs form a tree, with a count at each node. The tree is cut by the
beginnings of the runs into parts that fit in memory: a beginning with too many
runs is told apart further by its next word. Each part is built by itself in one
task, where the counts of its nodes are read from sums over its leaves; the few
nodes above all parts are counted while the tree is cut. Runs end before a word
that is too rare to be in any phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.llm.word_batches import in_slices, words_between
from shelflake.session import shared_dir

# Phrases by language whose runs are too many for one part.
Crowded = dict[str | None, set[str]]

# Bits in the table of common words.
_SLOTS = 1 << 24

_SPACES, _BREAKS = b" \t", b".,;:!?\n\x0b\f\r"


def _places(codes: list[np.ndarray]) -> np.ndarray:
    """One number for each row of several columns of numbers from -1 up, equal where the rows are."""
    found = codes[0].astype(np.int64) + 1
    for column in codes[1:]:
        found = np.unique(found, return_inverse=True)[1] * (int(column.max(initial=0)) + 2) + column + 1
    return found


def _depths(columns: list[np.ndarray], langs: list[str | None], words: pa.Array, crowded: list[Crowded]) -> np.ndarray:
    """How many first words tell each run's part: one more than those that form a crowded phrase."""
    depths = np.ones(len(columns[0]), dtype=np.int64)
    for size, phrases in enumerate(crowded, 1):
        asked = np.flatnonzero((depths == size) & (columns[size] >= 0))
        _, first, back = np.unique(_places([column[asked] for column in columns[: size + 1]]), return_index=True, return_inverse=True)
        rows = asked[first]
        spelled = zip(*(words.take(pa.array(column[rows])).to_pylist() for column in columns[1 : size + 1]))
        known = [" ".join(run) in phrases.get(langs[lang], ()) for lang, run in zip(columns[0][rows].tolist(), spelled)]
        depths[asked] += np.array(known, dtype=np.int64)[back]
    return depths


def _runs(docs: DataFrame, length: int, crowded: list[Crowded], common: np.ndarray | None = None) -> DataFrame:
    """``(lang, phrase, depth, n)``: runs of words with the depth of their parts, equal ones of a batch summed.

    With the table of ``common`` words, these are all runs of two up to ``length``
    words, each as long as its words are common. Without it, they are the runs of
    exactly ``length`` words in which all but the last form a crowded phrase.
    """
    shared = docs.sparkSession.sparkContext.broadcast((crowded, common))
    names = ["lang", "phrase", "depth", "n"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crowded, common = shared.value
        for batch in in_slices(batches, 1, 4 << 20):
            words, text, piece = words_between(pc.ascii_lower(batch.column(1)), _SPACES, _BREAKS)
            found, langs = words.dictionary_encode(), batch.column(0).dictionary_encode()
            at = found.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            columns = [langs.indices.to_numpy(zero_copy_only=False)[text].astype(np.int64), at]
            usual = np.ones(len(at), dtype=bool)
            if common is not None:
                slots = np.fromiter(map(crc32, found.dictionary.cast(pa.large_binary()).to_pylist()), dtype=np.int64, count=len(found.dictionary)) % _SLOTS
                usual = (common[slots // 64] >> (slots % 64) & 1).astype(bool)[at]
            going = usual
            for more in range(1, length):
                going = going & np.append(usual[more:] & (piece[more:] == piece[: len(at) - more]), np.zeros(min(more, len(at)), dtype=bool))
                columns.append(np.where(going, np.roll(at, -more), -1))
            kept = columns[2 if common is not None else -1] >= 0
            columns = [column[kept] for column in columns]
            depths = _depths(columns, langs.dictionary.to_pylist(), found.dictionary, crowded)
            if common is None:
                columns, depths = [column[depths == length] for column in columns], depths[depths == length]
            _, first, counts = np.unique(_places(columns), return_index=True, return_counts=True)
            spelled = [found.dictionary.take(pa.array(column[first], mask=column[first] < 0)).cast(pa.string()) for column in columns[1:]]
            phrases = pc.binary_join_element_wise(*spelled, " ", null_handling="skip")
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(columns[0][first])), phrases, pa.array(depths[first]), pa.array(counts)], names=names)

    return docs.mapInArrow(find, "lang string, phrase string, depth long, n long")


def _common_words(counted: DataFrame, least: int) -> np.ndarray:
    """A table of fixed size with a bit set for every word found ``least`` times or more in some language.

    Rare words may share a bit with them; such words are only counted in vain.
    """
    slot = (F.crc32("phrase") % _SLOTS).alias("slot")
    bits = counted.where(F.col("n") >= least).select(slot).select((F.col("slot") / 64).cast("int").alias("place"), F.expr("shiftleft(1L, cast(slot % 64 as int))").alias("bit"))
    table = np.zeros(_SLOTS // 64, dtype=np.int64)
    for row in bits.groupBy("place").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        table[row["place"]] = row["bits"]
    return table


def _read_tree(runs: DataFrame, length: int, least: int) -> DataFrame:
    """``(lang, phrase, n)`` for the nodes of two words or more found ``least`` times, from the runs of whole parts.

    The words that all runs of a part have in common are ``depth``; nodes above that are left out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
        if part is None or not len(part):
            return
        langs, phrases = (part.column(name).combine_chunks() for name in ("lang", "phrase"))
        split = pc.split_pattern(phrases, " ")
        begins = split.offsets.to_numpy()[:-1]
        sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        words = split.flatten().dictionary_encode()
        at = np.append(words.indices.to_numpy(), np.full(length, -1))
        codes = [langs.dictionary_encode().indices.to_numpy(), *(np.where(sizes > k, at[begins + k], -1) for k in range(length))]
        order = np.lexsort(codes[::-1])
        leaves = np.append(0, np.cumsum(part.column("n").to_numpy()[order]))
        depth = part.column("depth").to_numpy()[order]
        differs = np.zeros(len(order), dtype=bool)
        differs[0] = True
        for level, code in enumerate(codes):
            code = code[order]
            differs[1:] |= code[1:] != code[:-1]
            nodes = np.flatnonzero(differs)
            totals = np.diff(leaves[np.append(nodes, len(order))])
            kept = (totals >= least) & (code[nodes] >= 0) & (depth[nodes] <= level)
            if level > 1 and kept.any():
                rows = order[nodes[kept]]
                spelled = [words.dictionary.take(pa.array(codes[k][rows])) for k in range(1, level + 1)]
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(rows)), pc.binary_join_element_wise(*spelled, " "), pa.array(totals[kept])], names=["lang", "phrase", "n"])

    return runs.mapInArrow(read, "lang string, phrase string, n long")


def count_phrases(docs: DataFrame, length: int, least: int, budget: int) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, n)`` for phrases of up to ``length`` words found ``least`` times or more, and ``(lang, total)``.

    ``docs`` holds a language and a text. A task holds about ``budget`` runs.
    The phrases that have more than a quarter of that go to all tasks; there are
    at most four of a length for each ``budget`` words of the corpus.
    """
    crowded: list[Crowded] = []
    tops = []
    for depth in range(1, length):
        counted = _runs(docs, depth, crowded).groupBy("lang", "phrase").agg(F.sum("n").alias("n")).checkpoint()
        if depth == 1:
            singles = counted
        many = counted.where(F.col("n") > budget // 4)
        tops.append(many)
        crowded.append({})
        for row in many.collect():
            crowded[-1].setdefault(row["lang"], set()).add(row["phrase"])
    totals = singles.groupBy("lang").agg(F.sum("n").alias("total")).checkpoint()
    parts = 1 + (totals.agg(F.sum("total")).first()[0] or 0) // budget
    beginning = F.when(F.col("depth") == 1, F.substring_index("phrase", " ", 1))
    for depth in range(2, length + 1):
        beginning = beginning.when(F.col("depth") == depth, F.substring_index("phrase", " ", depth))
    dealt = _runs(docs, length, crowded, _common_words(singles, least)).repartition(parts, "lang", beginning)
    known = reduce(DataFrame.union, [singles, *tops[1:]]).where(F.col("n") >= least)
    return known.union(_read_tree(dealt, length, least)).checkpoint(), totals


def _score(candidates: DataFrame, counts: DataFrame, longest: int) -> DataFrame:
    """Add the counts ``l`` and ``r`` of both parts and the ``score`` of each phrase's weakest cut."""
    cuts = []
    for size in range(2, longest + 1):
        for k in range(1, size):
            parts = [F.substring_index("phrase", " ", k).alias("left"), F.substring_index("phrase", " ", k - size).alias("right")]
            cuts.append(F.when(F.col("words") == size, F.struct(F.lit(k).alias("k"), *parts)))
    cut = candidates.select("lang", "phrase", "a", F.explode(F.array_compact(F.array(*cuts))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Products of counts may pass 64 bits.
    a, l, r = (F.col(name).cast("decimal(15,0)") for name in "alr")
    scored = cut.select("lang", "phrase", "a", "k", "l", "r", (a * a * F.lit(1_000_000).cast("decimal(7,0)")).alias("over"), (l * r).alias("under"))
    scored = scored.withColumn("score", F.expr("over div under"))
    return scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("weakest")).select("lang", "phrase", "a", "weakest.score", "weakest.l", "weakest.r")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, cover: int = 50, top: int = 2000, budget: int = 1_000_000) -> DataFrame:
    """The ``top`` phrases of each language by how closely their words go together.

    Texts are cut into pieces at punctuation and line ends, and pieces into words
    at spaces and tabs, with A-Z lower-cased. A phrase has 2 to ``longest`` words
    and is found ``least`` times or more. Its score is the square of its count
    over the product of its parts' counts, in millionths, for the cut in two where
    that is least. A phrase is left out if a longer one that holds it is found at
    least ``cover`` percent as often. Returns lang, rank, phrase, its count ``a``,
    the counts ``l`` and ``r`` of its parts, the language's number of words ``n``
    and score. Ties go to the more frequent, then to the lesser phrase in byte order.

    A NULL language counts as ``und``. NULL and empty texts have no words; very
    long texts and repeated rows count in full. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts, totals = count_phrases(texts, longest, least, budget)
    words = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "))) + 1
    candidates = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where("words > 1")

    inner = []
    for size in range(3, longest + 1):
        for k in range(2, size):
            for begin in range(size - k + 1):
                inner.append(F.when(F.col("words") == size, F.substring_index(F.substring_index("phrase", " ", begin + k), " ", -k)))
    if inner:
        holding = candidates.select("lang", F.explode(F.array_compact(F.array(*inner))).alias("phrase"), F.col("a").alias("longer"))
        most = holding.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        candidates = candidates.join(most, ["lang", "phrase"], "left").where(100 * F.coalesce("longer", F.lit(0)) < cover * F.col("a"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _score(candidates, counts, longest).withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(totals.withColumnRenamed("total", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
