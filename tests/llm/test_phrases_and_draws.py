"""Phrase mining, word-end BPE and importance resampling on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelflake.llm import backtracking_bpe, importance, phrases

SCHEMA = "doc_id long, text string, lang string, n string, a string, rank string, phrase string, token_ids string, score string"
DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def lower(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


def frame(spark, texts):
    rows = [(i, text, ("en", "de", None)[i % 3], *"narpts") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Odd and ordinary texts, with words and phrases that repeat, exact copies and one very long text."""
    draw = random.Random(8)
    vocabulary = ["of", "the", "Of", "new", "york", "a", "b\x01", "naïve", "42", "don't", "中文", "#"]
    odd = [None, "", " \t\n", ".", "one", "x" * 3000, "<|endoftext|> we'll ''s <|startoftext|>x", "ΣΑΣ é \xa0 ½"]
    ordinary = ["".join(w + draw.choice([" ", " ", " ", ". ", "\t", "\n"]) for w in draw.choices(vocabulary, k=draw.randint(5, 90))) for _ in range(60)]
    return odd + ordinary + ordinary[:5] + [" ".join(draw.choices(vocabulary, k=400_000))]


def plain_phrases(rows, longest, least, cover, top):
    totals, found = Counter(), defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    result = []
    for lang, counts in found.items():
        often = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= cover * counts[p[i : i + k]]}
        scored = []
        for p in often.keys() - inside:
            a = often[p]
            score, k = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        best = enumerate(sorted(scored)[:top], 1)
        result += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score) for rank, (score, a, p, left, right) in best]
    return sorted(result)


@pytest.mark.parametrize(("longest", "budget"), [(3, 1_000_000), (3, 2000), (4, 500), (2, 2000)])
def test_phrases_equal_a_plain_count(spark, texts, longest, budget):
    docs = frame(spark, texts)
    found = phrases.mine_phrases(docs, longest, least=10, cover=50, top=40, budget=budget)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    rows = [(row["lang"] or "und", row["text"]) for row in docs.collect()]
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, longest, 10, 50, 40)


def test_phrase_scores_pass_64_bits(spark):
    big = 3_000_000_000
    counts = spark.createDataFrame([("en", "a", big + 1), ("en", "b", big), ("en", "a b", big - 1)], "lang string, phrase string, n long")
    candidates = spark.createDataFrame([("en", "a b", big - 1, 2)], "lang string, phrase string, a long, words int")
    assert phrases._score(candidates, counts, 2).first()["score"] == 1_000_000 * (big - 1) ** 2 // ((big + 1) * big)


def test_phrases_of_nothing(spark):
    assert phrases.mine_phrases(frame(spark, [None]).where("false")).collect() == []
    assert phrases.mine_phrases(frame(spark, [None, ""])).collect() == []


@pytest.fixture(scope="module")
def codec():
    with open(DEFINITION, encoding="utf-8") as file:
        return backtracking_bpe.Codec(file.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(DEFINITION)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("aabcdeinorstl'  .\n\t1ÉΣñß中🎉<|́"), max_size=40), max_size=4))
def test_word_end_ids_equal_the_library(codec, library, texts):
    ids, counts = codec.encode(texts)
    want = [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == list(map(len, want))
    assert ids.tolist() == [i for found in want for i in found]
    assert codec.decode(pa.array(want, pa.list_(pa.int32()))).to_pylist() == [library.decode(found, skip_special_tokens=False) for found in want]


def test_word_end_ids_of_documents(spark, texts, library):
    encoded = backtracking_bpe.encode_documents(frame(spark, texts), DEFINITION)
    decoded = backtracking_bpe.decode_documents(encoded, DEFINITION)
    assert {"rank", "phrase"} < set(decoded.columns) and decoded.columns.count("token_ids") == 1
    rows = decoded.collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["token_ids"], row["n_tokens"]) == (want, len(want))
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)
    assert backtracking_bpe.encode_documents(frame(spark, texts).where("false"), DEFINITION).collect() == []


def buckets(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))
    return len(words), Counter(crc32(" ".join(words[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1))


@pytest.mark.parametrize("percent", [5, 37, 100])
def test_draw_equals_a_full_sort(spark, texts, percent):
    target = ["the new york of the", "42 naïve", None]
    found = importance.resample(frame(spark, texts), frame(spark, target), percent, least_words=20, seed=7).collect()
    mine = {i: buckets(text) for i, text in enumerate(texts)}
    every, wanted = (sum((counts for _, counts in parts), Counter()) for parts in (mine.values(), map(buckets, target)))
    sizes = every.total() + 10_000, wanted.total() + 10_000
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * sizes[0] / ((every[b] + 1) * sizes[1]))) for b in range(10_000)]
    scores = {}
    for i, (_, counts) in mine.items():
        weight = sum(gains[b] * n for b, n in counts.items())
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = (counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((i for i in mine if mine[i][0] >= 20), key=lambda i: (-scores[i][2], i))
    ranks = {i: rank for rank, i in enumerate(able[: percent * len(able) // 100], 1)}
    assert {row["doc_id"]: tuple(row)[1:] for row in found} == {i: (*scores[i], ranks.get(i)) for i in mine}


def test_draw_with_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text)] * 10 + [(None, text)] * 4
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = importance.resample(docs, docs, percent=50).collect()
    assert len(found) == 14 and sorted(row["rank"] for row in found if row["rank"]) == [1, 2, 3, 4, 5]
    assert all(row["rank"] is None for row in found if row["doc_id"] is None)
    assert importance.resample(docs.where("false"), docs).collect() == []


@settings(max_examples=8, deadline=None)
@given(keys=st.lists(st.tuples(st.integers(-3, 3), st.integers(0, 9)), min_size=1, max_size=40), data=st.data())
def test_cutoff_is_the_key_of_that_rank(spark, keys, data):
    wanted = data.draw(st.integers(1, len(keys)))
    frame = spark.createDataFrame(keys, "a long, b long").repartition(3)
    assert importance.cutoff(frame, wanted) == sorted(keys)[wanted - 1]
