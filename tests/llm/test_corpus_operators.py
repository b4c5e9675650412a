"""Corpus operators on small rows made up for the tests, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from conftest import data_dir
from shelflake.llm import bpe, exact_dedup, line_dedup, mixing, near_dedup, packing, pseudo_likelihood, quality, token_counts, toxicity

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, lang string, source string, row string, size string, key string, words string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frame(spark, texts, ids=None):
    """Documents with the texts given, a few sources and languages, and columns named like working columns."""
    ids = ids or list(range(len(texts)))
    rows = [(i, t, ("en", "de", None)[k % 3], ("x", "y", "z", None)[k % 4], "r", "s", "k", "w") for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Odd and ordinary texts, with exact and near copies."""
    draw = random.Random(4)
    vocabulary_ = [f"w{i}" for i in range(400)] + ["the", "of", "It's", "we'll", "Ünder", "中文", "#", "12"]
    long = [" ".join(draw.choices(vocabulary_, k=draw.randint(60, 160))) for _ in range(40)]
    near = [" ".join(w if draw.random() > 0.01 else "new" for w in t.split(" ")) for t in long[:20]]
    lined = [f"Shared line \n{t}\n\n  shared LINE\t" for t in long[20:32]]
    odd = [None, "", " \n\t", "a", "A", "a\n\na", "x" * 3000, " ".join(["same"] * 300), "   gap  \x0b end "]
    return odd + long + near + lined + [long[0], long[0].upper(), None]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return frame(spark, texts)


def words(text):
    return (text or "").encode().split()


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_mix_takes_each_source_near_its_target(docs, texts):
    rows = mixing.plan_mix(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    taken, target, longest = Counter(), {}, Counter()
    for r in rows:
        assert r["size"] == len(words(r["text"])) and 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
        target[r["source"]] = (r["target"], r["source_size"])
    total = sum(size for _, size in target.values())
    limits, weights = {s: 2 * size for s, (_, size) in target.items()}, {"x": 5, "y": 2, "z": 1, None: 5}
    want, left, free = {}, 1.5 * total, set(target)
    while over := [s for s in free if left * weights[s] / sum(weights[f] for f in free) > limits[s]]:
        for s in over:
            want[s] = limits[s]
        free -= set(over)
        left = 1.5 * total - sum(want.values())
    want |= {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
    for source, (goal, _) in target.items():
        assert goal == pytest.approx(want[source])
        assert abs(taken[source] - goal) <= longest[source]


def test_mix_repeats_documents_and_reruns_agree(docs):
    plan = Counter({r["doc_id"]: r["copies"] for r in mixing.plan_mix(docs).collect()})
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == +plan


def test_quality_counts(docs, texts):
    found = by_id(quality.score_quality(docs))
    for i, text in enumerate(texts):
        ws = words(text)
        windows = [tuple(ws[k : k + 3]) for k in range(len(ws) - 2)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        want = (len(ws), sum(len(w.decode()) for w in ws), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[i][c] for c in quality.BASE_COUNTS) == want, text
        assert found[i]["base_failed"] == (len(ws) < 50 or 2 * len(covered) > len(ws))
        assert not (found[i]["base_failed"] and found[i]["kept"])


def test_quality_tells_noise_from_language(spark):
    """On the labelled documents: most good ones stay and most bad ones go."""
    folder = data_dir("sf0.01")
    rows = quality.score_quality(spark.read.parquet(f"{folder}/documents.parquet"), keep_text=False).where("not base_failed")
    labelled = rows.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("quality", "kept").collect()
    kept = {q: [r["kept"] for r in labelled if r["quality"] == q] for q in (0, 1)}
    assert np.mean(kept[1]) > 0.98 and np.mean(kept[0]) < 0.1


def test_common_lines_go(docs, texts):
    def key(line):
        return line.encode().strip(b"\t\n\x0b\f\r ").lower()

    documents = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    found = by_id(line_dedup.drop_common_lines(docs, min_documents=10))
    assert any(row["n_dropped"] for row in found.values())
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or documents[key(line)] < 10]
        assert (found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(docs, texts, width):
    def shingles(text):
        ws = (text or "").encode().lower().split()
        return {tuple(ws[k : k + width]) for k in range(max(1, len(ws) - width + 1))} if ws else set()

    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    found = by_id(near_dedup.mark_near_duplicates(docs, width=width))
    assert len(set(component)) < len(texts) - 5
    for i in range(len(texts)):
        assert (found[i]["n_shingles"], found[i]["component_id"], found[i]["kept"]) == (len(sets[i]), component[i], component[i] == i)
    assert {r["doc_id"] for r in near_dedup.drop_near_duplicates(docs, width=width).collect()} == set(component)


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_exact_duplicates(docs, texts, keep, pick):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(i)
    found = by_id(exact_dedup.mark_duplicates(docs, keep, trie_bytes=500))  # so small that subtrees spill
    for body, ids in groups.items():
        for i in ids:
            row = found[i]
            want = (pick(ids), len(ids), i == pick(ids), hashlib.sha256(body).hexdigest())
            assert (row["keep_id"], row["group_size"], row["kept"], row["text_sha256"]) == want


@pytest.mark.parametrize(
    "keys, most_files",
    [
        ([b"x" * 300 + str(i).encode() for i in range(2000)], 60),  # one long shared beginning
        ([str(i).encode() for i in range(2000)], 60),  # short texts, whose nodes outweigh their labels
        ([b"", b"a", b"a", b"a" * 9000, b"a" * 9000, b"a" * 8999], 10),
    ],
)
def test_tries_beyond_the_limit_spill_in_few_files(monkeypatch, keys, most_files):
    made = []
    monkeypatch.setattr(exact_dedup, "TemporaryFile", lambda: made.append(tempfile.TemporaryFile()) or made[-1])
    entries = [(key, i, 1) for i, key in enumerate(keys * 2)]
    found = sorted(exact_dedup.merged(iter(entries), min, 100_000 if len(keys) > 10 else 5_000))
    assert found == sorted((key, keys.index(key), 2 * keys.count(key)) for key in set(keys))
    assert 0 < len(made) <= most_files


def test_encoding_matches_the_library_and_decodes(docs, texts):
    path = vocabulary("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    encoded = bpe.encode_documents(docs, path)
    found, decoded = by_id(encoded), by_id(bpe.decode_documents(encoded, path))
    codec = bpe.Codec(bpe.read_ranks(path))
    for i, text in enumerate(texts):
        row, body = found[i], (text or "").encode()
        assert np.frombuffer(row["token_ids"], bpe.ID).tolist() == library.encode_ordinary(text or "")
        assert row["n_tokens"] == len(row["token_ids"]) // 4 and decoded[i]["decoded"] == body
        assert codec.decode_span(row["token_ids"], row["token_ends"], 3, 20) == body[3:20]


def test_splitting_matches_the_pattern():
    draw = random.Random(3)
    alphabet = list("abslretvmd'' \n\t  1²!.#é中́\xa0　S")
    made = ["".join(draw.choices(alphabet, k=draw.randint(0, 30))) for _ in range(5000)]
    path = vocabulary("byte_bpe_50k.tiktoken")
    codec = bpe.Codec(bpe.read_ranks(path))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    ids, counts = codec.encode(made)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode_ordinary(t) for t in made]


def test_token_counts_match_the_library(spark, texts):
    path = vocabulary("byte_bpe_50k.json")
    texts = [*texts, "a<|endoftext|>b", "<|endoftext|>", " <|endoftext|> 's"]
    tokenizer = Tokenizer.from_file(path)
    found = by_id(token_counts.count_tokens(frame(spark, texts), path))
    assert [found[i]["n_tokens"] for i in range(len(texts))] == [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_packed_rows_hold_every_document_once(docs, texts):
    path = vocabulary("byte_bpe_50k.tiktoken")
    codec, parts = bpe.Codec(bpe.read_ranks(path)), defaultdict(dict)
    for row in packing.pack_documents(docs, path, length=64, block_tokens=2000).collect():
        ids, positions, ends = np.frombuffer(row["token_ids"], "<u2"), np.frombuffer(row["positions"], "<u2"), row["segment_ends"]
        assert len(ids) == len(positions) == 64 and ends[0] == 0 and ends[-1] <= 64
        for k, (doc, part) in enumerate(zip(row["doc_ids"], row["doc_parts"])):
            assert part not in parts[doc]
            parts[doc][part] = ids[ends[k] : ends[k + 1]]
            assert positions[ends[k] : ends[k + 1]].tolist() == list(range(ends[k + 1] - ends[k]))
    for i, text in enumerate(texts):
        joined = np.concatenate([parts[i][k] for k in range(len(parts[i]))]).astype(bpe.ID)
        assert codec.decode(joined.tobytes()) == (text or "").encode()


def test_best_fit_takes_the_fullest_row_that_fits():
    assert packing.best_fit(np.array([6, 5, 4, 5, 10]), 10) == [[4], [0, 2], [1, 3]]


def test_toxicity_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    apart = labels.where(toxicity.held_out(labels["doc_id"]))
    ids = [r["doc_id"] for r in apart.collect()]
    assert all(zlib.crc32(str(i).encode()) % 4 == 2 for i in ids)
    scorer = toxicity.fit(docs, labels.where(~toxicity.held_out(labels["doc_id"])))
    rows = toxicity.score_toxicity(docs, scorer).join(apart, "doc_id").select("score", "toxic").collect()
    toxic, ordinary = ([r["score"] for r in rows if r["toxic"] == k] for k in (1, 0))
    assert np.mean(np.array(toxic) >= 0.3) > 0.85 and np.mean(np.array(ordinary) >= 0.3) < 0.05


def test_toxicity_of_odd_texts(docs, texts, spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, len(texts), 2)], "doc_id long, toxic int")
    found = by_id(toxicity.score_toxicity(docs, toxicity.fit(docs, labels)))
    assert len(found) == len(texts) and all(0 <= r["score"] <= 1 for r in found.values()) and found[0]["score"] == 0


def test_language_model_prefers_texts_like_those_it_saw(spark):
    """Made-up texts of alternating words; the same words in another order must score lower."""
    docs = frame(spark, ["red blue green " * 200] * 60)
    network = pseudo_likelihood.train(docs)
    same, mixed, empty = (by_id(pseudo_likelihood.score(frame(spark, ["red blue green " * 20, "green blue blue red red " * 12, None]), network))[i] for i in range(3))
    assert same["mean_log_likelihood"] > mixed["mean_log_likelihood"]
    assert (empty["n_words"], empty["log_likelihood"], empty["mean_log_likelihood"]) == (0, 0, None)


def test_language_model_tells_apart_words_of_one_class(spark):
    """Made-up texts: 'the', 'reeren' and 'shst' share a class, and their counts tell them apart."""
    model = pseudo_likelihood.train(frame(spark, ["the red house " * 30] * 20 + ["reeren red house"] * 5))
    texts = [f"{word} red house" for word in ("the", "reeren", "shst")]
    shared, joined = (by_id(pseudo_likelihood.score(frame(spark, texts), model, shared_words=most)) for most in (100, 0))
    frequent, rare, unseen = (shared[i]["log_likelihood"] for i in range(3))
    assert frequent - rare == pytest.approx(np.log(600 / 5)) and rare - unseen == pytest.approx(np.log(5))
    assert [joined[i]["log_likelihood"] for i in range(3)] == pytest.approx([frequent, rare, unseen])


def test_language_model_holds_more_of_a_larger_corpus(spark):
    sizes = [pseudo_likelihood.train(frame(spark, [f"word{i} and word{i + 1}" for i in range(n)])).words.count() for n in (10, 100)]
    assert sizes == [12, 102]


def test_network_gradient():
    """Against finite differences."""
    network = pseudo_likelihood.Network(hidden=3)
    draw = np.random.default_rng(0)
    codes, around = draw.integers(0, 1024, 50), draw.integers(0, 1025, (4, 50))
    gradient = network.gradient(codes, around)
    start = network.weights.astype(np.float64)
    for place in np.argsort(-np.abs(gradient))[:20]:
        losses = []
        for step in (0.02, -0.02):
            moved = start.copy()
            moved[place] += step
            network.use(moved)
            losses.append(-network.log_likelihood(codes, around).mean())
        assert (losses[0] - losses[1]) / 0.04 == pytest.approx(gradient[place], rel=0.05, abs=1e-3)


def test_quality_judges_languages_without_listed_words(spark):
    """Made-up Cyrillic words; a text half of figures and symbols is strange among them."""
    draw = random.Random(5)
    vocabulary_ = ["".join(draw.choices("абвгдежзиклмнопрст", k=6)) for _ in range(500)]
    texts = [" ".join(draw.choices(vocabulary_, k=200)) for _ in range(40)]
    strange = " ".join(w if i % 2 else f"#{i}$%{i}" for i, w in enumerate(texts[0].split()))
    docs = spark.createDataFrame([(i, t, "ru") for i, t in enumerate([*texts, strange])], "doc_id long, text string, lang string")
    assert [i for i, row in by_id(quality.score_quality(docs)).items() if not row["kept"]] == [40]


def test_no_documents(spark, docs):
    none, ranks = docs.limit(0), vocabulary("byte_bpe_50k.tiktoken")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        mixing.mix_sources(none),
        quality.score_quality(none),
        line_dedup.drop_common_lines(none),
        near_dedup.mark_near_duplicates(none),
        exact_dedup.mark_duplicates(none),
        bpe.decode_documents(bpe.encode_documents(none, ranks), ranks),
        token_counts.count_tokens(none, vocabulary("byte_bpe_50k.json")),
        packing.pack_documents(none, ranks),
        toxicity.score_toxicity(none, toxicity.fit(none, labels)),
        pseudo_likelihood.score(none, pseudo_likelihood.train(none)),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_rows_without_ids_and_repeated_rows(spark):
    """Rows that repeat and rows without an id all come back."""
    text = "one two three four five six seven"
    docs = frame(spark, [text, text, text, "other words here", None], [None, 5, 5, None, None])
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    for df in (
        mixing.plan_mix(docs),
        quality.score_quality(docs),
        line_dedup.drop_common_lines(docs),
        near_dedup.mark_near_duplicates(docs),
        exact_dedup.mark_duplicates(docs),
        bpe.encode_documents(docs, ranks),
        token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json")),
        pseudo_likelihood.score(docs, pseudo_likelihood.train(docs)),
    ):
        assert Counter(r["doc_id"] for r in df.collect()) == {None: 3, 5: 2}
