"""Corpus queries: each reads its table and runs one operator over all of it.

Every function takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``.
Long outputs (token ids, cleaned texts) are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm import backtracking_bpe, bpe, exact_dedup, importance, line_dedup, mixing, near_dedup, packing, phrases
from shelflake.llm import pseudo_likelihood, quality, token_counts, toxicity


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a public vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources by weight takes of each document.

    Returns doc_id, size in words, the source's size and target, and the words
    taken, repeats counted.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    plan = mixing.plan_mix(docs, weights=(5, 2, 1), total_share=1.5, max_repeat=2.0, keep_text=False)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts, distances from the language's usual histograms, and the verdict for each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    return quality.score_quality(docs, keep_text=False).drop("lang")


def drop_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and after dropping those found in ten or more documents, with a digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_common_lines(docs, min_documents=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the byte-level BPE ids and of the bytes they decode to."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode_documents(docs, ranks).select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    decoded = bpe.decode_documents(encoded, ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of each document; the largest id of a group stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return exact_dedup.mark_duplicates(docs, keep="largest").drop("text")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, from models fitted on the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, labels))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def pack_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of 2,048 token ids, with segment ends, positions and document ids."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"), length=2048)


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's words are given the words around them, by a network trained on all documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudo_likelihood.score(docs, pseudo_likelihood.train(docs), keep_text=False)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near duplicates of each document, by two-word shingles at 80 percent."""
    return near_dedup.mark_near_duplicates(read_table(spark, folder, "documents"), width=2, percent=80)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words go together most closely."""
    return phrases.mine_phrases(read_table(spark, folder, "documents").select("lang", "text"))


def encode_words(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, with the lower-case vocabulary that marks word ends."""
    definition = vocabulary("word_bpe_49k.json")
    encoded = backtracking_bpe.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), definition).drop("text")
    decoded = backtracking_bpe.decode_documents(encoded, definition)
    ids = F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256)
    return decoded.select("doc_id", "n_tokens", ids.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Five in a hundred documents, ranked, drawn to resemble the benchmark's texts; all others without a rank."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return importance.resample(docs, read_table(spark, folder, "benchmark"), percent=5, least_words=20, seed=42)
