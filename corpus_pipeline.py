"""From raw documents to token ids: filter, clean, de-duplicate, mix and encode.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)`` and
returns a DataFrame; all but the last return the columns they were given.
``run`` applies them to ``<folder>/documents.parquet`` and writes every stage's
result as Parquet under the session's checkpoint folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm import bpe, line_dedup, mixing, near_dedup, quality
from shelflake.llm.queries import read_table, vocabulary
from shelflake.session import new_run_dir


def _as_before(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the stored text length brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.score_quality(docs).where("kept").select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents."""
    return _as_before(line_dedup.drop_common_lines(docs, min_documents=10), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source as often as its weight asks for, at most twice."""
    return mixing.mix_sources(docs, weights=(5, 2, 1), total_share=1.5, max_repeat=2.0)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add byte-level BPE ids and the byte offsets at which tokens end."""
    # Whole documents travel to the encoder and back, so a batch holds few of them.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return bpe.encode_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", drop_common_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the last stage's result."""
    base = new_run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{base}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
