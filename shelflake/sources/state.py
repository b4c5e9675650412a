"""Job state kept as small Parquet tables: the file ledger and stage marks.

State is appended, never rewritten in place, so a crash while saving leaves
the previous state readable. The newest mark row of a stage wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from shelflake import settings
from shelflake.sources.lake import Lake
from shelflake.sources.tables import read_table

LEDGER_SCHEMA = StructType([StructField("path", StringType()), StructField("load_id", StringType())])
INTENT_SCHEMA = StructType([StructField("load_id", StringType()), StructField("path", StringType())])
MARK_SCHEMA = StructType(
    [StructField("stage", StringType()), StructField("mark", StringType()), StructField("written_at", TimestampType())]
)
UNDONE_SCHEMA = StructType([StructField("load_id", StringType())])
STAGES = ("silver", "gold")


def _standing(spark: SparkSession, lake: Lake, entries: DataFrame) -> DataFrame:
    """Entries of loads that were not taken back."""
    return entries.join(read_table(spark, lake.undone, UNDONE_SCHEMA), "load_id", "left_anti").select(*entries.columns)


def read_ledger(spark: SparkSession, lake: Lake) -> DataFrame:
    return _standing(spark, lake, read_table(spark, lake.ledger, LEDGER_SCHEMA))


def read_intents(spark: SparkSession, lake: Lake) -> DataFrame:
    return _standing(spark, lake, read_table(spark, lake.intents, INTENT_SCHEMA))


def take_off_ledger(spark: SparkSession, lake: Lake, load_id: str) -> None:
    """Let the files of a load count as new again."""
    spark.createDataFrame([(load_id,)], UNDONE_SCHEMA).write.mode("append").parquet(lake.undone)


def record_loaded(paths: DataFrame, lake: Lake, load_id: str) -> None:
    """Add ``paths`` (a one-column frame of paths) to the ledger."""
    paths.select(F.col("path"), F.lit(load_id).alias("load_id")).write.mode("append").parquet(lake.ledger)


def record_intent(paths: DataFrame, lake: Lake, load_id: str) -> None:
    """Note the files a load is about to append, before it appends them."""
    paths.select(F.lit(load_id).alias("load_id"), F.col("path")).write.mode("append").parquet(lake.intents)


def mark_dates(marks: DataFrame) -> DataFrame:
    """Read stored mark texts as dates, one row per stage.

    The text is trimmed of all surrounding white space (newlines included)
    and read strictly as ``yyyy-MM-dd``; unreadable text fails the job rather
    than guessing. A stage with no row, or a NULL mark, reads as 1970-01-01.
    With several rows for a stage the latest ``written_at`` wins; a row without
    one counts as the oldest.
    """
    latest = marks.groupBy("stage").agg(F.max(F.struct("written_at", "mark"))["mark"].alias("mark"))
    stages = marks.sparkSession.range(1, numPartitions=1).select(F.explode(F.array(*map(F.lit, STAGES))).alias("stage"))
    trimmed = F.regexp_replace(F.col("mark"), r"^\s+|\s+$", "")
    parsed = F.to_date(trimmed, settings.MARK_FORMAT)
    epoch = F.to_date(F.lit(settings.EPOCH_MARK))
    return stages.join(F.broadcast(latest), "stage", "left").select(
        "stage",
        F.when(F.col("mark").isNull(), epoch)
        .otherwise(F.coalesce(parsed, F.raise_error(F.concat(F.lit("unreadable mark: "), F.col("mark")))))
        .cast("date")
        .alias("mark"),
    )


def read_marks(spark: SparkSession, lake: Lake) -> DataFrame:
    return mark_dates(read_table(spark, lake.marks, MARK_SCHEMA))


def current_mark(spark: SparkSession, lake: Lake, stage: str) -> dt.date:
    """The stage's mark as a Python date (one small row)."""
    return read_marks(spark, lake).where(F.col("stage") == stage).first()["mark"]


def save_mark(spark: SparkSession, lake: Lake, stage: str, mark: dt.date) -> None:
    row = [(stage, mark.strftime("%Y-%m-%d"), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, MARK_SCHEMA).write.mode("append").parquet(lake.marks)


def bootstrap_state(spark: SparkSession, lake: Lake, seen: DataFrame | None, marks: DataFrame | None) -> None:
    """Seed a new lake's ledger and marks from an existing deployment's state.

    ``seen`` holds already-loaded paths (column ``path``); ``marks`` holds
    ``(stage, mark, written_at)`` rows with marks as written text.
    """
    if seen is not None:
        record_loaded(seen.select("path").distinct(), lake, "bootstrap")
    if marks is not None:
        marks.select("stage", "mark", F.col("written_at").cast("timestamp")).write.mode("append").parquet(lake.marks)
