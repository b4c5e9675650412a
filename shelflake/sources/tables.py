"""Reading and writing lake tables.

Tables are date-partitioned Parquet folders. Appends are checked against the
stored schema first, because Parquet itself accepts any schema silently.
Replays replace whole date partitions (dynamic partition overwrite) so that
rerunning a stage never duplicates rows.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from shelflake.operators.cleaning import conform
from shelflake.schemas import with_partition_last


class SchemaMismatch(ValueError):
    """A batch's columns, order or types differ from the stored table's."""


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input table stored as ``<folder>/<name>.parquet``.

    Times stored without a zone are UTC wall-clock times; they are read as
    instants, so later formatting in UTC is right whatever the session zone.
    """
    return utc_instants(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def utc_instants(df: DataFrame) -> DataFrame:
    """Zone-less timestamp columns as instants, reading their values as UTC."""
    if not any(isinstance(f.dataType, TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(
        [
            F.from_utc_timestamp(F.col(f"`{f.name}`").cast("timestamp"), F.current_timezone()).alias(f.name)
            if isinstance(f.dataType, TimestampNTZType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def _schema_record(path: str) -> str:
    """Folder of the table's schema record; readers skip names starting with ``_``."""
    return f"{path.rstrip('/')}/_table_schema"


def _recorded(spark: SparkSession, path: str) -> str | None:
    """The table's schema record, or None if it has none."""
    try:
        row = spark.read.text(_schema_record(path)).first()
    except AnalysisException:
        return None
    return None if row is None else row[0]


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """The schema of the table at ``path`` as written, or None if there is none.

    Tables written by this library keep a one-line schema record, so the
    check costs one tiny read instead of listing every file of the table;
    other Parquet folders fall back to schema inference.
    """
    record = _recorded(spark, path)
    if record is not None:
        return StructType.fromJson(json.loads(record))
    try:
        return spark.read.parquet(path).schema
    except AnalysisException:
        return None


def _record_schema(spark: SparkSession, df: DataFrame, path: str, partition_col: str | None) -> None:
    """Keep the table's schema beside its data; a record that already says the same stays as it is."""
    schema = with_partition_last(df.schema, partition_col) if partition_col else df.schema
    text = json.dumps(schema.jsonValue())
    if _recorded(spark, path) == text:
        return
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(_schema_record(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table."""
    return stored_schema(spark, path) is not None


def read_table(spark: SparkSession, path: str, schema: StructType, partition_col: str | None = None) -> DataFrame:
    """Read a layer with its declared schema; a missing table reads as empty.

    The declared column order is restored (Parquet returns the partition
    column last).
    """
    stored = with_partition_last(schema, partition_col) if partition_col else schema
    try:
        df = spark.read.schema(stored).parquet(path)
    except AnalysisException:
        df = spark.createDataFrame([], stored)
    return conform(df, [f.name for f in schema.fields])


def _prepared(df: DataFrame, partition_col: str, metrics) -> DataFrame:
    """Rows rebalanced by date, with optional ``(Observation, columns)`` metrics.

    The metrics are attached after the rebalance so they are collected even
    when the batch turns out empty.
    """
    out = by_date(df, partition_col)
    if metrics is not None:
        observation, columns = metrics
        out = out.observe(observation, *columns)
    return out


def by_date(df: DataFrame, partition_col: str) -> DataFrame:
    """Group rows by their partition value before a partitioned write.

    Without it every task writes a file for every date it holds, which on a
    large input means many small files per date. The rebalance hint lets
    adaptive execution gather each date into few tasks, split a date that
    holds a large share of the rows into several advisory-sized tasks, and
    coalesce small dates.
    """
    return df.hint("rebalance", partition_col)


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, df: DataFrame, path: str, partition_col: str) -> None:
    """Raise ``SchemaMismatch`` unless ``df`` matches the table at ``path``.

    A table that does not exist yet accepts any schema. Nullability is not
    compared, since every stored field is nullable.
    """
    stored = stored_schema(spark, path)
    if stored is None:
        return
    incoming = with_partition_last(df.schema, partition_col)
    if _shape(stored) != _shape(incoming):
        raise SchemaMismatch(f"batch schema {_shape(incoming)} does not match table {path}: {_shape(stored)}")


def append_partitioned(spark: SparkSession, df: DataFrame, path: str, partition_col: str, metrics=None) -> None:
    """Append rows to a date-partitioned table after checking its schema.

    ``metrics`` may be ``(Observation, columns)`` to collect during the write.
    """
    check_schema(spark, df, path, partition_col)
    _prepared(df, partition_col, metrics).write.mode("append").partitionBy(partition_col).parquet(path)
    _record_schema(spark, df, path, partition_col)


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, partition_col: str, metrics=None) -> None:
    """Write rows, replacing only the date partitions present in ``df``.

    Partitions not in the batch are untouched, so a replayed batch replaces
    its own dates instead of adding copies.
    """
    check_schema(spark, df, path, partition_col)
    (
        _prepared(df, partition_col, metrics)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    _record_schema(spark, df, path, partition_col)


def clear_partitions(spark: SparkSession, path: str, partition_col: str, values: list) -> None:
    """Leave the named partitions of a table without rows; for partitions that a rebuild found empty."""
    schema = stored_schema(spark, path)
    if schema is None:
        return
    rest = StructType([f for f in schema.fields if f.name != partition_col])
    for value in values:
        spark.createDataFrame([], rest).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


def overwrite_table(spark: SparkSession, df: DataFrame, path: str, partition_col: str) -> None:
    """Rebuild a whole partitioned table from ``df``."""
    by_date(df, partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(path)
    _record_schema(spark, df, path, partition_col)
