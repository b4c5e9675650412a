"""Catalog registration of the published tables and the latest view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelflake import schemas, settings
from shelflake.sources.lake import Lake
from shelflake.sources.tables import table_exists


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def register_table(spark: SparkSession, database: str, name: str, path: str, schema: StructType, partition_col: str) -> None:
    """Create an external Parquet table over ``path`` if absent, then refresh
    its partitions so rows written since are visible. The columns are declared,
    so that a table without rows can be registered too."""
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet "
        f"PARTITIONED BY (`{partition_col}`) LOCATION '{_quote_path(path)}'"
    )
    spark.catalog.recoverPartitions(f"`{database}`.`{name}`")
    spark.catalog.refreshTable(f"`{database}`.`{name}`")


def register_lake(spark: SparkSession, lake: Lake) -> list[str]:
    """Register silver, gold and the latest view under the lake's database.

    Only tables that exist are registered; the view is replaced whenever the
    gold table exists. Registering again changes nothing. Returns the names
    of the registered objects.
    """
    db = lake.database
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{_quote_path(lake.catalog_dir)}'")
    done = []
    if table_exists(spark, lake.silver):
        register_table(spark, db, settings.SILVER_TABLE, lake.silver, schemas.SILVER_SCHEMA, "scrape_date")
        done.append(settings.SILVER_TABLE)
    if table_exists(spark, lake.gold):
        register_table(spark, db, settings.GOLD_TABLE, lake.gold, schemas.GOLD_SCHEMA, "Scrape_Date")
        spark.sql(
            f"""
            CREATE OR REPLACE VIEW `{db}`.`{settings.LATEST_VIEW}` AS
            SELECT * FROM `{db}`.`{settings.GOLD_TABLE}`
            WHERE Scrape_Date = (SELECT max(Scrape_Date) FROM `{db}`.`{settings.GOLD_TABLE}`)
            """
        )
        done += [settings.GOLD_TABLE, settings.LATEST_VIEW]
    return done


def catalog_objects(spark: SparkSession, database: str) -> DataFrame:
    """Tables and views of ``database`` with their kind and row count.

    The session's temporary views belong to no database and are left out.
    """
    rows = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:
            continue
        kind = "view" if t.tableType == "VIEW" else "table"
        count = spark.table(f"`{database}`.`{t.name}`").count()
        rows.append((t.name, kind, count))
    return spark.createDataFrame(rows, "name string, kind string, row_count bigint")
