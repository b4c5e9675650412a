"""A refresh that validates every run file before its rows enter the next layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake import schemas
from shelflake.functions import parsing as P
from shelflake.operators.layers import distinct_landed, to_bronze, to_gold, to_silver
from shelflake.plans.refresh import read_bronze
from shelflake.session import shared_dir
from shelflake.sources.lake import Lake
from shelflake.sources.tables import overwrite_table

GATES = ("bronze", "silver", "gold")


def _passed(kept: str, of: str, least: float) -> Column:
    return F.coalesce(F.try_divide(F.col(kept), F.col(of)) >= least, F.lit(False))


def refresh_validated(spark: SparkSession, lake: Lake, landed: DataFrame, least_share: float = 0.95) -> DataFrame:
    """Rebuild the three layers from run files that pass a gate before each; report every file.

    A run file enters a layer only if the layer keeps at least ``least_share`` of
    the file's rows in the layer before. For gold, a row counts as kept if its
    discount is known and not negative. A file that fails enters neither that
    layer nor later ones, and its distinct rows go to the quarantine table with
    the name of the gate. Files don't affect each other.

    Returns source_file, the distinct rows ``landed``, the rows added to each
    layer, and the gate that ``failed``, NULL if none did.
    """
    shared_dir(spark)
    source = ("source_file",)
    arrived = landed.select("source_file", *schemas.RAW_FIELDS)
    stamp = P.derive_scrape_date("TIMESTAMP").isNotNull() & F.col("source_file").isNotNull()
    counts = distinct_landed(arrived).groupBy("source_file").agg(F.count(F.lit(1)).alias("landed"), F.nullif(F.count_if(stamp), F.lit(0)).alias("valid"))
    gate = counts.withColumn("in_bronze", _passed("valid", "landed", least_share)).checkpoint()
    # Files are chosen before their copies are removed, so only rows that are written get shuffled.
    admitted = arrived.join(gate.where("in_bronze").select("source_file"), "source_file", "left_semi")
    overwrite_table(spark, to_bronze(admitted, keep_source=True), lake.bronze, "scrape_date")

    cleaned = to_silver(read_bronze(spark, lake), carry=source)
    discount = F.try_divide(F.col("MRP") - F.col("Price_After_Discount"), F.nullif("MRP", F.lit(0.0)))
    typed = cleaned.groupBy("source_file").agg(F.count(F.lit(1)).alias("typed"), F.count_if(discount >= 0).alias("priced"))
    files = gate.join(typed, "source_file", "left")
    files = files.withColumn("in_silver", F.col("in_bronze") & _passed("typed", "valid", least_share))
    files = files.withColumn("in_gold", F.col("in_silver") & _passed("priced", "typed", least_share)).checkpoint()
    for passed, path, date, shape in (("in_silver", lake.silver, "scrape_date", lambda r: r.drop(*source)), ("in_gold", lake.gold, "Scrape_Date", to_gold)):
        overwrite_table(spark, shape(cleaned.join(files.where(passed).select("source_file"), "source_file", "left_semi")), path, date)

    entered = [F.coalesce(F.when(F.col(f"in_{g}"), F.col(n)), F.lit(0)).alias(f"{g}_rows") for g, n in zip(GATES, ("valid", "typed", "typed"))]
    failed = F.coalesce(*[F.when(~F.col(f"in_{g}"), F.lit(g)) for g in GATES]).alias("failed")
    report = files.select("source_file", "landed", *entered, failed)
    stopped = report.where("failed is not null").select("source_file", "failed")
    overwrite_table(spark, distinct_landed(arrived.join(stopped, "source_file")), lake.quarantine, "failed")
    return report
