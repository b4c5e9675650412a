"""Data-quality reports: profiles, rejected rows, deliveries and coverage.

Every report is an aggregation with map-side partial aggregation, so a run
file, category or group of copies holding a third of all rows is reduced
inside each task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelflake import schemas
from shelflake.functions import parsing as P
from shelflake.operators.joins import checked_broadcast
from shelflake.operators.layers import copies_together, distinct_landed
from shelflake.sources.landing import run_files

def null_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL count and count of values whose text is exactly ``null``.

    Computed in one aggregation over all columns; empty input gives zeros.
    """
    aggs = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        aggs += [F.count_if(col.isNull()).alias(f"n{len(aggs)}"), F.count_if(col.cast("string") == "null").alias(f"n{len(aggs) + 1}")]
    one = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{2 * i}").alias("null_count"), F.col(f"n{2 * i + 1}").alias("text_null_count"))
        for i, c in enumerate(df.columns)
    ]
    return one.select(F.inline(F.array(*rows)))


def column_summary(df: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of every column.

    Mean and deviation are for numeric columns only. Extremes are rendered
    as text: numbers compared as numbers, text by code point.
    """
    aggs, specs = [], []
    for i, f in enumerate(df.schema.fields):
        col = F.col(f"`{f.name}`")
        numeric = isinstance(f.dataType, NumericType)
        aggs += [
            F.count(col).alias(f"c{i}"),
            (F.avg(col) if numeric else F.lit(None).cast("double")).alias(f"m{i}"),
            (F.stddev_samp(col) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
            F.min(col).cast("string").alias(f"lo{i}"),
            F.max(col).cast("string").alias(f"hi{i}"),
        ]
        specs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"c{i}").alias("n"),
                F.col(f"m{i}").cast("double").alias("mean"),
                F.col(f"s{i}").cast("double").alias("stddev"),
                F.col(f"lo{i}").alias("min_value"),
                F.col(f"hi{i}").alias("max_value"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*specs)))


def reject_reason(df: DataFrame) -> F.Column:
    """First failing check of a landed row; NULL when the row reaches silver."""
    title = F.col("Title")
    priced = P.parse_money("Price_After_Discount").isNotNull() | P.parse_money("MRP").isNotNull()
    return (
        F.when(F.col("TIMESTAMP").isNull() | P.derive_scrape_date("TIMESTAMP").isNull(), F.lit("bad_timestamp"))
        .when(title.isNull() | (title == "null"), F.lit("no_title"))
        .when(~priced, F.lit("no_price"))
    )


def classified_rows(landed: DataFrame) -> DataFrame:
    """Distinct landed rows with how many copies landed and their reject reason."""
    cols = ["source_file"] + schemas.RAW_FIELDS
    grouped = copies_together(landed.select(*cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.withColumn("reason", reject_reason(grouped))


def rejected_rows(landed: DataFrame) -> DataFrame:
    """Every distinct landed row that bronze or silver rejects, with the reason."""
    rows = distinct_landed(landed.select("source_file", *schemas.RAW_FIELDS))
    return rows.withColumn("reason", reject_reason(rows)).where(F.col("reason").isNotNull()).select(
        "source_file", "Category", "Product_ID", "reason", "Title", "Price_After_Discount", "MRP", "TIMESTAMP"
    )


def file_quality(landed: DataFrame, listing: DataFrame) -> DataFrame:
    """Per run file: rows landed, distinct, rejected by reason, and kept."""
    rows = classified_rows(landed)
    per_file = rows.groupBy("source_file").agg(
        F.sum("copies").alias("landed"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("reason") == "bad_timestamp").alias("bad_stamp"),
        F.count_if(F.col("reason") == "no_title").alias("no_title"),
        F.count_if(F.col("reason") == "no_price").alias("unpriced"),
        F.count_if(F.col("reason").isNull()).alias("silver_rows"),
    )
    files = run_files(listing).select("path")
    counts = ["landed", "distinct_rows", "bad_stamp", "no_title", "unpriced", "silver_rows"]
    joined = files.join(per_file, files["path"] == per_file["source_file"], "left")
    return joined.select("path", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def duplicate_deliveries(landed: DataFrame) -> DataFrame:
    """Run files where some (Category, Product_ID) landed more than once."""
    cols = ["source_file"] + schemas.RAW_FIELDS
    variants = copies_together(landed.select(*cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    keys = variants.groupBy("source_file", "Category", "Product_ID").agg(
        F.sum("copies").alias("n"), F.count(F.lit(1)).alias("variants")
    )
    per_file = keys.groupBy("source_file").agg(
        F.sum("n").alias("rows"), F.sum("variants").alias("distinct_rows"), F.max("n").alias("most")
    )
    return per_file.where(F.col("most") > 1).select(
        "source_file",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("extra"),
    )


def late_files(bronze: DataFrame, listing: DataFrame, silver_mark: DataFrame) -> DataFrame:
    """Run files an incremental silver run skips because they arrived late.

    ``bronze`` must carry ``source_file``. A file's scrape date is its most
    common bronze date (ties: earliest). It is late when that date is on or
    before the silver mark and the file arrived more than a day after it.
    """
    per_date = bronze.groupBy("source_file", "scrape_date").agg(F.count(F.lit(1)).alias("n"))
    best = per_date.groupBy("source_file").agg(
        F.max(F.struct(F.col("n"), (-F.unix_date("scrape_date")).alias("neg"), F.col("scrape_date"))).alias("b")
    )
    dated = best.select("source_file", F.col("b.scrape_date").alias("scrape_date"))
    arrivals = listing.select(F.col("path").alias("source_file"), "modified_at")
    lag = F.datediff(F.to_date(P.utc_wall_clock("modified_at")), F.col("scrape_date"))
    return (
        dated.join(arrivals, "source_file")
        .join(F.broadcast(silver_mark.select(F.col("mark"))), F.col("scrape_date") <= F.col("mark"))
        .where(lag > 1)
        .select("source_file", "scrape_date", "modified_at", lag.cast("int").alias("lag_days"))
    )


def category_coverage(landed: DataFrame, targets: DataFrame) -> DataFrame:
    """Per run file and category: distinct rows and whether coverage is as configured.

    Every run file is paired with every active target, as the result has a row
    for each, whether or not the file has rows of it.
    """
    per_cat = (
        distinct_landed(landed.select("source_file", *schemas.RAW_FIELDS))
        .groupBy("source_file", F.col("Category").alias("category"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    expected = landed.select("source_file").distinct().crossJoin(targets.where("active").select("category"))
    pairs = per_cat.join(expected, ["source_file", "category"], "full")
    conf = checked_broadcast(targets.select("category", "active"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("active").isNull(), F.lit("untracked"))
        .when(F.col("active") & (rows == 0), F.lit("missing"))
        .when(~F.col("active"), F.lit("inactive"))
        .otherwise(F.lit("ok"))
    )
    return pairs.join(conf, "category", "left").select("source_file", "category", rows.alias("rows"), status.alias("status"))


def preview(df: DataFrame, n: int, order: list) -> DataFrame:
    """The first ``n`` rows in ``order``: a repeatable look at a table.

    Ordering then limiting is planned as a top-n: each task keeps its best
    ``n`` rows and only those are merged, so no full sort takes place.
    """
    return df.orderBy(*order).limit(n)
