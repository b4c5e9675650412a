"""The three lake layers and the latest-snapshot view as pure transforms.

* ``to_bronze``: landed run-file rows → one row per distinct landed row with a
  parseable run stamp, text unchanged, plus its ``scrape_date``.
* ``to_silver``: bronze → typed, cleaned listings.
* ``to_gold``: silver → dashboard mart with discount metrics.
* ``latest_snapshot``: mart rows on the newest scrape date of the whole mart.

Bronze removes repeated deliveries with one aggregation after one shuffle of
whole rows. Silver and gold are projections and filters
only: no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake import schemas, settings
from shelflake.functions import parsing as P
from shelflake.operators.joins import checked_broadcast
from shelflake.operators.cleaning import standardize_nulls


def stamp_scrape_date(raw: DataFrame) -> DataFrame:
    """Add ``scrape_date`` from ``TIMESTAMP`` and drop rows whose stamp fails."""
    return raw.withColumn("scrape_date", P.derive_scrape_date("TIMESTAMP")).where(
        F.col("TIMESTAMP").isNotNull() & F.col("scrape_date").isNotNull()
    )


def copies_together(rows: DataFrame) -> DataFrame:
    """The same rows, dealt to tasks by their whole content before they are grouped by it.

    Nearly all landed rows are distinct, so grouping them where they are read only
    fills memory with a whole piece of the input. Whole rows are hashed, so even a
    run file holding a third of all rows spreads over every task.
    """
    return rows.repartition(*rows.columns)


def distinct_landed(landed: DataFrame) -> DataFrame:
    """One row per distinct landed row: a run file delivered twice counts once."""
    return copies_together(landed).dropDuplicates()


def to_bronze(landed: DataFrame, keep_source: bool = False) -> DataFrame:
    """Bronze rows from landed rows (``source_file`` plus the eleven texts).

    The stamp filter runs before the de-duplication so rejected rows never
    reach the shuffle. With ``keep_source`` the run file stays as a column, as
    in the stored bronze table.
    """
    cols = schemas.RAW_FIELDS + (["source_file"] if keep_source else [])
    stamped = stamp_scrape_date(landed.select("source_file", *schemas.RAW_FIELDS))
    deduped = distinct_landed(stamped)
    return deduped.select(*cols, "scrape_date")


def split_star_histogram(df: DataFrame, column: str = "Star_Rating_Percentage") -> DataFrame:
    """Replace the histogram text by five raw star columns (5 down to 1)."""
    star_map = P.parse_star_map(column)
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    stars = [P.star_value(star_map, k).alias(name) for k, name in zip(range(5, 0, -1), schemas.STAR_COLUMNS)]
    return df.select(*others, *stars)


def to_silver(
    bronze: DataFrame,
    placeholder: str = settings.PLACEHOLDER_IMAGE_URL,
    sales_rule: str = "production",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Clean and type bronze rows into silver listings.

    Order matters: the histogram is split before placeholder nulls are cleared
    (so a ``'null'`` share becomes NULL), and the rating and star shares read
    the cleaned review count. ``sales_rule`` picks the monthly-sales parser:
    ``production`` truncates ``2.5K`` to 2000, ``exact`` keeps 2500. Columns
    named in ``carry`` follow the silver columns unchanged.
    """
    if sales_rule not in ("production", "exact"):
        raise ValueError(f"unknown sales rule {sales_rule!r}")
    sales = P.parse_sales_count if sales_rule == "production" else P.parse_sales_count_exact

    typed = standardize_nulls(split_star_histogram(bronze)).where(F.col("Title").isNotNull())
    typed = typed.withColumn("_reviews", P.parse_review_count("Number_of_Reviews"))
    typed = typed.select(
        F.col("Title"),
        F.col("_reviews").alias("Number_of_Reviews"),
        F.coalesce(F.col("Image_URL"), F.lit(placeholder)).alias("Image_URL"),
        F.col("Category"),
        F.col("TIMESTAMP"),
        F.col("scrape_date"),
        *[P.parse_star_percent(F.col(f"`{c}`"), F.col("_reviews")).alias(c) for c in schemas.STAR_COLUMNS],
        sales("Bought_Last_Month").alias("Bought_Last_Month"),
        P.parse_rating("Rating", F.col("_reviews")).alias("Rating"),
        P.parse_money("Price_After_Discount").alias("_price"),
        P.parse_money("MRP").alias("_mrp"),
        P.short_name("Title").alias("Product_Name"),
        *carry,
    )
    priced = typed.where(F.col("_price").isNotNull() | F.col("_mrp").isNotNull())
    return priced.select(
        *[F.col(f"`{c}`") for c in schemas.SILVER_COLUMNS[:13]],
        F.coalesce(F.col("_price"), F.col("_mrp")).alias("Price_After_Discount"),
        F.coalesce(F.col("_mrp"), F.col("_price")).alias("MRP"),
        F.col("Product_Name"),
        *carry,
    )


def to_gold(silver: DataFrame) -> DataFrame:
    """Project silver listings into the dashboard mart.

    ``Discount_Percentage`` is a fraction of the list price, negative when the
    list price is below the price and NULL when the list price is 0.
    """
    return silver.select(
        F.col("Product_Name"),
        F.col("MRP"),
        F.col("Price_After_Discount").alias("Current_Price"),
        P.discount_amount("MRP", "Price_After_Discount").alias("Discount_Amount"),
        P.discount_ratio("MRP", "Price_After_Discount").alias("Discount_Percentage"),
        F.col("Bought_Last_Month").alias("Last_Month_Sales"),
        F.col("Number_of_Reviews").alias("Total_Reviews"),
        F.col("Rating").alias("Avg_Rating"),
        *[F.col(f"`{s}`").alias(g) for s, g in zip(schemas.STAR_COLUMNS, schemas.GOLD_STAR_COLUMNS)],
        F.col("Category").alias("Product_Category"),
        F.col("Image_URL").alias("Image"),
        F.col("scrape_date").alias("Scrape_Date"),
    )


def latest_snapshot(mart: DataFrame, date_col: str = "Scrape_Date", dates: DataFrame | None = None) -> DataFrame:
    """Rows on the newest date of the whole mart (one global maximum).

    The maximum is an uncorrelated scalar subquery, so over a table
    partitioned by ``date_col`` it becomes a partition filter. ``dates`` may
    give a cheaper frame with the same set of dates to take the maximum from.
    """
    source = mart if dates is None else dates
    newest = source.select(F.max(date_col)).scalar()
    return mart.where(F.col(date_col) == newest)


def latest_per_group(df: DataFrame, group_col: str, date_col: str) -> DataFrame:
    """Rows on the newest date of their own group.

    The per-group maxima are a small aggregate (one row per group). It is
    broadcast after a size check, so the rows are filtered where they are
    instead of being shuffled by group, which would put a group holding a
    third of all rows into one task; above the cap the join shuffles with
    skew splitting.
    """
    newest = checked_broadcast(df.groupBy(group_col).agg(F.max(date_col).alias("_newest")))
    return (
        df.join(newest, on=group_col, how="inner")
        .where(F.col(date_col) == F.col("_newest"))
        .drop("_newest")
    )
