"""Market figures per category: revenue, price index, listing churn and real discounts.

A product is ``(category, product name)`` compared exactly. Comparing a period
with the one before needs no join: each product carries its own previous period
along, and a product counts as matched when that is also its category's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflake import settings
from shelflake.operators.analytics import PRODUCT
from shelflake.operators.products import identity_clusters
from shelflake.session import shared_dir


def category_revenue(silver: DataFrame) -> DataFrame:
    """Estimated units, revenue and market share per category and month.

    A product's units and price are its highest monthly sales and lowest price
    of the month, so repeated listings of a product don't add up.
    """
    month = F.trunc("scrape_date", "month").alias("month")
    per_product = silver.groupBy("Category", "Product_Name", month).agg(
        F.max("Bought_Last_Month").cast("bigint").alias("units"), F.min("Price_After_Discount").alias("price")
    )
    per_category = per_product.groupBy("Category", "month").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.col("units") * F.col("price")), F.lit(0.0)).alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy("month"))
    return per_category.withColumn("share", F.try_divide("revenue", F.nullif(total, F.lit(0.0))))


def _matched(latest: str, category: str, period: str) -> tuple[Column, Column]:
    """The category's previous period, and whether ``latest`` holds products last seen in it."""
    before = F.lag(period).over(Window.partitionBy(category).orderBy(period))
    return before, F.coalesce(F.col(f"{latest}.before") == before, F.lit(False))


def price_index(mart: DataFrame) -> DataFrame:
    """Weekly chained index of median prices per category, over products present in both weeks."""
    week = F.to_date(F.date_trunc("week", "Scrape_Date")).alias("week_start")
    weekly = mart.where(F.col("Current_Price") > 0).groupBy(*PRODUCT, week).agg(F.median("Current_Price").alias("price"))
    own = Window.partitionBy(*PRODUCT).orderBy("week_start")
    paired = weekly.select("*", F.lag("week_start").over(own).alias("before"), F.lag("price").over(own).alias("was"))
    gaps = paired.groupBy("Product_Category", "week_start", "before").agg(
        F.count(F.lit(1)).alias("n"), (F.median("price") / F.median("was")).alias("link")
    )
    weeks = gaps.groupBy("Product_Category", "week_start").agg(F.max(F.struct("before", "n", "link")).alias("latest"))
    _, matched = _matched("latest", "Product_Category", "week_start")
    links = weeks.select("Product_Category", "week_start", matched.alias("is_matched"), "latest").select(
        "Product_Category",
        "week_start",
        F.when(F.col("is_matched"), F.col("latest.n")).otherwise(0).cast("bigint").alias("matched"),
        F.when(F.col("is_matched"), F.col("latest.link")).alias("link"),
    )
    chain = Window.partitionBy("Product_Category").orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return links.withColumn("price_index", 100 * F.product(F.coalesce("link", F.lit(1.0))).over(chain))


def listing_churn(silver: DataFrame, placeholder: str = settings.PLACEHOLDER_IMAGE_URL) -> DataFrame:
    """Products kept, new and gone in each run of a category since the run before.

    ``silver`` carries its ``source_file``. Listings are grouped into products by
    shared image or short name; inline ``data:`` images are placeholders of the
    page and link nothing.
    """
    shared_dir(silver.sparkSession)
    image = F.when(F.startswith("Image_URL", F.lit("data:")), F.lit(placeholder)).otherwise(F.col("Image_URL"))
    listings = silver.select("source_file", "Category", "Title", image.alias("Image_URL"), "Product_Name").distinct().checkpoint()
    clusters = identity_clusters(listings, placeholder).select(F.col("Category").alias("of"), F.col("Title").alias("named"), "cluster_id")
    same = F.col("Category").eqNullSafe(F.col("of")) & (F.col("Title") == F.col("named"))
    seen = listings.join(clusters, same).select("source_file", "Category", "cluster_id").distinct()

    own = Window.partitionBy("Category", "cluster_id").orderBy("source_file")
    gaps = seen.select("*", F.lag("source_file").over(own).alias("before")).groupBy("Category", "source_file", "before").agg(F.count(F.lit(1)).alias("n"))
    runs = gaps.groupBy("Category", "source_file").agg(F.sum("n").alias("total"), F.max(F.struct("before", "n")).alias("latest"))
    before, matched = _matched("latest", "Category", "source_file")
    had = F.lag("total", 1, 0).over(Window.partitionBy("Category").orderBy("source_file"))
    counted = runs.select("*", before.alias("prev_file"), had.alias("had"), F.when(matched, F.col("latest.n")).otherwise(0).alias("kept"))
    return counted.select(
        "source_file",
        "Category",
        "prev_file",
        F.col("kept").cast("bigint"),
        (F.col("total") - F.col("kept")).cast("bigint").alias("new"),
        (F.col("had") - F.col("kept")).cast("bigint").alias("gone"),
    )


def discount_against_history(mart: DataFrame) -> DataFrame:
    """Products of the newest date with the discount claimed and the one against their own usual price."""
    shared_dir(mart.sparkSession)
    daily = mart.groupBy(*PRODUCT, "Scrape_Date").agg(
        F.min("Current_Price").alias("day_price"), F.max("Discount_Percentage").alias("day_discount")
    ).checkpoint()
    newest = daily.select(F.max("Scrape_Date")).scalar()
    dated = daily.withColumn("is_newest", F.col("Scrape_Date") == newest)
    before = F.when(~F.col("is_newest"), F.col("day_price"))
    compared = dated.groupBy(*PRODUCT).agg(
        F.max(F.when(F.col("is_newest"), F.col("day_price"))).alias("price"),
        F.max(F.when(F.col("is_newest"), F.col("day_discount"))).alias("claimed"),
        F.median(before).alias("usual_price"),
        F.min(before).alias("lowest_before"),
    )
    real = F.try_divide(F.col("usual_price") - F.col("price"), F.nullif("usual_price", F.lit(0.0)))
    return compared.where("price is not null and usual_price is not null").withColumn("real", real)
