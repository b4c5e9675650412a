"""Dashboard analytics over the mart: per-category figures, product
histories and top-k lists.

A product is ``(Product_Category, Product_Name)`` compared exactly. Per
product work first reduces to one row per product and date with a partial
aggregation; windows then run per product over at most one row per date, so
a popular product or a hot category never builds a large window partition.
Top-k windows filter on ``row_number() <= k``, which Spark plans with a
partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.operators.joins import checked_broadcast
from shelflake.operators.layers import latest_per_group, latest_snapshot

PRODUCT = ["Product_Category", "Product_Name"]


def category_daily_summary(mart: DataFrame) -> DataFrame:
    return mart.groupBy("Product_Category", "Scrape_Date").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("Current_Price").alias("avg_price"),
        F.avg("Discount_Percentage").alias("avg_discount"),
        F.count_if(F.col("Discount_Amount") > 0).alias("discounted"),
        F.sum("Last_Month_Sales").cast("bigint").alias("sales"),
        F.avg("Avg_Rating").alias("avg_rating"),
    )


def latest_per_category(mart: DataFrame) -> DataFrame:
    latest = latest_per_group(mart, "Product_Category", "Scrape_Date")
    return latest.select("Product_Category", "Scrape_Date", "Product_Name", "Current_Price", "MRP", "Discount_Percentage")


def _top(df: DataFrame, k: int, order: list) -> DataFrame:
    w = Window.partitionBy("Product_Category").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_discounts(mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` deepest discounts per category in the latest snapshot."""
    latest = latest_snapshot(mart).where(F.col("Discount_Percentage").isNotNull())
    best = latest.groupBy(*PRODUCT).agg(
        F.max(F.struct(F.col("Discount_Percentage"), (-F.col("Current_Price")).alias("neg_price"))).alias("b")
    )
    flat = best.select(*PRODUCT, F.col("b.Discount_Percentage").alias("Discount_Percentage"), (-F.col("b.neg_price")).alias("Current_Price"))
    ranked = _top(flat, k, [F.desc("Discount_Percentage"), F.asc("Current_Price"), F.asc("Product_Name")])
    return ranked.select("Product_Category", F.col("rank").cast("int"), "Product_Name", "Discount_Percentage", "Current_Price")


def best_rated_in_budget(mart: DataFrame, budget: float = 2000.0, min_reviews: int = 100, k: int = 5) -> DataFrame:
    """Best-rated products per category within a budget, each category's newest date."""
    latest = latest_per_group(mart, "Product_Category", "Scrape_Date").where(
        (F.col("Current_Price") <= budget) & (F.col("Total_Reviews") >= min_reviews)
    )
    pick = F.min(
        F.struct(
            F.col("Current_Price"),
            (-F.col("Total_Reviews")).alias("neg_reviews"),
            F.col("Avg_Rating").isNull().alias("no_rating"),
            (-F.col("Avg_Rating")).alias("neg_rating"),
        )
    )
    best = latest.groupBy(*PRODUCT).agg(pick.alias("b")).select(
        *PRODUCT,
        (-F.col("b.neg_rating")).alias("Avg_Rating"),
        (-F.col("b.neg_reviews")).cast("int").alias("Total_Reviews"),
        F.col("b.Current_Price").alias("Current_Price"),
    )
    ranked = _top(
        best,
        k,
        [F.desc_nulls_last("Avg_Rating"), F.desc("Total_Reviews"), F.asc("Current_Price"), F.asc("Product_Name")],
    )
    return ranked.select("Product_Category", F.col("rank").cast("int"), "Product_Name", "Avg_Rating", "Total_Reviews", "Current_Price")


def price_history(mart: DataFrame) -> DataFrame:
    return mart.groupBy(*PRODUCT, "Scrape_Date").agg(
        F.min("Current_Price").alias("min_price"),
        F.max("Current_Price").alias("max_price"),
        F.count(F.lit(1)).alias("observations"),
    )


def price_drop_alerts(mart: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Products whose lowest price fell by at least ``threshold`` since the previous date."""
    hist = price_history(mart)
    w = Window.partitionBy(*PRODUCT).orderBy("Scrape_Date")
    prev = hist.select(
        *PRODUCT,
        "Scrape_Date",
        "min_price",
        F.lag("Scrape_Date").over(w).alias("prev_date"),
        F.lag("min_price").over(w).alias("prev_price"),
    )
    return prev.where(
        F.col("prev_date").isNotNull()
        & (F.col("prev_price") > 0)
        & (F.col("min_price") <= F.col("prev_price") * (1 - threshold))
    ).select(
        *PRODUCT,
        "Scrape_Date",
        "prev_date",
        "prev_price",
        "min_price",
        (1 - F.col("min_price") / F.col("prev_price")).alias("drop"),
    )


def product_first_last_seen(mart: DataFrame) -> DataFrame:
    per_date = mart.groupBy(*PRODUCT, "Scrape_Date").agg(F.count(F.lit(1)).alias("n"))
    return per_date.groupBy(*PRODUCT).agg(
        F.min("Scrape_Date").alias("first_seen"),
        F.max("Scrape_Date").alias("last_seen"),
        F.count(F.lit(1)).alias("dates_seen"),
        F.sum("n").cast("bigint").alias("listings"),
    )


def new_and_dropped(mart: DataFrame) -> DataFrame:
    """Products that appeared or vanished between each category's two newest dates."""
    dates = mart.select("Product_Category", "Scrape_Date").distinct()
    w = Window.partitionBy("Product_Category").orderBy(F.desc("Scrape_Date"))
    two = dates.withColumn("r", F.row_number().over(w)).where(F.col("r") <= 2)
    pair = two.groupBy("Product_Category").agg(
        F.max("Scrape_Date").alias("d1"), F.min("Scrape_Date").alias("d0"), F.count(F.lit(1)).alias("k")
    ).where(F.col("k") == 2)
    seen = mart.select(*PRODUCT, "Scrape_Date").join(checked_broadcast(pair), "Product_Category")
    seen = seen.where((F.col("Scrape_Date") == F.col("d0")) | (F.col("Scrape_Date") == F.col("d1")))
    flags = seen.groupBy(*PRODUCT, "d0", "d1").agg(
        F.max(F.col("Scrape_Date") == F.col("d0")).alias("on0"), F.max(F.col("Scrape_Date") == F.col("d1")).alias("on1")
    )
    change = F.when(F.col("on1") & ~F.col("on0"), F.lit("new")).when(F.col("on0") & ~F.col("on1"), F.lit("dropped"))
    return flags.select(*PRODUCT, change.alias("change"), "d0", "d1").where(F.col("change").isNotNull())


def review_velocity(mart: DataFrame) -> DataFrame:
    per_date = mart.groupBy(*PRODUCT, "Scrape_Date").agg(F.max("Total_Reviews").alias("reviews"))
    w = Window.partitionBy(*PRODUCT).orderBy("Scrape_Date")
    lagged = per_date.select(
        "*", F.lag("reviews").over(w).alias("prev_reviews"), F.lag("Scrape_Date").over(w).alias("prev_date")
    ).where(F.col("prev_date").isNotNull())
    gained = (F.col("reviews").cast("bigint") - F.col("prev_reviews").cast("bigint"))
    return lagged.select(
        *PRODUCT,
        "Scrape_Date",
        "reviews",
        "prev_reviews",
        gained.alias("gained"),
        (gained / F.datediff("Scrape_Date", "prev_date")).alias("per_day"),
    )


def negative_discounts(mart: DataFrame) -> DataFrame:
    neg = F.col("MRP") < F.col("Current_Price")
    per = mart.groupBy("Product_Category", "Scrape_Date").agg(
        F.count_if(neg).alias("negative"),
        F.count(F.lit(1)).alias("listings"),
        F.min(F.when(neg, F.col("Discount_Percentage"))).alias("worst"),
    )
    return per.where(F.col("negative") > 0)


def histogram_rating_gap(mart: DataFrame) -> DataFrame:
    stars = ["Five_Star_Percentage", "Four_Star_Percentage", "Three_Star_Percentage", "Two_Star_Percentage", "One_Star_Percentage"]
    total = sum((F.col(c) for c in stars[1:]), F.col(stars[0]))
    weighted = sum((F.col(c) * w for c, w in zip(stars, (5, 4, 3, 2, 1))), F.lit(0.0))
    rows = mart.where(F.col(stars[0]).isNotNull())
    for c in stars[1:]:
        rows = rows.where(F.col(c).isNotNull())
    rows = rows.withColumn("_s", total).where(F.col("_s") > 0)
    gap = F.col("Avg_Rating") - weighted / F.col("_s")
    return rows.groupBy("Product_Category", "Scrape_Date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(gap).alias("mean_gap"),
        F.count_if((F.col("_s") < 97) | (F.col("_s") > 103)).alias("bad_sum"),
    )


def search_rank(landed: DataFrame) -> DataFrame:
    """Best search position and number of positions of each title per run file."""
    rows = landed.select("source_file", "Category", "Title", F.col("Product_ID").try_cast("int").alias("pos"))
    rows = rows.where(F.col("Title").isNotNull() & (F.col("Title") != "null"))
    per_pos = rows.groupBy("source_file", "Category", "Title", "pos").agg(F.count(F.lit(1)).alias("_n"))
    return per_pos.groupBy("source_file", "Category", "Title").agg(
        F.min("pos").alias("best_position"), F.count("pos").alias("appearances")
    )
