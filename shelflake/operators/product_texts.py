"""One text record per product, the mart that language models read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GAP = r"[ \t\r\n]+"


def _number(column: str) -> Column:
    """The number as people write it, in full and without an exponent."""
    plain = F.col(column).cast("decimal(38,12)").cast("string")
    return F.regexp_replace(plain, r"\.?0+$", "")


def product_texts(silver: DataFrame) -> DataFrame:
    """Each product's facts on the newest date it was listed, as columns and as prose.

    A product is its category and its title with white space made even. The
    prose leaves out what is unknown. Rows whose title is empty are left out.
    """
    title = F.btrim(F.regexp_replace("Title", _GAP, " "), F.lit(" "))
    facts = ["price", "rating", "reviews", "monthly_sales"]
    named = silver.withColumn("Title", title).where("Title != ''")
    daily = named.groupBy("Category", F.col("Title").alias("title"), "scrape_date").agg(
        F.min("Price_After_Discount").alias("price"),
        F.max("Rating").alias("rating"),
        F.max("Number_of_Reviews").alias("reviews"),
        F.max("Bought_Last_Month").alias("monthly_sales"),
    )
    newest = daily.groupBy("Category", "title").agg(F.max(F.struct("scrape_date", *facts)).alias("day"))
    known = newest.select("Category", "title", F.col("day.scrape_date").alias("last_seen"), *[F.col(f"day.{f}").alias(f) for f in facts])
    # A sentence with an unknown value is NULL, which concat_ws skips.
    text = F.concat_ws(
        " ",
        F.concat(F.col("title"), F.lit(".")),
        F.concat(F.lit("It is sold under "), F.col("Category"), F.lit(".")),
        F.concat(F.lit("It costs "), _number("price"), F.lit(" rupees.")),
        F.concat(F.lit("Buyers rate it "), F.format_number("rating", 1), F.lit(" out of 5 stars.")),
        F.concat(F.lit("It has "), F.col("reviews").cast("string"), F.lit(" reviews.")),
        F.concat(F.lit("About "), F.col("monthly_sales").cast("string"), F.lit(" were bought in the past month.")),
    )
    return known.withColumn("text", text)
