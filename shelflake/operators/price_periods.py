"""A stored dimension that keeps each product's prices with the periods in which they held.

A product is ``(Product_Category, Product_Name)``. A period is a longest run of
the dates on which the product was observed at one price; it holds until the
product's next period begins. Each period also lists its dates, so that a late
date can split, join or move periods without the listings being read again.

Rows are stored in folders by a hash of the product. An update reads only the
folders of products it touches, works out the periods of those products alone,
and replaces the folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StructType

from shelflake.operators.analytics import PRODUCT
from shelflake.operators.joins import checked_broadcast
from shelflake.session import shared_dir
from shelflake.sources.tables import clear_partitions, read_table, replace_partitions

COLUMNS = ["valid_from", "valid_to", "last_seen", "price", "is_current"]
SCHEMA = StructType()
for _name, _type in [
    *((name, "string") for name in PRODUCT),
    *zip(COLUMNS, ("date", "date", "date", "double", "boolean")),
    ("dates", ArrayType(DateType())),
    ("folder", "integer"),
]:
    SCHEMA.add(_name, _type)


def periods(prices: DataFrame) -> DataFrame:
    """The periods of all products at once, from one row per product and ``Scrape_Date`` with its ``price``."""
    product = Window.partitionBy(*PRODUCT)
    begins = ~F.col("price").eqNullSafe(F.lag("price").over(product.orderBy("Scrape_Date")))
    runs = prices.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(product.orderBy("Scrape_Date")))
    found = runs.groupBy(*PRODUCT, "run").agg(
        F.min("Scrape_Date").alias("valid_from"),
        F.max("Scrape_Date").alias("last_seen"),
        F.first("price").alias("price"),
        F.sort_array(F.collect_list("Scrape_Date")).alias("dates"),
    )
    dated = found.withColumn("valid_to", F.lead("valid_from").over(product.orderBy("valid_from")))
    return dated.select(*PRODUCT, *COLUMNS[:-1], F.col("valid_to").isNull().alias("is_current"), "dates")


def update_periods(spark: SparkSession, path: str, prices: DataFrame, folders: int = 16) -> None:
    """Bring the dimension at ``path`` up to date with all prices of the dates in ``prices``.

    ``prices`` has one row per product and ``Scrape_Date``. Dates may come in any
    order and again; a date that comes again replaces what was known of it. A
    run that stopped can be repeated. ``folders`` must stay the same for a table.
    """
    shared_dir(spark)
    folder = F.pmod(F.hash(*PRODUCT), F.lit(folders)).alias("folder")
    new = prices.select(*PRODUCT, "Scrape_Date", "price", folder).checkpoint()
    days = [row[0] for row in new.select("Scrape_Date").distinct().collect()]  # bounded by the calendar
    if not days:
        return
    renewed = F.array(*map(F.lit, days))
    stored = read_table(spark, path, SCHEMA, "folder")
    lost = stored.where(F.arrays_overlap("dates", renewed)).select(*PRODUCT, "folder")
    touched = new.select(*PRODUCT, "folder").union(lost).distinct().checkpoint()
    places = [row[0] for row in touched.select("folder").distinct().collect()]

    stored = stored.where(F.col("folder").isin(places))
    other = touched.select(*(F.col(name).alias(f"_{name}") for name in PRODUCT))
    same = F.col(PRODUCT[0]).eqNullSafe(F.col(f"_{PRODUCT[0]}")) & (F.col(PRODUCT[1]) == F.col(f"_{PRODUCT[1]}"))
    earlier = stored.join(other, same, "left_semi").select(*PRODUCT, F.explode(F.array_except("dates", renewed)).alias("Scrape_Date"), "price")
    rebuilt = periods(earlier.union(new.select(*PRODUCT, "Scrape_Date", "price"))).withColumn("folder", folder)
    result = stored.join(other, same, "left_anti").unionByName(rebuilt).checkpoint()
    left = {row[0] for row in result.select("folder").distinct().collect()}
    replace_partitions(spark, result, path, "folder")
    clear_partitions(spark, path, "folder", sorted(set(places) - left))


def read_periods(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, SCHEMA, "folder").select(*PRODUCT, *COLUMNS)


def price_book(prices: DataFrame) -> DataFrame:
    """Every product's last known price at the end of each month of its category.

    A category's month ends with its last ``Scrape_Date`` there. Each price is
    entered for the month ends from its own date up to the product's next one, so
    a product that is never seen again stays in all later books.
    """
    ends = prices.groupBy("Product_Category", F.trunc("Scrape_Date", "month").alias("month")).agg(F.max("Scrape_Date").alias("end"))
    books = checked_broadcast(ends.groupBy(F.col("Product_Category").alias("category")).agg(F.collect_list("end").alias("ends")))
    following = F.lead("Scrape_Date").over(Window.partitionBy(*PRODUCT).orderBy("Scrape_Date"))
    held = prices.select(*PRODUCT, "price", F.col("Scrape_Date").alias("price_date"), following.alias("next_date"))
    joined = held.join(books, F.col("Product_Category").eqNullSafe(F.col("category")))
    within = F.filter("ends", lambda end: (end >= F.col("price_date")) & (F.col("next_date").isNull() | (end < F.col("next_date"))))
    entered = joined.select(*PRODUCT, F.explode(within).alias("as_of"), "price", "price_date")
    return entered.withColumn("age_days", F.datediff("as_of", "price_date"))
