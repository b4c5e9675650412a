"""Declared schemas of every layer.

The landed and bronze layers keep the scraper's text exactly; silver and gold
are typed. Column names follow the CSV header the scraper writes.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The eleven text fields of a run CSV, in file order.
RAW_FIELDS = [
    "Title",
    "Number_of_Reviews",
    "Rating",
    "Bought_Last_Month",
    "Price_After_Discount",
    "MRP",
    "Image_URL",
    "Star_Rating_Percentage",
    "Category",
    "Product_ID",
    "TIMESTAMP",
]

RAW_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_FIELDS])

# Landed rows carry the relative path of the run file they came from.
LANDED_SCHEMA = StructType([StructField("source_file", StringType())] + RAW_SCHEMA.fields)

BRONZE_COLUMNS = RAW_FIELDS + ["scrape_date"]
BRONZE_SCHEMA = StructType(RAW_SCHEMA.fields + [StructField("scrape_date", DateType())])

# Physical bronze table: the bronze columns plus the run file, kept for lineage
# and for crash-safe ingestion.
BRONZE_STORED_SCHEMA = StructType(
    RAW_SCHEMA.fields + [StructField("source_file", StringType()), StructField("scrape_date", DateType())]
)

STAR_COLUMNS = [
    "5_Star_Percentage",
    "4_Star_Percentage",
    "3_Star_Percentage",
    "2_Star_Percentage",
    "1_Star_Percentage",
]

SILVER_SCHEMA = StructType(
    [
        StructField("Title", StringType()),
        StructField("Number_of_Reviews", IntegerType()),
        StructField("Image_URL", StringType()),
        StructField("Category", StringType()),
        StructField("TIMESTAMP", StringType()),
        StructField("scrape_date", DateType()),
    ]
    + [StructField(c, DoubleType()) for c in STAR_COLUMNS]
    + [
        StructField("Bought_Last_Month", IntegerType()),
        StructField("Rating", DoubleType()),
        StructField("Price_After_Discount", DoubleType()),
        StructField("MRP", DoubleType()),
        StructField("Product_Name", StringType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

GOLD_STAR_COLUMNS = [
    "Five_Star_Percentage",
    "Four_Star_Percentage",
    "Three_Star_Percentage",
    "Two_Star_Percentage",
    "One_Star_Percentage",
]

GOLD_SCHEMA = StructType(
    [
        StructField("Product_Name", StringType()),
        StructField("MRP", DoubleType()),
        StructField("Current_Price", DoubleType()),
        StructField("Discount_Amount", DoubleType()),
        StructField("Discount_Percentage", DoubleType()),
        StructField("Last_Month_Sales", IntegerType()),
        StructField("Total_Reviews", IntegerType()),
        StructField("Avg_Rating", DoubleType()),
    ]
    + [StructField(c, DoubleType()) for c in GOLD_STAR_COLUMNS]
    + [
        StructField("Product_Category", StringType()),
        StructField("Image", StringType()),
        StructField("Scrape_Date", DateType()),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]


def with_partition_last(schema: StructType, partition_col: str) -> StructType:
    """The schema as a partitioned Parquet table reads back: partition column last."""
    rest = [f for f in schema.fields if f.name != partition_col]
    part = [f for f in schema.fields if f.name == partition_col]
    return StructType(rest + part)
