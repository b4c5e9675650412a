"""Listings from stored search-result pages.

Pages are parsed where they are stored: ``mapInArrow`` hands each task
batches of pages and the per-page helper returns one row per card, so pages
never leave their partition and no page passes through the driver. One pass
finds the card markup, the seven fields and the histogram, and returns only
the columns asked for. A task takes in ``_SLICE`` bytes of pages at a time, parses
them one by one and hands their rows on, so its memory does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

import shelflake
from shelflake import schemas, settings
from shelflake.functions import cards as C
from shelflake.functions import parsing as P
from shelflake.operators.sequence import sequence_number

# Ship this package's code to executors by value, so their Python workers
# need not have the package installed or on their path.
cloudpickle.register_pickle_by_value(shelflake)

FIELDS = C.FIELDS
STARS = [f"s{k}" for k in range(5, 0, -1)]
CARD_SCHEMA = StructType(
    [StructField("page_id", LongType()), StructField("position", IntegerType()), StructField("card_html", StringType())]
    + [StructField(c, StringType()) for c in FIELDS + STARS + ["histogram"]]
)
_SLICE = 4 << 20


def _spread(pages: DataFrame) -> DataFrame:
    """Spread a small input over all cores before the Python step, and hand pages over in small batches.

    A large table already arrives in many partitions and is left as it is;
    a table stored in a few row groups would otherwise be parsed by one or
    two tasks while the other cores wait.
    """
    # Else a worker gets up to 64 MB of pages at once as soon as a task reads that many.
    pages.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(_SLICE))
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(cores)
    return pages


def _as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, schema.types)], schema=schema)


def extract_all(pages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per card of every page: page_id, position, and the given columns (markup, fields and star shares by default)."""
    wanted = ["page_id", "position", *columns] if columns else CARD_SCHEMA.names
    schema = StructType([CARD_SCHEMA[name] for name in wanted])

    result = pa.schema([(name, {"page_id": pa.int64(), "position": pa.int32()}.get(name, pa.string())) for name in wanted])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for page_id, html in zip(batch.column(0), batch.column(1)):
                text = html.as_py() or ""
                cards = C.extract_page(text)
                rows += [(page_id.as_py(), *[card[name] for name in wanted[1:]]) for card in cards]
                held += len(text)
                if held >= _SLICE:
                    yield _as_batch(rows, result)
                    rows, held = [], 0
            yield _as_batch(rows, result)

    return _spread(pages.select(F.col("page_id").cast("bigint"), "html")).mapInArrow(extract, schema)


def extract_cards(pages: DataFrame) -> DataFrame:
    return extract_all(pages, ["card_html"])


def extract_card_fields(pages: DataFrame) -> DataFrame:
    return extract_all(pages, FIELDS)


def extract_star_histogram(pages: DataFrame) -> DataFrame:
    return extract_all(pages, [*STARS, "histogram"])


def extraction_quality(pages: DataFrame) -> DataFrame:
    """Per page: cards and cards missing a title, a price or a histogram."""
    cards = extract_all(pages, ["Title", "Price_After_Discount", *STARS]).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(F.col("Title") == C.MISSING).alias("no_title"),
        F.count_if(F.col("Price_After_Discount") == C.MISSING).alias("no_price"),
        F.count_if(F.greatest(*[F.col(s) != C.MISSING for s in STARS]) == F.lit(False)).alias("no_histogram"),
    )
    counts = ["cards", "no_title", "no_price", "no_histogram"]
    joined = pages.select("page_id", "category").join(cards, "page_id", "left")
    return joined.select(
        "page_id",
        "category",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        (F.coalesce(F.col("cards"), F.lit(0)) == 0).alias("is_challenge"),
    )


def number_listings(df: DataFrame, keys: list[str], order: list[str], name: str = "Product_ID") -> DataFrame:
    """Number rows 1..n within each group of ``keys`` in ``order``.

    The numbering is distributed (``operators/sequence.py``), so even a run
    and category holding a large share of all cards is numbered by many
    tasks, not one window partition.
    """
    return sequence_number(df, order, name, groups=keys).withColumn(name, F.col(name).cast("string"))


def stamp_batch(cards: DataFrame, run_time: str = "run_time") -> DataFrame:
    """Shape card rows as a run batch: every row carries its run's stamp and
    the run file named after it."""
    return cards.select(
        F.concat(F.lit("data/"), P.format_run_time(run_time, settings.FILE_STEM_FORMAT), F.lit(".csv")).alias("source_file"),
        *FIELDS,
        F.col("histogram").alias("Star_Rating_Percentage"),
        F.col("category").alias("Category"),
        F.col("Product_ID"),
        P.format_run_time(run_time, settings.RUN_STAMP_FORMAT).alias("TIMESTAMP"),
    ).select("source_file", *schemas.RAW_FIELDS)


def pages_to_batches(pages: DataFrame) -> DataFrame:
    """Raw run batches in the landed-row layout from stored pages.

    A run is the calendar date (UTC) of the capture. Listings are numbered
    1..n per run and category in page, capture time, page id and card order;
    the run's stamp is its latest capture time, and names its run file.
    """
    meta = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        "category",
        "page_no",
        "captured_at",
        F.to_date(P.utc_wall_clock("captured_at")).alias("run"),
    )
    runs = meta.groupBy("run").agg(F.max("captured_at").alias("run_time"))
    cards = extract_all(pages, [*FIELDS, "histogram"]).join(meta, "page_id").join(runs, "run")
    numbered = number_listings(cards, ["run", "category"], ["page_no", "captured_at", "page_id", "position"])
    return stamp_batch(numbered)
