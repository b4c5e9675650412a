"""Row-level cleaning steps shared by the silver job and the reports.

Each step is a DataFrame → DataFrame function made of one projection or one
filter, so Catalyst collapses a chain of them into a single generated stage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelflake import settings
from shelflake.functions import parsing as P


def standardize_nulls(df: DataFrame) -> DataFrame:
    """Replace the exact text ``null`` by NULL in every string column.

    Non-string columns are left alone, so the step never compares a date or a
    number with text. Applying it twice equals applying it once.
    """
    return df.select(
        [
            P.standardize_null(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with NULL in any of ``columns``; blank text is kept."""
    return df.dropna(subset=list(columns))


def impute_price_pair(df: DataFrame, price: str = "price", mrp: str = "mrp") -> DataFrame:
    """Fill a missing price from the list price and the reverse.

    Rows where both are missing are dropped; imputed rows show no discount.
    """
    p, m = F.col(price), F.col(mrp)
    others = [F.col(f"`{c}`") for c in df.columns if c not in (price, mrp)]
    return df.select(*others, F.coalesce(p, m).alias(price), F.coalesce(m, p).alias(mrp)).where(
        F.col(price).isNotNull()
    )


def default_image(url: str = "Image_URL", placeholder: str = settings.PLACEHOLDER_IMAGE_URL):
    """Column expression: the image URL, or the placeholder when it is missing."""
    return F.coalesce(F.col(url), F.lit(placeholder))


def conform(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in order (names may need backquotes, e.g. ``5_Star``)."""
    return df.select([F.col(f"`{c}`") for c in columns])
