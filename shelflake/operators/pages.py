"""Search pages: the URLs to fetch and pages captured more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake import settings


def search_page_grid(targets: DataFrame, search_url: str = settings.SEARCH_URL, default_pages: int = settings.DEFAULT_MAX_PAGES) -> DataFrame:
    """One search URL per active target and page 1 to its page count.

    The search terms are trimmed and URL-encoded into parameter ``k``; pages
    after the first add ``&page=N``. A target with no pages gives no rows.
    """
    active = targets.where(F.col("active"))
    pages = F.coalesce(F.col("max_pages"), F.lit(default_pages))
    wanted = active.withColumn("pages", pages).where("pages >= 1")
    grid = wanted.select("category", "search_terms", F.explode(F.sequence(F.lit(1), F.col("pages"))).alias("page"))
    base = F.concat(F.lit(search_url + "?k="), F.url_encode(F.trim(F.col("search_terms"))))
    url = F.when(F.col("page") == 1, base).otherwise(F.concat(base, F.lit("&page="), F.col("page").cast("string")))
    return grid.select("category", F.col("page").cast("int"), url.alias("url"))


def duplicate_captures(pages: DataFrame) -> DataFrame:
    """Groups of two or more pages with the same url and identical html.

    Pages are grouped by url and a SHA-256 digest plus length of the html,
    so the shuffle moves 40 bytes per page instead of the page itself.
    """
    keyed = pages.select("page_id", "url", F.sha2(F.col("html"), 256).alias("digest"), F.length("html").alias("len"))
    groups = keyed.groupBy("url", "digest", "len").agg(
        F.min("page_id").alias("keep_id"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("page_id")).alias("page_ids"),
    )
    return groups.where(F.col("copies") >= 2).select("keep_id", "url", "copies", "page_ids")
