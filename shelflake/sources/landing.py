"""The landing folder: which run files are new, and the ledger after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.operators.sequence import global_sequence


def run_files(listing: DataFrame) -> DataFrame:
    """Run CSVs in a folder listing: files (not folders) ending in ``.csv``.

    The suffix test is case-sensitive, so ``.CSV.bak`` and ``.csv.crc``
    are not run files.
    """
    return listing.where(~F.col("is_dir") & F.col("path").endswith(".csv"))


def new_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Run files present in the listing and absent from the ledger.

    Paths compare as exact text. Ledger paths no longer listed are ignored.
    """
    return run_files(listing).join(ledger.select("path"), "path", "left_anti")


def new_files_in_order(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """New run files sorted by path with their 1-based ``seq``."""
    fresh = new_files(listing, ledger).select("path", "modified_at")
    return global_sequence(fresh, ["path"], "seq").select("seq", "path", "modified_at").orderBy("seq")


def ledger_after_load(ledger: DataFrame, loaded: DataFrame) -> DataFrame:
    """The ledger after a load: earlier paths (kept even if gone) plus loaded ones."""
    return ledger.select("path").unionByName(loaded.select("path")).distinct()


def list_landing(spark: SparkSession, landing_dir: str, prefix: str = "data/") -> DataFrame:
    """The run CSVs directly inside ``landing_dir``, as a folder listing.

    Only file metadata is read (the file source prunes the content column).
    Paths are given as ``prefix`` plus the file name, the form the ledger
    keeps. Folders and other files are not listed.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "false")
        .load(landing_dir)
    )
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return files.select(
        F.concat(F.lit(prefix), name).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.lit(False).alias("is_dir"),
    )
