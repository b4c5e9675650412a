"""Incremental bronze loads straight from a landing folder of run CSVs."""

from __future__ import annotations

import csv
import os
import tempfile

from shelflake import schemas
from shelflake.operators.layers import to_bronze
from shelflake.plans import refresh as R
from shelflake.sources import state
from shelflake.sources.lake import Lake
from shelflake.sources.landing import list_landing


def made_up_run(stamp: str, n: int):
    """Rows of a made-up run, with the text forms the scraper writes."""
    rows = []
    for i in range(1, n + 1):
        title = [f'Acme 32" TV, Model {i}', "  leading spaces", "line one\nline two", "null", "Kettle™ é"][i % 5]
        rows.append([title, "1,23,456" if i % 2 else "null", "4.1 out of 5 stars", "3.5K+ bought in past month",
                     "1,299" if i % 3 else None, "â‚¹2,499", "null", "{5: '61%', 4: '20%', 3: '9%', 2: '3%', 1: '7%'}",
                     "Smart TV", str(i), stamp])
    return rows


def write_run(folder: str, name: str, rows) -> None:
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, quoting=csv.QUOTE_MINIMAL, doublequote=True, lineterminator="\n")
        out.writerow(schemas.RAW_FIELDS)
        for row in rows:
            out.writerow(["" if v is None else v for v in row])


def test_landing_folder_loads_only_new_files(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    landing = os.path.join(root, "data")
    os.makedirs(os.path.join(landing, "archive_000"))
    first = made_up_run("2025-07-19 03:47:20", 7)
    write_run(landing, "20250719_034720.csv", first)
    write_run(landing, "20250720_010000.csv", [])
    for stray in ("notes.txt", "20250701_000000.CSV.bak"):
        with open(os.path.join(landing, stray), "w") as f:
            f.write("x")
    listing = {r["path"] for r in list_landing(spark, landing).collect()}
    assert listing == {"data/20250719_034720.csv", "data/20250720_010000.csv"}

    lake = Lake(os.path.join(root, "lake"))
    loaded = R.ingest_landing_folder(spark, lake, landing)
    expected = spark.createDataFrame([["data/20250719_034720.csv", *r] for r in first], schemas.LANDED_SCHEMA)
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, to_bronze(expected).collect()))
    assert {r["path"] for r in state.read_ledger(spark, lake).collect()} == listing

    assert R.ingest_landing_folder(spark, lake, landing).count() == 0
    second = made_up_run("2025-08-01 10:00:00", 3)
    write_run(landing, "20250801_100000.csv", second)
    again = R.ingest_landing_folder(spark, lake, landing)
    assert again.count() == 3
    assert R.read_bronze(spark, lake).count() == 10
