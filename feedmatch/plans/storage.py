"""Storage jobs: write stored tables through the library's sinks and read them back.

Each job writes under a fresh folder of the shared checkpoint root and returns the rows
read back, so the result shows what was actually stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedmatch.plans.validation import feed
from feedmatch.session import configure, work_dir
from feedmatch.sources.feeds import csv_feed_scan, csv_feed_sink
from feedmatch.sources.manifest import read_manifests, write_manifests
from feedmatch.sources.results import PAIR_LAYOUT, QUARANTINE_LAYOUT, parquet_result_scan, parquet_result_sink
from feedmatch.sources.tables import FEED_B, QUARANTINE, RECONCILED, RUN_MANIFESTS, read_table, table_path
from feedmatch.spec import CARD_TRANSACTIONS


def csv_feed_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes feed B's six columns as headered CSV, twice over the same folder, and reads it back."""
    rows = feed(spark, folder, FEED_B)
    target = os.path.join(work_dir(spark, "csv"), "feed_b")
    csv_feed_sink(rows, target, CARD_TRANSACTIONS.columns)
    csv_feed_sink(rows, target, CARD_TRANSACTIONS.columns)
    return csv_feed_scan(spark, target, CARD_TRANSACTIONS.columns)


def parquet_result_round_trip(spark: SparkSession, folder: str, single_file: bool = False) -> DataFrame:
    """Writes the stored pairs as Parquet result files and reads them back under the pair layout."""
    configure(spark)
    rows = read_table(spark, folder, RECONCILED)
    target = os.path.join(work_dir(spark, "parquet"), "reconciled")
    parquet_result_sink(rows, target, single_file=single_file)
    return parquet_result_scan(spark, target, PAIR_LAYOUT)


def parquet_result_scan_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the stored quarantine under the declared quarantine layout."""
    configure(spark)
    return parquet_result_scan(spark, table_path(folder, QUARANTINE), QUARANTINE_LAYOUT)


def run_manifest_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes each stored manifest as one JSON object and reads them back under the manifest schema."""
    configure(spark)
    target = os.path.join(work_dir(spark, "manifest"), "manifests")
    write_manifests(read_table(spark, folder, RUN_MANIFESTS), target)
    return read_manifests(spark, target)
