"""Reading the stored tables of a table folder: one Parquet file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEED_A = "feed_a"
FEED_B = "feed_b"
# The clean transactions that feed A is an export of.
LEDGER = "ledger"
# A desk's record of its security trades, and the broker's confirmations of them.
TRADE_BOOK = "trade_book"
TRADE_CONFIRMS = "trade_confirms"
RECONCILED = "reconciled"
QUARANTINE = "quarantine"
RUN_MANIFESTS = "run_manifests"
# A history of loads, laid out as the three tables above.
LOAD_PAIRS = "load_pairs"
LOAD_QUARANTINE = "load_quarantine"
LOAD_MANIFESTS = "load_manifests"


def table_path(folder: str, name: str) -> str:
    """Where the table ``name`` is stored in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
