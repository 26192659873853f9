"""Intermediate tables that every executor can read again after one is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each that every task can hold.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to ``<folder>/<name>`` and returns the table read back."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for sending to every task if its rows are few enough, else as it is.

    Joining whole texts with it then moves no text; beyond the bound both sides are shuffled.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
