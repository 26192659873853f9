"""Headered CSV feeds: read as untyped text, written so that every value survives.

Feeds are read with the header and no type inference, so every column is text, and
columns are picked by header name. Writing keeps leading and trailing spaces, writes null
as an empty cell and quotes cells holding commas, quotes or line breaks (doubling inner
quotes), so a write followed by a read gives back every value, except that null and empty
text both read back as null.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files under ``path`` by their first line, found in one job."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"))
    files = {}
    for r in lines.groupBy("file").agg(F.min_by("value", "at").alias("header")).orderBy("file").collect():
        files.setdefault(r.header, []).append(r.file)
    return files


def csv_feed_scan(spark: SparkSession, path: str, columns: list[str], multiline: bool = True) -> DataFrame:
    """The named columns of the headered CSV files under ``path``, all as text.

    Files may order their columns differently: each is read under its own header, whose names make up
    its declared schema, with no type inference. ``multiline`` allows quoted line
    breaks inside cells; it reads each file in one task, so large feeds should arrive
    as many files. A file that lacks a named column is an error, as is a folder without files.
    """
    reader = (spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())
              .option("enforceSchema", "false"))
    feed = None
    for header, files in _headers(spark, path).items():
        names = next(csv.reader([header]))
        if missing := [c for c in columns if c not in names]:
            raise ValueError(f"feed file {files[0]} lacks columns {missing}; it has {names}")
        rows = reader.schema(StructType([StructField(c, StringType()) for c in names])).csv(files).select(*columns)
        feed = rows if feed is None else feed.unionByName(rows)
    if feed is None:
        raise ValueError(f"no feed files at {path}")
    return feed


def csv_feed_sink(raw: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Replaces whatever ``path`` holds with the feed as headered CSV text."""
    cols = columns or raw.columns
    (raw.select(*[F.col(c).cast("string") for c in cols]).write.mode("overwrite")
     .options(**CSV_OPTIONS).csv(path))
