"""Result files: Parquet with a declared layout.

``reconciled`` holds compared pairs, partitioned by month of side A's time and clustered
by status; ``quarantine`` holds every row that could not be compared, clustered by
reason. Timestamps are written as microsecond instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampType

from feedmatch.spec import CARD_TRANSACTIONS, INTEGER, TEXT, TIMESTAMP, FeedSpec, FieldSpec


def _field_type(field: FieldSpec):
    if field.kind == INTEGER:
        return LongType()
    if field.kind == TIMESTAMP:
        return TimestampType()
    if field.kind == TEXT:
        return StringType()
    return DecimalType(field.precision, field.scale)


def pair_layout(spec: FeedSpec) -> StructType:
    """Columns of the pairs table: typed key, both sides' typed values, status and stamp."""
    a, b = spec.sides
    return StructType([StructField(spec.key.name, LongType())]
                      + [StructField(f"{f.name}_{s}", _field_type(f)) for f in spec.fields for s in (a, b)]
                      + [StructField("status", StringType()), StructField("run_id", StringType()),
                         StructField("loaded_at", TimestampType())])


def quarantine_layout(spec: FeedSpec) -> StructType:
    """Columns of the quarantine table: raw key, both sides' raw text, reason, column and stamp."""
    a, b = spec.sides
    return StructType([StructField(spec.key.name, StringType())]
                      + [StructField(f"{f.name}_{s}", StringType()) for f in spec.fields for s in (a, b)]
                      + [StructField(n, StringType()) for n in ("reason", "reason_column", "run_id")]
                      + [StructField("loaded_at", TimestampType())])


PAIR_LAYOUT = pair_layout(CARD_TRANSACTIONS)
QUARANTINE_LAYOUT = quarantine_layout(CARD_TRANSACTIONS)

MONTH = "month"
TIMESTAMP_FORMAT = "spark.sql.parquet.outputTimestampType"


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def parquet_result_sink(df: DataFrame, path: str, single_file: bool = False,
                        partition_month_of: str | None = None, cluster_by: tuple[str, ...] = ()) -> None:
    """Replaces the result folder at ``path`` with ``df`` as Parquet.

    ``partition_month_of`` names a timestamp column whose UTC month (``yyyy-MM``) becomes
    the folder partition. Rows are first rebalanced on the partition column, so each month
    is written by a few tasks in files of the advisory size (adaptive execution splits a
    large month and merges small ones) rather than one small file per task and month.
    ``cluster_by`` sorts rows within each file so that min/max statistics skip row
    groups. ``single_file`` moves all rows to one task to write one file; it serialises
    the write, so use it only for a consumer that needs exactly one file.
    """
    out = df
    parts = []
    if partition_month_of:
        out = out.withColumn(MONTH, F.date_format(F.col(partition_month_of), "yyyy-MM"))
        parts = [MONTH]
    if single_file:
        out = out.repartition(1)
    else:
        out = out.hint("rebalance", *parts)
    if parts or cluster_by:
        out = out.sortWithinPartitions(*parts, *cluster_by)
    writer = out.write.mode("overwrite")
    if parts:
        writer = writer.partitionBy(*parts)
    settings = df.sparkSession.conf
    before = settings.get(TIMESTAMP_FORMAT)
    settings.set(TIMESTAMP_FORMAT, "TIMESTAMP_MICROS")
    try:
        writer.parquet(path)
    finally:
        settings.set(TIMESTAMP_FORMAT, before)


def parquet_result_scan(spark: SparkSession, path: str, layout: StructType) -> DataFrame:
    """The rows stored under ``path``, checked against ``layout``.

    The footer of every file is compared: a column or type that differs from the layout is an
    error rather than being cast, dropped or filled with nulls. A month partition folder, if
    present, is not part of the layout and is left out.
    """
    found = spark.read.parquet(path)
    if not found.inputFiles():
        raise ValueError(f"no result files at {path}")
    for file in found.inputFiles():
        got = [(n, t) for n, t in _shape(spark.read.parquet(file).schema) if n != MONTH or MONTH in layout.fieldNames()]
        if got != _shape(layout):
            raise ValueError(f"stored layout of {file} is {got}, expected {_shape(layout)}")
    return spark.read.schema(layout).parquet(path).select(*layout.fieldNames())
