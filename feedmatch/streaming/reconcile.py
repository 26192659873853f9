"""Continuous reconciliation of two feeds whose rows land over time.

One streaming query reads the landing folders of both feeds under a fixed text schema, oldest files first, and
merges each micro-batch into the standing result tables (:mod:`feedmatch.streaming.standing`). These
are up to date after every batch. A batch that is replayed after a restart replaces what it stored
before, so nothing is lost or repeated. Once both feeds are read the tables hold the outcomes of the batch
reconciliation of the complete feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from feedmatch.operators import match as M
from feedmatch.spec import FeedSpec, RunSpec
from feedmatch.streaming.standing import StandingTables, reconcile_batch


def landing_schema(spec: FeedSpec) -> StructType:
    """The fixed schema of a landing folder: the spec's text columns and the landing time."""
    return StructType([StructField(c, StringType()) for c in spec.columns]
                      + [StructField("received_at", TimestampType())])


def landing_stream(spark: SparkSession, path: str, spec: FeedSpec, side: str,
                   files_per_trigger: int = 1) -> DataFrame:
    """The landing folder at ``path`` as a stream of text rows tagged with their ``side``, oldest files first."""
    rows = (spark.readStream.schema(landing_schema(spec)).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(path))
    return rows.select(F.lit(side).alias("side"), *spec.columns)


def start(spark: SparkSession, landing_a: str, landing_b: str, progress: str, tables: StandingTables, spec: FeedSpec,
          run: RunSpec, files_per_trigger: int = 1, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Starts the streaming query over the two landing folders.

    Its progress lives in the folder ``progress``: starting again with it resumes after the last committed
    batch. ``available_now`` reads what has landed and stops, which suits a scheduled run; otherwise
    the query keeps running and picks up new files every ``interval``.
    """
    a, b = spec.sides
    rows = (landing_stream(spark, landing_a, spec, a, files_per_trigger)
            .unionByName(landing_stream(spark, landing_b, spec, b, files_per_trigger)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        landed = {s: batch.where(F.col("side") == s).drop("side") for s in spec.sides}
        reconcile_batch(landed, f"stream-{batch_id}", tables, spec, run)

    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return rows.writeStream.foreachBatch(merge).option("checkpointLocation", progress).trigger(**trigger).start()


def run_until_read(spark: SparkSession, landing_a: str, landing_b: str, progress: str, tables: StandingTables,
                   spec: FeedSpec, run: RunSpec, files_per_trigger: int = 1) -> None:
    """Brings the standing tables up to date with everything that has landed."""
    start(spark, landing_a, landing_b, progress, tables, spec, run, files_per_trigger).awaitTermination()


def standing_outcomes(spark: SparkSession, tables: StandingTables, spec: FeedSpec) -> DataFrame:
    """Every outcome as it stands, in the columns of the batch reconciliation's outcome list."""
    return M.all_outcomes(spark.table(tables.outcomes), spec)
