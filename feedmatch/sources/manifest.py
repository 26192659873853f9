"""Run manifests: what the fault injector expects of a run, stored as JSON objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, MapType, StringType, StructField, StructType

MANIFEST_SCHEMA = StructType([
    StructField("run_id", StringType()),
    StructField("seed", LongType()),
    StructField("weights", MapType(StringType(), DoubleType())),
    StructField("rows", LongType()),
    StructField("errors", MapType(StringType(), LongType())),
    StructField("expected", MapType(StringType(), LongType())),
])


def build_manifest(run_id: str, seed: int, weights: dict[str, float], counts: DataFrame,
                   expected: DataFrame) -> DataFrame:
    """One manifest row from fault counts (``fault, rows``) and expected counts (``label, rows``).

    Both inputs have one row per fault or label, a few dozen at most, so gathering them
    into maps is a bounded aggregate; one global aggregate builds both maps.
    """
    entries = (counts.select(F.lit("errors").alias("part"), F.col("fault").alias("name"), "rows")
               .unionByName(expected.select(F.lit("expected").alias("part"), F.col("label").alias("name"), "rows")))

    def entry_map(part: str):
        picked = F.when(F.col("part") == part, F.struct(F.col("name"), F.col("rows").cast("bigint")))
        return F.map_from_entries(F.collect_list(picked))

    weight_map = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
    return entries.agg(
        entry_map("errors").alias("errors"), entry_map("expected").alias("expected"),
        F.coalesce(F.sum(F.when(F.col("part") == "errors", F.col("rows"))), F.lit(0)).cast("bigint").alias("rows"),
    ).select(F.lit(run_id).alias("run_id"), F.lit(seed).cast("bigint").alias("seed"), weight_map.alias("weights"),
             "rows", "errors", "expected")


def write_manifests(manifests: DataFrame, path: str) -> None:
    """Writes each manifest row as one JSON object, replacing the folder's content."""
    manifests.select(*MANIFEST_SCHEMA.fieldNames()).write.mode("overwrite").json(path)


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Reads manifests back under the declared schema; a path without any is an error."""
    manifests = spark.read.schema(MANIFEST_SCHEMA).json(path)
    if manifests.isEmpty():
        raise ValueError(f"no run manifest at {path}")
    return manifests
