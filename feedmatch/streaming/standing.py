"""Result tables that stand for everything landed so far, and change with each batch of new rows.

The tables are laid out by ranges of keys. A batch reads and rewrites only the ranges that its keys fall in. The
rows that these hold, taken back from their outcomes, are reconciled again together with the new ones; a small batch
does so for its own keys alone and copies the other outcomes. So an orphan waits for its late partner, and a pair
turns into duplicates when a copy lands. The ranges of all
tables are replaced at once, and rows remember their batch, so that a batch may be repeated after any stop.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.functions.parsing import in_domain, typed
from feedmatch.operators import match as M
from feedmatch.session import work_dir
from feedmatch.sources.published import PART, replace_parts, result_table_layout
from feedmatch.sources.results import pair_layout, quarantine_layout
from feedmatch.spec import FeedSpec, RunSpec

BATCH = "batch"
#: Consecutive keys that are stored and rewritten together.
KEYS_PER_PART = 1 << 20
#: Up to so many rows of a batch, their keys go to every task, and outcomes of other keys are copied.
FEW_ROWS = 1_000_000


@dataclass(frozen=True)
class StandingTables:
    """Names of the published tables of one continuing reconciliation."""

    name: str

    @property
    def outcomes(self) -> str:
        return f"{self.name}_outcomes"

    @property
    def pairs(self) -> str:
        return f"{self.name}_reconciled"

    @property
    def quarantine(self) -> str:
        return f"{self.name}_quarantine"

    def create(self, spark: SparkSession, location: str, spec: FeedSpec) -> "StandingTables":
        """Creates the tables that do not exist yet, with their files under ``location``."""
        nothing = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in (*spec.columns, BATCH)))
        layouts = {self.outcomes: M.feed_outcomes(nothing, nothing, spec).schema, self.pairs: pair_layout(spec), self.quarantine: quarantine_layout(spec)}
        for table, layout in layouts.items():
            result_table_layout(spark, table, layout, os.path.join(location, table), show_part=table == self.outcomes)
        return self


def _held(standing: DataFrame, spec: FeedSpec, side: str, label: str) -> DataFrame:
    """The rows of one side behind its outcomes, but for those of the batch ``label``."""
    present = (F.col(f"copies_{side}") == 1) | F.col(f"reason_{side}").isNotNull()
    return standing.where(present & (F.col(f"{BATCH}_{side}") != label)).select(
        *[F.col(f"raw_{c}_{side}").alias(c) for c in spec.columns], F.col(f"{BATCH}_{side}").alias(BATCH), PART)


def reconcile_batch(landed: dict[str, DataFrame], label: str, tables: StandingTables, spec: FeedSpec, run: RunSpec,
                    keys_per_part: int = KEYS_PER_PART) -> list[str]:
    """Brings the tables up to date with newly landed rows; the parts that were rewritten.

    ``landed`` has the specification's text columns per side. ``label`` names the batch (letters, digits and
    dashes) and replaces what an earlier run of the same batch stored. Rows without a valid key never pair, so they
    form a part of their own in each batch.
    """
    spark = next(iter(landed.values())).sparkSession
    apart = f"rejected-{label}"
    key = typed(F.col(spec.key.name), spec.key)
    part = F.when(in_domain(key, spec.key), F.concat(F.lit("keys-"), F.floor(key / keys_per_part).cast("string")))
    fresh = {s: df.select(*spec.columns, F.lit(label).alias(BATCH), F.coalesce(part, F.lit(apart)).alias(PART)) for s, df in landed.items()}
    # A stream's batch would be read anew, and its keys parsed, for each use.
    folder = work_dir(spark, "standing")
    for side, df in fresh.items():
        df.withColumn("_key", key).write.parquet(os.path.join(folder, side))
    fresh = {s: spark.read.parquet(os.path.join(folder, s)) for s in spec.sides}
    keys = fresh[spec.sides[0]].unionByName(fresh[spec.sides[1]]).select("_key", PART)
    landed_parts = keys.groupBy(PART).count().collect()
    parts = sorted({apart, *(r[PART] for r in landed_parts)})

    fresh = {s: df.drop("_key") for s, df in fresh.items()}
    standing = again = spark.table(tables.outcomes).where(F.col(PART).isin(parts))
    few = sum(r["count"] for r in landed_parts) <= FEW_ROWS
    if few:
        ours = F.coalesce(F.col(f"{BATCH}_{spec.sides[0]}") == label, F.lit(False)) | F.coalesce(F.col(f"{BATCH}_{spec.sides[1]}") == label, F.lit(False))
        held = standing.withColumn("_key", F.coalesce(*[f"{spec.key.name}_{s}" for s in spec.sides]))
        # What an earlier run of this batch stored goes, so the keys that it held are judged again too.
        changed = F.broadcast(keys.select("_key").unionByName(held.where(ours).select("_key")).distinct())
        held.join(changed, "_key", "left_semi").select(*standing.columns).write.parquet(os.path.join(folder, "again"))
        again = spark.read.schema(standing.schema).parquet(os.path.join(folder, "again"))
        others = held.where(~ours).join(changed, "_key", "left_anti").select(*standing.columns)
    out = M.feed_outcomes(*[_held(again, spec, s, label).unionByName(fresh[s]) for s in spec.sides], spec, run.as_of)
    own = [f"{PART}_{s}" for s in spec.sides]
    stored = os.path.join(folder, "outcomes")
    out.withColumn(PART, F.coalesce(*own)).drop(*own).write.parquet(stored)
    out = spark.read.parquet(stored)
    if few:
        out = out.unionByName(others)
    replace_parts({tables.outcomes: out, tables.pairs: M.reconciled_pairs(out, spec, run, (PART,)),
                   tables.quarantine: M.quarantine_rows(out, spec, run, (PART,))}, parts)
    return parts


def standing_counts(spark: SparkSession, tables: StandingTables) -> DataFrame:
    """Outcome rows per label as they stand."""
    return spark.table(tables.outcomes).groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))


def day_changes(landed: dict[str, DataFrame], day: str, tables: StandingTables, spec: FeedSpec, run: RunSpec) -> DataFrame:
    """The daily run: merges one day's landings, and returns the rows per ``outcome`` before (``earlier``) and after it (``rows``)."""
    spark = next(iter(landed.values())).sparkSession
    # A handful of labels; the tables change under a lazy count.
    earlier = spark.createDataFrame(standing_counts(spark, tables).collect(), "outcome string, earlier long")
    reconcile_batch(landed, day, tables, spec, run)
    none = F.lit(0).cast("long")
    return (standing_counts(spark, tables).join(earlier, "outcome", "full_outer")
            .select("outcome", F.coalesce("earlier", none).alias("earlier"), F.coalesce("rows", none).alias("rows")))
