"""Daily reconciliation: what each day's run publishes when unmatched rows carry forward.

A scheduled run each landing day reconciles everything landed so far. Its state is the
streaming job's (:mod:`feedmatch.streaming.reconcile`, run with ``available_now`` once a
day): an orphan waits in its key's slot until a late counterpart lands, and a key turns
into duplicates when a second copy lands. :func:`daily_changes` computes, in one batch
job over the landed history, the outcome counts every daily run would publish, for a
backfill or to check the daily job.

Per key and side only three facts matter: the first landing day, the day a second copy
lands, and the text of the first copy when it landed alone. They come from a per-day
partial aggregate, so a key held by a large share of all rows still costs one row per
day and task, and the windows over them hold at most one row per landing day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedmatch.functions.parsing import in_domain, typed
from feedmatch.operators import match as M
from feedmatch.operators.validate import graded
from feedmatch.spec import DUPLICATE_ID, MISSING_IN_A, MISSING_IN_B, FeedSpec, RunSpec

DAY = "landing_day"


def _landed(raw: DataFrame, spec: FeedSpec, side: str) -> DataFrame:
    key = spec.key
    return raw.select(F.lit(side).alias("side"), F.to_date("received_at").alias(DAY),
                      *[F.col(c).alias(f"raw_{c}") for c in spec.columns],
                      typed(F.col(key.name), key).alias(key.name))


def _key_sides(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per key and side: first landing day, the day a second copy lands, the lone first copy."""
    key = spec.key.name
    per_day = rows.groupBy(key, "side", DAY).agg(
        F.count(F.lit(1)).alias("landed"),
        F.min(F.struct(*[F.col(f"raw_{c}") for c in spec.columns])).alias("copy"))
    order = Window.partitionBy(key, "side").orderBy(DAY)
    timeline = per_day.withColumn("seen", F.sum("landed").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    dup_changes = timeline.select(
        key, "side", DAY,
        F.when(F.col("seen") >= 2, F.when(F.col("seen") - F.col("landed") <= 1, F.col("seen"))
               .otherwise(F.col("landed"))).alias("change"))
    sides = timeline.groupBy(key, "side").agg(
        F.min(DAY).alias("first_day"),
        F.min(F.when(F.col("seen") >= 2, F.col(DAY))).alias("second_day"),
        F.min(F.when(F.col("seen") == 1, F.col("copy"))).alias("first_copy"))
    return sides, dup_changes.where(F.col("change").isNotNull())


def _state(side: str, day: Column) -> Column:
    first, second = F.col(f"first_day_{side}"), F.col(f"second_day_{side}")
    return (F.when(first.isNull() | (day < first), F.lit(0))
            .when(second.isNotNull() & (day >= second), F.lit(2)).otherwise(F.lit(1)))


def daily_changes(raw_a: DataFrame, raw_b: DataFrame, spec: FeedSpec, run: RunSpec) -> DataFrame:
    """Per landing day and outcome: rows added, rows removed, and the count after that day's run.

    ``raw_a`` and ``raw_b`` hold the spec's text columns and ``received_at``. After the
    last landing day the counts equal the reconciliation of the complete feeds.
    """
    a, b = spec.sides
    key = spec.key.name
    valid = F.coalesce(in_domain(F.col(key), spec.key), F.lit(False))
    landed = {s: _landed(r, spec, s) for s, r in ((a, raw_a), (b, raw_b))}
    changes = []
    for s, rows in landed.items():
        loose = rows.where(~valid).select(*[f"raw_{c}" for c in spec.columns], key, DAY,
                                          F.lit(None).cast("bigint").alias("copies"))
        rejected = graded(loose, spec, s, run.as_of, keep=(DAY,))
        changes.append(rejected.select(DAY, F.col("reason").alias("outcome"), F.lit(1).alias("change")))
    keyed = landed[a].where(valid).unionByName(landed[b].where(valid))
    sides, dups = _key_sides(keyed, spec)
    changes.append(dups.select(DAY, F.lit(DUPLICATE_ID).alias("outcome"), "change"))

    per_key = sides.groupBy(key).agg(*[
        F.max(F.when(F.col("side") == s, F.col(c))).alias(f"{c}_{s}")
        for s in (a, b) for c in ("first_day", "second_day")],
        *[F.max(F.when(F.col("side") == s, F.col("first_copy"))).alias(f"first_copy_{s}") for s in (a, b)])

    graded_sides = []
    for s in (a, b):
        lone = per_key.where(F.col(f"first_copy_{s}").isNotNull()).select(
            F.col(key).alias("pair_key"), *[F.col(f"first_copy_{s}.raw_{c}").alias(f"raw_{c}") for c in spec.columns],
            F.col(key), F.lit(1).cast("bigint").alias("copies"))
        graded_sides.append(graded(lone, spec, s, run.as_of, keep=("pair_key",)))
    both = M.outcomes(graded_sides[0], graded_sides[1], spec)
    pairs = both.where(F.col("id_a").isNotNull() & F.col("id_b").isNotNull()).select(
        F.col("pair_key_a").alias(key), F.col("outcome").alias("pair_outcome"))

    days = per_key.join(pairs, key, "left").select(
        "*", F.explode(F.array_distinct(F.array_compact(F.array(
            *[F.col(f"{c}_{s}") for s in (a, b) for c in ("first_day", "second_day")])))).alias(DAY))
    sa, sb = _state(a, F.col(DAY)), _state(b, F.col(DAY))
    slot = (F.when((sa == 1) & (sb == 1), F.col("pair_outcome"))
            .when(sa == 1, F.lit(MISSING_IN_B)).when(sb == 1, F.lit(MISSING_IN_A)))
    order = Window.partitionBy(key).orderBy(DAY)
    steps = days.select(key, DAY, slot.alias("slot")).withColumn("before", F.lag("slot").over(order))
    moved = steps.where(~F.col("slot").eqNullSafe(F.col("before")))
    changes.append(moved.where(F.col("slot").isNotNull()).select(DAY, F.col("slot").alias("outcome"),
                                                                  F.lit(1).alias("change")))
    changes.append(moved.where(F.col("before").isNotNull()).select(DAY, F.col("before").alias("outcome"),
                                                                   F.lit(-1).alias("change")))

    every = changes[0]
    for c in changes[1:]:
        every = every.unionByName(c)
    per_day = every.groupBy(DAY, "outcome").agg(
        F.sum(F.when(F.col("change") > 0, F.col("change")).otherwise(0)).cast("bigint").alias("added"),
        F.sum(F.when(F.col("change") < 0, -F.col("change")).otherwise(0)).cast("bigint").alias("removed"))
    running = Window.partitionBy("outcome").orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("rows", F.sum(F.col("added") - F.col("removed")).over(running).cast("bigint"))
