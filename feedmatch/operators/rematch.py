"""Settling orphans whose keys differ but whose fields agree with exactly one other orphan.

Whether an orphan has one candidate or more is counted, not listed. Orphans that agree on everything but
their keys are first counted together, so that each orphan meets one row per second and money step
within its tolerances, however crowded they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmatch.operators.fuzzy import clean_orphans
from feedmatch.operators.match import STATUS
from feedmatch.spec import MATCHED, MISSING_IN_A, MISSING_IN_B, MONEY, TIMESTAMP, FeedSpec


def sole_candidates(pairs: DataFrame, spec: FeedSpec) -> DataFrame:
    """The keys of clean orphans in ``pairs`` that agree with each other and with no other orphan.

    Two orphans agree as in :func:`~feedmatch.operators.fuzzy.fuzzy_orphan_pairs`.
    """
    a, b = spec.sides
    key = spec.key.name
    clock = next(f for f in spec.fields if f.kind == TIMESTAMP)
    money = [f for f in spec.fields if f.kind == MONEY and f.tolerance is not None]
    exact = [f.name for f in spec.fields if f.tolerance is None]
    width = int(clock.tolerance) + 1
    cents = lambda f, value: (value * 10 ** f.scale).cast("long")

    def spots(side: str) -> DataFrame:
        rows = clean_orphans(pairs, spec, side).select(
            *exact, F.unix_seconds(clock.name).alias("_second"), *[cents(f, F.col(f.name)).alias(f.name) for f in money], key)
        return rows.groupBy(*exact, "_second", *[f.name for f in money]).agg(F.count(F.lit(1)).alias("_rows"), F.min(key).alias(f"{key}_{side}"))

    def around(low, high):
        return F.explode(F.sequence(low, high))

    def only(side: str, other: str) -> DataFrame:
        # Orphans that share all values are rivals of each other, so only single ones can be settled.
        own = spots(side).where("_rows = 1").drop("_rows").withColumnRenamed("_second", "_own")
        for f in money:
            steps = int(f.tolerance * 10 ** f.scale)
            own = own.withColumn(f.name, around(F.col(f.name) - steps, F.col(f.name) + steps))
        span = F.floor(F.col("_own") / width)
        near = own.withColumn("_span", around(span - 1, span + 1)).join(
            spots(other).withColumn("_span", F.floor(F.col("_second") / width)), [*exact, *[f.name for f in money], "_span"])
        return (near.where(F.abs(F.col("_own") - F.col("_second")) < width).groupBy(f"{key}_{side}")
                .agg(F.sum("_rows").alias("_rows"), F.min(f"{key}_{other}").alias(f"{key}_{other}")).where("_rows = 1").drop("_rows"))

    return only(a, b).join(only(b, a), [f"{key}_{a}", f"{key}_{b}"])


def rematched(out: DataFrame, spec: FeedSpec) -> DataFrame:
    """``out`` with each accepted pair of orphans as one ``MATCHED`` row, and a ``rematched`` flag.

    ``out`` has the columns of :func:`~feedmatch.operators.match.outcomes` and is read several
    times, so it should be a stored table. An orphan with several candidates stays an orphan.
    """
    a, b = spec.sides
    key = spec.key.name
    orphans = out.where(F.col("outcome").isin(MISSING_IN_A, MISSING_IN_B))
    accepted = sole_candidates(orphans, spec)
    labels = ["id", "outcome", "kind", "reason_column"]
    rows = {s: orphans.where(F.col("outcome") == missing).select([c for c in out.columns if c not in labels and c.endswith(f"_{s}")])
            for s, missing in ((a, MISSING_IN_B), (b, MISSING_IN_A))}
    merged = accepted.join(rows[a], f"{key}_{a}").join(rows[b], f"{key}_{b}").withColumns({
        "id": F.col(f"{key}_{a}"), "outcome": F.lit(MATCHED), "kind": F.lit(STATUS),
        "reason_column": F.lit(None).cast("string"), "rematched": F.lit(True)})
    settled = (accepted.select(F.lit(MISSING_IN_B).alias("outcome"), F.col(f"{key}_{a}").alias("id"))
               .unionByName(accepted.select(F.lit(MISSING_IN_A).alias("outcome"), F.col(f"{key}_{b}").alias("id"))))
    open_orphans = orphans.join(settled, ["outcome", "id"], "left_anti")
    others = out.where(~F.col("outcome").isin(MISSING_IN_A, MISSING_IN_B))
    return others.unionByName(open_orphans).withColumn("rematched", F.lit(False)).unionByName(merged)
