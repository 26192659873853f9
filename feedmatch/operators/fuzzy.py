"""Proposed matches between orphans whose keys differ but whose fields agree.

Two orphans qualify when their exact-match fields are equal and every toleranced field
agrees within its tolerance. The join is an equi-join on the exact-match fields plus a
time bucket as wide as the time tolerance: each side-a orphan is repeated into its own
bucket and the two neighbours, so every qualifying pair meets in exactly one bucket and
no pair outside the tolerance window is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmatch.functions.parsing import agrees
from feedmatch.spec import TIMESTAMP, FeedSpec


def clean_orphans(pairs: DataFrame, spec: FeedSpec, side: str) -> DataFrame:
    """Usable rows of ``side`` without a partner and without any field problem."""
    a, b = spec.sides
    other = b if side == a else a
    key = spec.key.name
    return pairs.where(F.col(f"{key}_{other}").isNull() & F.col(f"reason_{side}").isNull()).select(
        *[F.col(f"{c}_{side}").alias(c) for c in [key] + [f.name for f in spec.fields]])


def fuzzy_orphan_pairs(pairs: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every pair of a side-a and a side-b clean orphan that agree on all fields within tolerance."""
    a, b = spec.sides
    key = spec.key.name
    clock = next(f for f in spec.fields if f.kind == TIMESTAMP)
    exact = [f.name for f in spec.fields if f.tolerance is None]
    width = max(int(clock.tolerance), 1)
    bucket = F.floor(F.unix_seconds(F.col(clock.name)) / F.lit(width))
    left = clean_orphans(pairs, spec, a).withColumn("_bucket", F.explode(F.array(bucket - 1, bucket, bucket + 1)))
    right = clean_orphans(pairs, spec, b).withColumn("_bucket", bucket)
    l, r = left.alias("l"), right.alias("r")
    cond = [F.col(f"l.{n}") == F.col(f"r.{n}") for n in exact] + [F.col("l._bucket") == F.col("r._bucket")]
    joined = l.join(r, cond, "inner")
    agree = None
    for f in spec.fields:
        if f.tolerance is not None:
            test = agrees(F.col(f"l.{f.name}"), F.col(f"r.{f.name}"), f)
            agree = test if agree is None else agree & test
    money = next((f for f in spec.fields if f.kind == "money"), None)
    cols = [F.col(f"l.{key}").alias(f"{key}_{a}"), F.col(f"r.{key}").alias(f"{key}_{b}"),
            F.abs(F.unix_seconds(F.col(f"l.{clock.name}")) - F.unix_seconds(F.col(f"r.{clock.name}")))
            .cast("bigint").alias("date_gap_seconds")]
    if money is not None:
        cols.append(F.abs(F.col(f"l.{money.name}") - F.col(f"r.{money.name}"))
                    .cast(f"decimal({money.precision + 1},{money.scale})").alias("amount_gap"))
    return joined.where(agree).select(*cols)
