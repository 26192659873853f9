"""Audit of stored outcome counts against the counts a run's manifest expects.

Publication is gated on the audit: a run passes only when it has a manifest and every
label's found count equals its expected count. Counting is a grouped aggregate over the
stored tables; the comparison is a full outer join of two small per-label tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmatch.operators.match import status
from feedmatch.spec import MISSING_IN_A, MISSING_IN_B, REASONS, FeedSpec


def outcome_counts(reconciled: DataFrame, quarantine: DataFrame, by: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Stored rows per ``by`` columns and label: pair statuses and quarantine reasons together."""
    labels = (reconciled.select(*by, F.col("status").alias("label"))
              .unionByName(quarantine.select(*by, F.col("reason").alias("label"))))
    return labels.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("rows"))


def expected_counts(manifests: DataFrame) -> DataFrame:
    """One row per run and label named in the run's ``expected`` map."""
    return manifests.select("run_id", F.explode("expected").alias("label", "expected"))


def count_audit(counts: DataFrame, expected: DataFrame, by: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Found against expected per label, zero where a side lacks the label, and a mismatch flag."""
    keys = [*by, "label"]
    joined = counts.alias("f").join(expected.alias("e"),
                                    [F.col(f"f.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys], "full_outer")
    found = F.coalesce(F.col("f.rows"), F.lit(0)).cast("bigint")
    want = F.coalesce(F.col("e.expected"), F.lit(0)).cast("bigint")
    return joined.select(*[F.coalesce(F.col(f"f.{k}"), F.col(f"e.{k}")).alias(k) for k in keys],
                         found.alias("found"), want.alias("expected"), (found != want).alias("mismatch"))


def load_verdicts(reconciled: DataFrame, quarantine: DataFrame, manifests: DataFrame) -> DataFrame:
    """Whether each stored load's outcome counts are those of its manifest."""
    counts = outcome_counts(reconciled, quarantine)
    return audit_verdicts(count_audit(counts, expected_counts(manifests)), manifests.select("run_id"), counts.select("run_id"))


def audit_verdicts(audit: DataFrame, runs_with_manifest: DataFrame, stored_runs: DataFrame) -> DataFrame:
    """Per run: audit rows, mismatched rows, and whether it passes (needs a manifest, no mismatch)."""
    per_run = audit.groupBy("run_id").agg(F.count(F.lit(1)).alias("labels"),
                                          F.count_if(F.col("mismatch")).alias("mismatched")).alias("p")
    manifests = runs_with_manifest.select("run_id").distinct().withColumn("has_manifest", F.lit(True)).alias("m")
    runs = (runs_with_manifest.select("run_id").unionByName(stored_runs.select("run_id"))
            .unionByName(audit.select("run_id")).distinct().alias("r"))
    out = (runs.join(per_run, F.col("r.run_id").eqNullSafe(F.col("p.run_id")), "left")
           .join(manifests, F.col("r.run_id").eqNullSafe(F.col("m.run_id")), "left"))
    labels = F.coalesce(F.col("p.labels"), F.lit(0)).cast("bigint")
    mismatched = F.coalesce(F.col("p.mismatched"), F.lit(0)).cast("bigint")
    passed = (mismatched == 0) & F.coalesce(F.col("m.has_manifest"), F.lit(False))
    return out.select(F.col("r.run_id").alias("run_id"), labels.alias("labels"), mismatched.alias("mismatched"),
                      passed.alias("passed"))


def label_audit(found: DataFrame, expected: DataFrame) -> DataFrame:
    """Audit of one run: ``found`` has ``label, rows`` and ``expected`` has ``label, expected``."""
    return count_audit(found, expected, by=())


def data_tests(reconciled: DataFrame, quarantine: DataFrame, manifests: DataFrame, spec: FeedSpec) -> DataFrame:
    """Seven checks on stored result rows: ``test, failures, passed``, one row each.

    They find wrong rows that right totals hide: repeated keys in a load, missing values or a
    wrong status on a pair, an unknown reason or column, values on an absent side, and rows of
    a load without manifest. Nulls compare as equal keys, and a null label is an unknown one.
    """
    a, b = spec.sides
    key = spec.key.name
    count = lambda holds, name: F.count_if(~F.coalesce(holds, F.lit(False))).alias(name)
    complete = F.lit(True)
    for f in spec.fields:
        complete = complete & F.col(f"{f.name}_{a}").isNotNull() & F.col(f"{f.name}_{b}").isNotNull()
    empty = lambda side: F.coalesce(*[F.col(f"{f.name}_{side}") for f in spec.fields]).isNull()
    reason, column = F.col("reason"), F.col("reason_column")
    absent = F.coalesce(reason.isin(MISSING_IN_A, MISSING_IN_B), F.lit(False))
    columns = [f"{name}_{s}" for name in spec.columns for s in spec.sides]

    repeated = (reconciled.groupBy("run_id", key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
                .agg(F.sum("rows").alias("pair_unique")))
    pairs = reconciled.agg(count(complete, "pair_complete"),
                           count(~complete | F.col("status").eqNullSafe(status(spec)), "status_agrees"))
    rejects = quarantine.agg(
        count(reason.isin(*REASONS), "reason_known"),
        count(F.when(absent, column.isNull()).otherwise(column.isin(*columns)), "reason_column_fits"),
        count(F.when(reason == MISSING_IN_B, empty(b)).when(reason == MISSING_IN_A, empty(a)).otherwise(True),
              "absent_side_empty"))
    loads = reconciled.select("run_id").unionByName(quarantine.select("run_id")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"))
    unknown = loads.join(manifests.select("run_id"), "run_id", "left_anti").agg(F.sum("rows").alias("run_known"))

    found = None
    for part in (repeated, pairs, rejects, unknown):
        rows = part.select(F.inline(F.array(*[F.struct(F.lit(c).alias("test"), F.coalesce(F.col(c), F.lit(0)).cast("bigint")
                                                       .alias("failures")) for c in part.columns])))
        found = rows if found is None else found.unionByName(rows)
    return found.withColumn("passed", F.col("failures") == 0)
