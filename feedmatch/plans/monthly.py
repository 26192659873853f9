"""Rebuilding the published history month by month from a clean ledger.

All months are reconciled in one pass, each on its own, and those whose outcomes are as the injected faults promise
are published at once. A month that fails its audit keeps the rows that it had.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.functions.parsing import typed
from feedmatch.operators import audit as A
from feedmatch.operators import faults as X
from feedmatch.operators import match as M
from feedmatch.operators.validate import raw_feed
from feedmatch.session import configure, work_dir
from feedmatch.sources.published import NO_PART, PART, replace_parts, result_table_layout
from feedmatch.sources.results import pair_layout, quarantine_layout
from feedmatch.sources.tables import LEDGER, read_table
from feedmatch.spec import FIXED_RUN, RunSpec


def publish_months(ledger: DataFrame, target: str, pairs_table: str, quarantine_table: str,
                   plan: X.FaultPlan = X.FaultPlan(), run: RunSpec = FIXED_RUN, clock: str = "date") -> DataFrame:
    """Reconciles each month of ``ledger`` with its own faulty copy, and publishes the months that pass their audit.

    A row's month is that of its typed ``clock``, and its copy stays in it. Working tables are stored under ``target``,
    an unused folder. Returns ``month, rows, mismatched, published, exposure``: per month its first instant (null for rows
    without a time), its ledger rows, the labels whose counts differ, and the money at stake in its pairs.
    """
    spark, spec = ledger.sparkSession, plan.spec

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(target, name))
        return spark.read.schema(df.schema).parquet(os.path.join(target, name))

    month = F.coalesce(F.date_format(typed(F.col(clock), spec.field(clock)), "yyyy-MM"), F.lit(NO_PART))
    drawn = X.row_draws(ledger.select(*spec.columns, month.alias(PART)), plan, spec.key.name)
    labelled = stored(X.assign_faults(drawn, plan), "ledger")
    faulty = stored(labelled.select(PART, *[c.alias(n) for n, c in X.corrupted_columns(plan).items()]), "faulty")
    out = M.feed_outcomes(labelled.select(*spec.columns, PART), faulty, spec, run.as_of, within=(PART,))
    a, b = spec.sides
    out = stored(out.withColumn(PART, F.coalesce(f"{PART}_{a}", f"{PART}_{b}")), "outcomes")

    counts = X.fault_counts(labelled, (PART,))
    found = out.groupBy(PART, F.col("outcome").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    audit = A.count_audit(found, X.expected_outcomes(counts, plan, (PART,)).withColumnRenamed("rows", "expected"), by=(PART,))
    gap = F.abs(F.col(f"amount_{a}") - F.col(f"amount_{b}"))
    at_stake = out.where(F.col("kind") == M.STATUS).groupBy(PART).agg(F.sum(gap).alias("exposure"))
    months = stored(counts.groupBy(PART).agg(F.sum("rows").alias("rows"))
                    .join(audit.groupBy(PART).agg(F.count_if("mismatch").alias("mismatched")), PART)
                    .join(at_stake, PART, "left"), "months")

    passed = [r[PART] for r in months.where("mismatched = 0").select(PART).collect()]
    good = out.where(F.col(PART).isin(passed))
    replace_parts({pairs_table: M.reconciled_pairs(good, spec, run, (PART,)), quarantine_table: M.quarantine_rows(good, spec, run, (PART,))}, passed)
    return months.select(F.to_timestamp(F.nullif(PART, F.lit(NO_PART)), "yyyy-MM").alias("month"), "rows", "mismatched",
                         (F.col("mismatched") == 0).alias("published"), F.coalesce("exposure", F.lit(0)).cast("decimal(23,2)").alias("exposure"))


def monthly_publish(spark: SparkSession, folder: str, pairs_table: str = "monthly_reconciled",
                    quarantine_table: str = "monthly_quarantine") -> DataFrame:
    """Publishes the months of the stored ledger in two tables, which are created where absent."""
    configure(spark)
    root, spec = work_dir(spark, "months"), X.FaultPlan().spec
    result_table_layout(spark, pairs_table, pair_layout(spec), os.path.join(root, "reconciled"), month_of="date_a")
    result_table_layout(spark, quarantine_table, quarantine_layout(spec), os.path.join(root, "quarantine"))
    return publish_months(raw_feed(read_table(spark, folder, LEDGER), spec), os.path.join(root, "work"), pairs_table, quarantine_table)
