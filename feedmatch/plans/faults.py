"""Fault-injection jobs over feed A of a table folder, with seed 7 and the card catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.operators import faults as X
from feedmatch.plans.validation import feed
from feedmatch.sources.tables import FEED_A

PLAN = X.FaultPlan(seed=7)


def labelled(spark: SparkSession, folder: str, plan: X.FaultPlan = PLAN) -> DataFrame:
    """Feed A's six text columns with draws and the assigned fault."""
    return X.assign_faults(X.row_draws(feed(spark, folder, FEED_A), plan), plan)


def row_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed A row's three draws: choice, magnitude and sign."""
    return X.row_draws(feed(spark, folder, FEED_A), PLAN).select(F.col("id").alias("id_text"), "u", "m", "s")


def assign_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed A row's draws and its fault, or ``none``."""
    return labelled(spark, folder).select(F.col("id").alias("id_text"), "u", "m", "s", "fault")


def inject_key_faults(spark: SparkSession, folder: str) -> DataFrame:
    """The key of every feed A row after a key fault."""
    return labelled(spark, folder).select(F.col("id").alias("id_text"), "fault", X.key_after(PLAN).alias("id_after"))


def inject_time_faults(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction time of every feed A row before and after a time fault."""
    return labelled(spark, folder).select(F.col("id").alias("id_text"), "fault", F.col("date").alias("date_before"),
                                          X.date_after(PLAN).alias("date_after"))


def inject_amount_faults(spark: SparkSession, folder: str) -> DataFrame:
    """The amount of every feed A row before and after an amount fault."""
    return labelled(spark, folder).select(F.col("id").alias("id_text"), "fault",
                                          F.col("amount").alias("amount_before"),
                                          X.amount_after(PLAN).alias("amount_after"))


def inject_entity_faults(spark: SparkSession, folder: str) -> DataFrame:
    """The client, card and merchant ids of every feed A row after an entity fault."""
    return labelled(spark, folder).select(
        F.col("id").alias("id_text"), "fault",
        *[X.entity_after(PLAN, n, p).alias(f"{n}_after") for n, p in X.ENTITY_PREFIXES.items()])


def inject_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Feed A's six columns after a null fault, with the fault."""
    rows = labelled(spark, folder)
    spec = PLAN.spec
    return rows.select(spec.key.name, *[X.null_after(f.name).alias(f.name) for f in spec.fields], "fault")


def corrupted_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Feed B built from feed A: every row's fault applied in one pass."""
    return X.corrupted_feed(labelled(spark, folder), PLAN)


def fault_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed A rows per assigned fault."""
    return X.fault_counts(labelled(spark, folder))


def expected_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome counts a correct reconciliation of feed A against its feed B reports."""
    return X.expected_outcomes(X.fault_counts(labelled(spark, folder)), PLAN)
