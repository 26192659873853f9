"""Audit jobs over the stored results and manifests of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmatch.operators import audit as A
from feedmatch.session import configure
from feedmatch.sources.tables import QUARANTINE, RECONCILED, RUN_MANIFESTS, read_table
from feedmatch.spec import CARD_TRANSACTIONS


def _stored(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    configure(spark)
    return (read_table(spark, folder, RECONCILED), read_table(spark, folder, QUARANTINE),
            read_table(spark, folder, RUN_MANIFESTS))


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per load and outcome label."""
    pairs, quarantine, _ = _stored(spark, folder)
    return A.outcome_counts(pairs, quarantine)


def count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored load's found counts against its manifest's expected counts."""
    pairs, quarantine, manifests = _stored(spark, folder)
    return A.count_audit(A.outcome_counts(pairs, quarantine), A.expected_counts(manifests))


def audit_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored load: whether its counts pass the audit that gates publication."""
    return A.load_verdicts(*_stored(spark, folder))


def result_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Seven checks on the stored result rows, with the number of rows that fail each."""
    return A.data_tests(*_stored(spark, folder), CARD_TRANSACTIONS)
