"""Matching and classification jobs over the stored feeds of a table folder.

Feed A is side a and feed B side b, validated under the card-transaction rules with the
fixed clock of the stored loads.
"""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.operators import match as M
from feedmatch.operators.rematch import rematched
from feedmatch.operators.validate import RAW, raw_feed
from feedmatch.plans.validation import feed, validated
from feedmatch.session import configure, work_dir
from feedmatch.sources.results import PAIR_LAYOUT, QUARANTINE_LAYOUT, parquet_result_scan, parquet_result_sink
from feedmatch.sources.tables import FEED_A, FEED_B, read_table
from feedmatch.spec import CARD_TRANSACTIONS as SPEC
from feedmatch.spec import FIXED_RUN as RUN
from feedmatch.spec import INTEGER, MONEY, TIMESTAMP, UTC, FeedSpec, FieldSpec, RunSpec


def feed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows of feed A and feed B paired on the typed key."""
    return M.pair_feeds(feed(spark, folder, FEED_A), feed(spark, folder, FEED_B), SPEC, RUN.as_of)


def feed_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of feed A and feed B in its outcome, with both sides' columns."""
    return M.feed_outcomes(feed(spark, folder, FEED_A), feed(spark, folder, FEED_B), SPEC, RUN.as_of)


def all_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of both feeds labelled as a classified pair, an orphan, an invalid pair or a key reject."""
    return M.all_outcomes(feed_outcomes(spark, folder), SPEC)


def reconcile_raw_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`all_outcomes`, but duplicate keys are judged on the exact raw key text."""
    valid = [validated(spark, folder, name, side, RAW) for name, side in zip((FEED_A, FEED_B), SPEC.sides)]
    return M.all_outcomes(M.outcomes(*valid, SPEC, RAW), SPEC)


def match_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows of both feeds paired on the typed key, unmatched rows kept."""
    return feed_pairs(spark, folder).select("id_a", "id_b", F.col("raw_id_a").alias("id_text_a"),
                                            F.col("raw_id_b").alias("id_text_b"))


def orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows without a usable counterpart on the other side."""
    return M.orphans(feed_pairs(spark, folder), SPEC)


def pair_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs holding an invalid field: one reason and column, side a first."""
    return M.pair_issues(feed_pairs(spark, folder), SPEC)


def time_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with both dates typed: the gap in seconds and whether it exceeds 60."""
    return M.tolerance_breaks(feed_pairs(spark, folder), SPEC, "date", "gap_seconds", "date_break", "bigint")


def amount_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with both amounts typed: the gap and whether it exceeds one cent."""
    return M.tolerance_breaks(feed_pairs(spark, folder), SPEC, "amount", "gap", "amount_break", "decimal(13,2)")


def identity_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair with a flag per differing client, card and merchant id."""
    return M.identity_breaks(feed_pairs(spark, folder), SPEC,
                             {"client_id": "client_break", "card_id": "card_break", "merchant_id": "merchant_break"})


def break_status(spark: SparkSession, folder: str) -> DataFrame:
    """Problem-free pairs reduced to one of the seven statuses."""
    return M.break_status(feed_pairs(spark, folder), SPEC)


def reconciled_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the compared pairs by month, clustered by status, and reads the table back."""
    target = os.path.join(work_dir(spark, "pairs"), "reconciled")
    parquet_result_sink(M.reconciled_pairs(feed_outcomes(spark, folder), SPEC, RUN), target,
                        partition_month_of="date_a", cluster_by=("status",))
    return parquet_result_scan(spark, target, PAIR_LAYOUT)


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stores every row that could not be compared, clustered by reason, and reads the table back."""
    target = os.path.join(work_dir(spark, "quarantined"), "quarantine")
    parquet_result_sink(M.quarantine_rows(feed_outcomes(spark, folder), SPEC, RUN), target, cluster_by=("reason",))
    return parquet_result_scan(spark, target, QUARANTINE_LAYOUT)


def fuzzy_orphan_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate matches between clean orphans of the two feeds whose fields agree within tolerance."""
    from feedmatch.operators.fuzzy import fuzzy_orphan_pairs as propose
    return propose(feed_pairs(spark, folder), SPEC)


def reconcile_with_rematch(spark: SparkSession, folder: str) -> DataFrame:
    """All outcomes after settling orphans that agree with one other orphan; stores both result tables."""
    target = work_dir(spark, "rematch")
    feed_outcomes(spark, folder).write.parquet(os.path.join(target, "outcomes"))
    rematched(spark.read.parquet(os.path.join(target, "outcomes")), SPEC).write.parquet(os.path.join(target, "final"))
    final = spark.read.parquet(os.path.join(target, "final"))
    parquet_result_sink(M.reconciled_pairs(final, SPEC, RUN), os.path.join(target, "reconciled"),
                        partition_month_of="date_a", cluster_by=("status",))
    parquet_result_sink(M.quarantine_rows(final, SPEC, RUN), os.path.join(target, "quarantine"), cluster_by=("reason",))
    return M.all_outcomes(final, SPEC, extra=("rematched",))


# A caller's own description of the same two feeds: amount first with a one-dollar
# tolerance, times within an hour, clients compared exactly, cards and merchants ignored.
LENIENT_SPEC = FeedSpec(
    key=FieldSpec("id", INTEGER, low=1),
    fields=(
        FieldSpec("amount", MONEY, low=Decimal("-50000"), high=Decimal("50000"), tolerance=Decimal("1.00"),
                  break_label="AMOUNT_BREAK"),
        FieldSpec("date", TIMESTAMP, low=datetime(2010, 1, 1, tzinfo=UTC), tolerance=3600,
                  break_label="DATE_BREAK"),
        FieldSpec("client_id", INTEGER, low=0, high=1998, break_label="CLIENT_BREAK"),
    ),
)


def reconcile_with_spec(raw_a: DataFrame, raw_b: DataFrame, spec: FeedSpec, run: RunSpec = RUN) -> DataFrame:
    """All outcomes of two raw feeds under any caller's specification."""
    return M.all_outcomes(M.feed_outcomes(raw_feed(raw_a, spec), raw_feed(raw_b, spec), spec, run.as_of), spec)


def custom_spec_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Feed A against feed B under :data:`LENIENT_SPEC`."""
    configure(spark)
    return reconcile_with_spec(read_table(spark, folder, FEED_A), read_table(spark, folder, FEED_B), LENIENT_SPEC)


def landed_feeds(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Both feeds as text, each row with its landing time."""
    configure(spark)
    return [raw_feed(read_table(spark, folder, name), SPEC, ("received_at",)) for name in (FEED_A, FEED_B)]


def break_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Every open orphan with the days from its landing to the last landing in either feed.

    Shows which late counterparts to chase. Days are calendar days in UTC.
    """
    open_rows = M.orphans(M.pair_feeds(*landed_feeds(spark, folder), SPEC, RUN.as_of), SPEC, keep=("received_at",))
    landings = [read_table(spark, folder, name).select("received_at") for name in (FEED_A, FEED_B)]
    latest = landings[0].unionByName(landings[1]).agg(F.max("received_at")).scalar()
    return open_rows.withColumn("age_days", F.datediff(F.to_date(latest), F.to_date("received_at")))


def landing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per whole-day landing lag between the two sides of each pair, the pairs and their outcomes.

    The lag is B's landing day minus A's, over every pair of feed A and feed B. It tells
    how long unmatched rows must be carried forward before a late counterpart lands.
    """
    out = M.feed_outcomes(*landed_feeds(spark, folder), SPEC, RUN.as_of).where(F.col("id_a").isNotNull() & F.col("id_b").isNotNull())
    lag = F.datediff(F.to_date("received_at_b"), F.to_date("received_at_a"))
    return out.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if((F.col("kind") == M.STATUS) & (F.col("outcome") != "MATCHED")).alias("breaks"),
        F.count_if(F.col("kind") == M.REASON).alias("quarantined"))
