"""Validation jobs over the stored feeds of a table folder, under the card-transaction rules.

Feed A (``feed_a``) is side a and feed B (``feed_b``) side b; the as-of time is the fixed
clock of the stored loads. Every job keeps every row, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.operators import validate as V
from feedmatch.session import configure
from feedmatch.sources.tables import FEED_A, FEED_B, read_table
from feedmatch.spec import CARD_TRANSACTIONS as SPEC
from feedmatch.spec import FIXED_RUN as RUN


def id_text():
    """The raw key text, as ``id_text``."""
    return F.col("id").alias("id_text")


def feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The six spec columns of a stored feed, as text."""
    configure(spark)
    return V.raw_feed(read_table(spark, folder, name), SPEC)


def parse_integers(spark: SparkSession, folder: str) -> DataFrame:
    """Feed A's key and client, card and merchant ids, typed; bad text becomes null."""
    raw = feed(spark, folder, FEED_A)
    return V.parse_fields(raw, V.integer_fields(SPEC), keep=(id_text(),))


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Feed A's transaction time, typed under the strict pattern as UTC."""
    raw = feed(spark, folder, FEED_A)
    return V.parse_fields(raw, [SPEC.field("date")], keep=(id_text(), F.col("date").alias("date_text")))


def parse_money(spark: SparkSession, folder: str) -> DataFrame:
    """Feed B's amount typed as a two-decimal value, one leading ``$`` dropped."""
    raw = feed(spark, folder, FEED_B)
    return V.parse_fields(raw, [SPEC.field("amount")], keep=(id_text(), F.col("amount").alias("amount_text")))


def check_id_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Feed A: whether the key is positive and each entity id lies in its range."""
    raw = feed(spark, folder, FEED_A)
    checked = V.domain_checks(raw, V.integer_fields(SPEC), keep=(id_text(),))
    return checked.select("id_text", *[F.col(f"{n}_ok").alias(f"{n.removesuffix('_id')}_ok")
                                      for n in ("id", "client_id", "card_id", "merchant_id")])


def check_time_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Feed B: whether the transaction time lies from 2010-01-01 to the as-of time."""
    raw = feed(spark, folder, FEED_B)
    checked = V.domain_checks(raw, [SPEC.field("date")], RUN.as_of,
                              keep=(id_text(), F.col("date").alias("date_text")))
    return checked.select("id_text", "date_text", F.col("date_ok"))


def check_amount_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Feed B: whether the amount lies from -50,000 to 50,000."""
    raw = feed(spark, folder, FEED_B)
    checked = V.domain_checks(raw, [SPEC.field("amount")], keep=(id_text(), F.col("amount").alias("amount_text")))
    return checked.select("id_text", "amount_text", "amount_ok")


def field_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed B: every field graded null, unparseable, out of domain or fine (null)."""
    raw = feed(spark, folder, FEED_B)
    return V.field_verdicts(raw, SPEC, RUN.as_of, keep=(id_text(),))


def validated(spark: SparkSession, folder: str, name: str, side: str, duplicates_on: str = V.TYPED) -> DataFrame:
    """One stored feed validated as the given side."""
    return V.validated_feed(feed(spark, folder, name), SPEC, side, RUN.as_of, duplicates_on=duplicates_on)


def first_issue(spark: SparkSession, folder: str) -> DataFrame:
    """Feed B: each row's highest-priority problem and its column, suffixed ``_b``."""
    return validated(spark, folder, FEED_B, "b").select(F.col("raw_id").alias("id_text"), "reason", "reason_column")


def validated_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Feed A: raw text, typed values and first problem of every row."""
    return validated(spark, folder, FEED_A, "a").drop("copies")


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Feed A rows whose typed key occurs on two or more rows, with the number of copies."""
    return V.duplicate_keys(feed(spark, folder, FEED_A), SPEC)


def unusable_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Feed A rows whose key cannot be joined on, with the reason."""
    rows = V.rejected_keys(feed(spark, folder, FEED_A), SPEC, "a", RUN.as_of)
    return rows.select(F.col("raw_id").alias("id_text"), "reason", "reason_column")


def profile_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges and null/unparseable counts of feed A's client, card and merchant ids."""
    raw = feed(spark, folder, FEED_A)
    return V.profile_domains(raw, V.integer_fields(SPEC, include_key=False))


def run_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Feed B's rows stamped with the run's id and load time."""
    from feedmatch.operators.match import run_stamp as stamp
    return stamp(feed(spark, folder, FEED_B).select(id_text()), RUN)
