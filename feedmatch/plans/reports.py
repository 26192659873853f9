"""Reporting jobs over the stored ``reconciled`` and ``quarantine`` tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.operators import report as R
from feedmatch.session import configure
from feedmatch.sources.tables import QUARANTINE, RECONCILED, read_table, table_path


def facts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored pairs with their exposure."""
    configure(spark)
    return R.pair_exposure(read_table(spark, folder, RECONCILED))


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The stored quarantine rows."""
    configure(spark)
    return read_table(spark, folder, QUARANTINE)


def pair_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored pair with its exposure, the absolute amount gap."""
    return facts(spark, folder)


def quarantine_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored quarantine rows with raw date, client and amount, reason and column."""
    return R.quarantine_exceptions(quarantine(spark, folder))


def counterparty_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: trades, matches, breaks, break rate, exposure and per-type break counts."""
    return R.counterparty_risk(facts(spark, folder))


def merchant_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The counterparty-risk figures per merchant."""
    return R.merchant_risk(facts(spark, folder))


def break_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Six rows: the number of stored pairs per break type."""
    return R.break_type_distribution(facts(spark, folder))


def total_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """The headline figure: the sum of all stored pairs' amount gaps, and the pair count."""
    return R.total_exposure(facts(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stored quarantine rows per reason and column."""
    return R.quarantine_summary(quarantine(spark, folder))


def top_exposure_clients(spark: SparkSession, folder: str) -> DataFrame:
    """The ten clients with most exposure, ranked."""
    return R.top_exposure(R.counterparty_risk(facts(spark, folder)))


def monthly_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs, breaks and exposure per month of side A's transaction time."""
    return R.monthly_exposure(facts(spark, folder))


def load_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keys moving between statuses from one stored load to the next: breaks resolved or opened."""
    configure(spark)
    return R.load_status_changes(read_table(spark, folder, RECONCILED))


def dashboard(facts_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """The dashboard's four panels as rows of ``panel, label, rank, value``."""
    value = "decimal(23,2)"
    total = R.total_exposure(facts_df).select(
        F.lit("total_exposure").alias("panel"), F.lit("all").alias("label"), F.lit(None).cast("int").alias("rank"),
        F.col("total_exposure_usd").cast(value).alias("value"))
    top = R.top_exposure(R.counterparty_risk(facts_df)).select(
        F.lit("top_clients").alias("panel"), F.col("client_id").cast("string").alias("label"), "rank",
        F.col("total_exposure_usd").cast(value).alias("value"))
    mix = R.break_type_distribution(facts_df).select(
        F.lit("break_types").alias("panel"), F.col("break_type").alias("label"), F.lit(None).cast("int").alias("rank"),
        F.col("break_count").cast(value).alias("value"))
    summary = R.quarantine_summary(quarantine_df).select(
        F.lit("quarantine").alias("panel"),
        F.when(F.col("reason_column").isNull(), F.col("reason"))
         .otherwise(F.concat(F.col("reason"), F.lit("/"), F.col("reason_column"))).alias("label"),
        F.lit(None).cast("int").alias("rank"), F.col("rows").cast(value).alias("value"))
    return total.unionByName(top).unionByName(mix).unionByName(summary)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Total exposure, top ten clients, break-type mix and quarantine summary, as one table."""
    return dashboard(facts(spark, folder), quarantine(spark, folder))


# The reporting views, in dependency order. Each is defined in SQL over the named base
# tables, so it is re-planned on every query and follows later changes to the stored files.
VIEW_SQL = (
    ("fct_daily_reconciliation", """
SELECT id AS trade_id, date_a, date_b, client_id_a, client_id_b, card_id_a, card_id_b, amount_a, amount_b,
       CAST(abs(coalesce(amount_a, 0) - coalesce(amount_b, 0)) AS DECIMAL(13,2)) AS break_amount_usd,
       merchant_id_a, merchant_id_b, status AS reconciliation_status, run_id, loaded_at
FROM {reconciled}"""),
    ("fct_quarantine_exceptions", """
SELECT id AS raw_trade_id, date_a, date_b, client_id_a, client_id_b, amount_a, amount_b,
       reason AS quarantine_reason, reason_column, run_id, loaded_at
FROM {quarantine}"""),
    ("dim_counterparty_risk", f"""
WITH counted AS (
  SELECT ifnull(client_id_a, client_id_b) AS client_id, reconciliation_status AS status, count(*) AS pairs, sum(break_amount_usd) AS at_stake
  FROM fct_daily_reconciliation GROUP BY ALL),
clients AS (
  SELECT client_id, map_from_entries(collect_list((status, pairs))) AS of_status, sum(pairs) AS total_trades, sum(at_stake) AS total_exposure_usd
  FROM counted GROUP BY client_id)
SELECT client_id, total_trades, ifnull(of_status['MATCHED'], 0) AS matched_trades, total_trades - matched_trades AS total_breaks,
       CAST((total_breaks * 20000 + total_trades) div (2 * total_trades) AS DOUBLE) / 100 AS break_rate_pct,
       CAST(total_exposure_usd AS DECIMAL(23,2)) AS total_exposure_usd,
       {", ".join(f"ifnull(of_status['{code}'], 0) AS {column}" for code, _, column in R.BREAK_TYPES)}
FROM clients"""),
    ("v_break_type_distribution", f"""
SELECT inline(array({", ".join(f"struct('{label}' AS break_type, sum({column}) AS break_count)" for _, label, column in R.BREAK_TYPES)}))
FROM dim_counterparty_risk"""),
)


def register_reporting_views(spark: SparkSession, reconciled: str = "reconciled",
                             quarantine: str = "quarantine") -> list[str]:
    """Creates or replaces the four reporting views over two named tables or views."""
    names = []
    for name, sql in VIEW_SQL:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql.format(reconciled=reconciled, quarantine=quarantine)}")
        names.append(name)
    return names


def reporting_views(spark: SparkSession, folder: str) -> DataFrame:
    """Registers the stored tables and the four reporting views; returns each view's row count.

    Every view, the two base views included, is kept as SQL text and resolved again on
    each query, so the views see files written after they were registered.
    """
    configure(spark)
    for name in (RECONCILED, QUARANTINE):
        path = table_path(folder, name).replace("`", "``")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.`{path}`")
    names = register_reporting_views(spark)
    counts = [spark.table(n).select(F.lit(n).alias("view_name"), F.count(F.lit(1)).alias("row_count"))
              for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
