"""Reports over stored results: exposure, counterparty risk, break mix and quarantine summary.

All reports read the stored tables as they are, so every load and every repeated row
counts. Exposure is the absolute gap between the two amounts of a pair, a missing
amount counting as zero; a ``MATCHED`` pair one cent apart still adds 0.01. Groupings
use partial aggregation, so a client holding a tenth of all rows costs one partial row
per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedmatch.spec import MATCHED

# Break statuses and the names the break-mix chart shows for them, in chart order.
BREAK_TYPES = (
    ("AMOUNT_BREAK", "Amount Break", "amount_breaks"),
    ("DATE_BREAK", "Date Break", "date_breaks"),
    ("CLIENT_BREAK", "Client Break", "client_breaks"),
    ("CARD_BREAK", "Card Break", "card_breaks"),
    ("MERCHANT_BREAK", "Merchant Break", "merchant_breaks"),
    ("MULTI_BREAK", "Multi Break", "multi_breaks"),
)

EXPOSURE_TYPE = "decimal(13,2)"


def exposure(amount_a: Column, amount_b: Column) -> Column:
    """``|a - b|`` with a missing amount taken as zero."""
    zero = F.lit(0).cast("decimal(12,2)")
    return F.abs(F.coalesce(amount_a, zero) - F.coalesce(amount_b, zero)).cast(EXPOSURE_TYPE)


def pair_exposure(reconciled: DataFrame) -> DataFrame:
    """Every stored pair with ``break_amount_usd``; key and status renamed for reporting."""
    return reconciled.select(
        F.col("id").alias("trade_id"), "date_a", "date_b", "client_id_a", "client_id_b", "card_id_a",
        "card_id_b", "amount_a", "amount_b", exposure(F.col("amount_a"), F.col("amount_b")).alias("break_amount_usd"),
        "merchant_id_a", "merchant_id_b", F.col("status").alias("reconciliation_status"), "run_id", "loaded_at")


def quarantine_exceptions(quarantine: DataFrame) -> DataFrame:
    """Stored quarantine rows with raw date, client and amount; card and merchant are not carried."""
    return quarantine.select(
        F.col("id").alias("raw_trade_id"), "date_a", "date_b", "client_id_a", "client_id_b", "amount_a",
        "amount_b", F.col("reason").alias("quarantine_reason"), "reason_column", "run_id", "loaded_at")


def break_rate_pct(breaks: Column, trades: Column) -> Column:
    """``100 * breaks / trades`` rounded half up to hundredths, exactly; null when there are no trades.

    Integer arithmetic keeps the rounding exact: 23 of 160 gives 14.38.
    """
    return F.when(trades > 0, _int_div(breaks * F.lit(20000) + trades, trades * F.lit(2)) / F.lit(100.0))


def _int_div(n: Column, d: Column) -> Column:
    return F.try_divide(n - F.pmod(n, d), d).cast("bigint")


def risk(facts: DataFrame, by: Column, name: str) -> DataFrame:
    """Trades, matches, breaks, break rate, exposure and per-type break counts per group."""
    status = F.col("reconciliation_status")
    grouped = facts.groupBy(by.alias(name)).agg(
        F.count("trade_id").alias("total_trades"),
        F.count_if(status == MATCHED).alias("matched_trades"),
        F.count_if(status != MATCHED).alias("total_breaks"),
        F.sum("break_amount_usd").alias("total_exposure_usd"),
        *[F.count_if(status == code).alias(column) for code, _, column in BREAK_TYPES],
    )
    return grouped.select(name, "total_trades", "matched_trades", "total_breaks",
                          break_rate_pct(F.col("total_breaks"), F.col("total_trades")).alias("break_rate_pct"),
                          "total_exposure_usd", *[column for _, _, column in BREAK_TYPES])


def counterparty_risk(facts: DataFrame) -> DataFrame:
    """Risk per client: side A's client, else side B's; a ``CLIENT_BREAK`` counts under A's client."""
    return risk(facts, F.coalesce(F.col("client_id_a"), F.col("client_id_b")), "client_id")


def merchant_risk(facts: DataFrame) -> DataFrame:
    """Risk per merchant: side A's merchant, else side B's."""
    return risk(facts, F.coalesce(F.col("merchant_id_a"), F.col("merchant_id_b")), "merchant_id")


def break_type_distribution(facts: DataFrame) -> DataFrame:
    """Six rows of ``break_type, break_count``; the counts are null when there are no pairs.

    One global aggregate, then the six sums turned into rows.
    """
    status = F.col("reconciliation_status")
    sums = facts.agg(*[F.sum(F.when(status == code, 1).otherwise(0)).cast("bigint").alias(column)
                       for code, _, column in BREAK_TYPES])
    rows = F.array(*[F.struct(F.lit(label).alias("break_type"), F.col(column).alias("break_count"))
                     for _, label, column in BREAK_TYPES])
    return sums.select(F.inline(rows))


def total_exposure(facts: DataFrame) -> DataFrame:
    """One row: the sum of every pair's exposure (null with no pairs) and the number of pairs."""
    return facts.agg(F.sum("break_amount_usd").alias("total_exposure_usd"), F.count(F.lit(1)).alias("pairs"))


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Stored quarantine rows counted per reason and column; nulls form their own groups."""
    return quarantine.groupBy("reason", "reason_column").agg(F.count(F.lit(1)).alias("rows"))


def top_exposure(risk_rows: DataFrame, name: str = "client_id", k: int = 10) -> DataFrame:
    """The ``k`` groups with most exposure, ties to the lower id, the null group last among equals.

    The ordering keeps ``k`` rows per task before one small final sort, so no task sees
    more than ``k`` rows per input partition.
    """
    order = [F.col("total_exposure_usd").desc_nulls_last(), F.col(name).asc_nulls_last()]
    top = risk_rows.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", name, "total_exposure_usd")


def monthly_exposure(facts: DataFrame) -> DataFrame:
    """Pairs, breaks and exposure per UTC calendar month of side A's transaction time."""
    status = F.col("reconciliation_status")
    return facts.groupBy(F.date_trunc("month", F.col("date_a")).alias("month")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(status != MATCHED).alias("breaks"),
        F.sum("break_amount_usd").alias("exposure"),
    )


def load_status_changes(reconciled: DataFrame) -> DataFrame:
    """Keys moving between statuses from one stored load to the next load that holds them.

    A key's distinct statuses in a load are compared with those in the load before it that
    holds the key: one that is new there came from each one that is gone. Keys that kept their
    statuses are left out. In a key's first load there is nothing to compare, so the previous
    load and status are null. The window holds one key's loads, whatever the number of rows.
    """
    loads = reconciled.groupBy("id", "run_id").agg(F.collect_set("status").alias("now"))
    order = Window.partitionBy("id").orderBy("run_id")
    steps = loads.select("run_id", "now", F.lag("run_id").over(order).alias("previous_run_id"),
                         F.lag("now").over(order).alias("before"))
    gone = F.when(F.col("before").isNull(), F.array(F.lit(None).cast("string"))).when(
        F.size(F.array_except("before", "now")) > 0, F.array_except("before", "now")).otherwise(F.col("before"))
    new = F.when(F.col("before").isNull(), F.col("now")).when(
        F.size(F.array_except("now", "before")) > 0, F.array_except("now", "before")).otherwise(F.col("now"))
    changed = steps.where(F.col("before").isNull() | (F.array_sort("before") != F.array_sort("now")))
    moves = (changed.select("previous_run_id", "run_id", F.explode(gone).alias("from_status"), new.alias("to"))
             .select("previous_run_id", "run_id", "from_status", F.explode("to").alias("to_status")))
    return moves.groupBy("previous_run_id", "run_id", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("keys"))
