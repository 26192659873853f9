"""Reconciling a desk's security trades with the broker's confirmations, whose columns differ."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.operators import match as M
from feedmatch.operators.report import break_rate_pct
from feedmatch.operators.validate import raw_feed
from feedmatch.session import configure, work_dir
from feedmatch.sources.published import replace_tables, result_table_layout
from feedmatch.sources.results import pair_layout, quarantine_layout
from feedmatch.sources.tables import TRADE_BOOK, TRADE_CONFIRMS, read_table
from feedmatch.spec import FIXED_RUN, INTEGER, MATCHED, MONEY, MULTI_BREAK, TEXT, TIMESTAMP, FeedSpec, FieldSpec

#: Trades agree up to five minutes and five cents apart. Instruments and quantities must be equal.
TRADES = FeedSpec(
    key=FieldSpec("trade_no", INTEGER, low=1),
    fields=(
        FieldSpec("executed", TIMESTAMP, tolerance=300, break_label="TIME_BREAK"),
        FieldSpec("instrument", TEXT, break_label="INSTRUMENT_BREAK"),
        FieldSpec("quantity", INTEGER, low=1, break_label="QUANTITY_BREAK"),
        FieldSpec("price", MONEY, low=Decimal(0), tolerance=Decimal("0.05"), break_label="PRICE_BREAK", symbol=""),
    ),
)
#: What the broker calls the desk's columns.
CONFIRM_NAMES = {"trade_no": "ref", "executed": "exec_time", "instrument": "symbol", "quantity": "qty", "price": "px"}


def instrument_risk(pairs: DataFrame) -> DataFrame:
    """Per instrument of the desk: its pairs, breaks by kind, and the difference in money traded."""
    value = lambda s: F.col(f"quantity_{s}").cast("decimal(15,0)") * F.col(f"price_{s}")
    breaks = {f"{f.break_label.removesuffix('_BREAK').lower()}_breaks": f.break_label for f in TRADES.fields}
    counted = pairs.groupBy(F.col("instrument_a").alias("instrument")).agg(
        F.count(F.lit(1)).alias("total_trades"), F.count_if(F.col("status") == MATCHED).alias("matched_trades"),
        F.count_if(F.col("status") != MATCHED).alias("total_breaks"), F.sum(F.abs(value("a") - value("b"))).cast("decimal(28,2)").alias("total_exposure"),
        *[F.count_if(F.col("status") == label).alias(name) for name, label in (breaks | {"multi_breaks": MULTI_BREAK}).items()])
    return counted.select("instrument", "total_trades", "matched_trades", "total_breaks",
                          break_rate_pct(F.col("total_breaks"), F.col("total_trades")).alias("break_rate_pct"), "total_exposure", *breaks, "multi_breaks")


def publish_trades(spark: SparkSession, folder: str, pairs_table: str = "trade_pairs",
                   quarantine_table: str = "trade_quarantine") -> DataFrame:
    """Reconciles the stored trades, replaces both published tables, and reports the risk per instrument from them."""
    configure(spark)
    root = work_dir(spark, "trades")
    result_table_layout(spark, pairs_table, pair_layout(TRADES), os.path.join(root, "pairs"), month_of="executed_a")
    result_table_layout(spark, quarantine_table, quarantine_layout(TRADES), os.path.join(root, "quarantine"))
    out = M.feed_outcomes(raw_feed(read_table(spark, folder, TRADE_BOOK), TRADES),
                          raw_feed(read_table(spark, folder, TRADE_CONFIRMS), TRADES, names=CONFIRM_NAMES), TRADES, FIXED_RUN.as_of)
    out.write.parquet(os.path.join(root, "outcomes"))
    out = spark.read.parquet(os.path.join(root, "outcomes"))
    replace_tables({pairs_table: M.reconciled_pairs(out, TRADES, FIXED_RUN), quarantine_table: M.quarantine_rows(out, TRADES, FIXED_RUN)})
    return instrument_risk(spark.table(pairs_table))
