"""Monthly publication, statements, reprocessing and trades, on small made-up tables."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from feedmatch.plans.trades import CONFIRM_NAMES, TRADES, instrument_risk
from feedmatch.operators import match as M
from feedmatch.operators.validate import raw_feed
from feedmatch.spec import FIXED_RUN as RUN
from tests.test_result_checks import pair


def held(spark, *names):
    return [Counter(spark.table(n).collect()) for n in names]


def test_trades_are_compared_under_both_feeds_names(spark):
    book = [("1", "2024-01-15 12:00:00", "ABC", "100", "2.50"), ("2", "2024-01-15 12:00:00", "ABC", "100", "2.50"),
            ("3", "2024-01-15 12:00:00", "abc", "100", "2.50"), ("4", "2024-01-15 12:00:00", "XYZ", "10", "1.00"), ("5", None, "XYZ", "10", "1.00")]
    confirms = [("01", "ABC", "2.55", "100", "2024-01-15 12:05:00"), ("2", "ABC", "2.56", "100", "2024-01-15 12:00:00"),
                ("3", "ABC", "2.50", "100", "2024-01-15 12:00:00"), ("4", "XYZ", "1.00", "30", "2024-01-15 12:05:01"), ("5", "XYZ", "1.00", "10", "x")]
    out = M.feed_outcomes(raw_feed(spark.createDataFrame(book, ", ".join(f"{c} string" for c in TRADES.columns)), TRADES),
                          raw_feed(spark.createDataFrame(confirms, "ref string, symbol string, px string, qty string, exec_time string"), TRADES, names=CONFIRM_NAMES),
                          TRADES, RUN.as_of)
    assert {r.id: r.outcome for r in out.collect()} == {1: "MATCHED", 2: "PRICE_BREAK", 3: "INSTRUMENT_BREAK", 4: "MULTI_BREAK", 5: "NULL_VALUE"}
    risk = {r.instrument: r for r in instrument_risk(M.reconciled_pairs(out, TRADES, RUN)).collect()}
    assert (risk["ABC"].total_trades, risk["ABC"].break_rate_pct, risk["ABC"].total_exposure, risk["ABC"].price_breaks) == (2, 50.0, Decimal("11.00"), 1)
    assert (risk["XYZ"].multi_breaks, risk["XYZ"].time_breaks, risk["XYZ"].total_exposure) == (1, 0, Decimal("20.00")) and len(risk) == 3
