"""The precedence rules on small feeds built here, one case per rule and boundary."""

from collections import Counter
from decimal import Decimal

import pytest

from feedmatch.operators import match as M
from feedmatch.operators import report as R
from feedmatch.operators.fuzzy import fuzzy_orphan_pairs
from feedmatch.operators.validate import RAW, validated_feed
from feedmatch.spec import CARD_TRANSACTIONS, FIXED_RUN

COLUMNS = "id string, date string, client_id string, card_id string, amount string, merchant_id string"
BASE = {"date": "2020-01-15 12:00:00", "client_id": "10", "card_id": "20", "amount": "$100.00", "merchant_id": "30"}


def row(case, **changes):
    values = {"id": str(case), **BASE, **changes}
    return tuple(values[c] for c in ("id", "date", "client_id", "card_id", "amount", "merchant_id"))


# Made-up side A and side B rows per case, each a change to the base row; an empty list
# means the side has no row.
CASES = {
    1: ([{}], [{}]),
    2: ([{}], [{"date": "2020-01-15 12:01:00"}]),
    3: ([{}], [{"date": "2020-01-15 12:01:01"}]),
    4: ([{}], [{"amount": "$100.01"}]),
    5: ([{}], [{"amount": "$100.02"}]),
    6: ([{}], [{"client_id": "11"}]),
    7: ([{}], [{"card_id": "21"}]),
    8: ([{}], [{"merchant_id": "31"}]),
    9: ([{}], [{"amount": "$105.00", "card_id": "21"}]),
    10: ([{}], [{"amount": "100.00"}]),
    11: ([{"amount": "$-50000.00"}], [{"amount": "$-50000.00"}]),
    12: ([{"date": "2010-01-01 00:00:00", "client_id": "1998", "card_id": "6144", "merchant_id": "100342"}],
         [{"date": "2010-01-01 00:00:00", "client_id": "1998", "card_id": "6144", "merchant_id": "100342"}]),
    13: ([{}], [{"amount": "$100.014"}]),
    14: ([{}], [{"amount": None}]),
    15: ([{}], [{"amount": "-$5.00"}]),
    16: ([{}], [{"date": "15/01/2020 12:00"}]),
    17: ([{}], [{"amount": "$50000.01"}]),
    18: ([{}], [{"date": "2009-12-31 23:59:59"}]),
    19: ([{}], [{"date": "2120-01-15 12:00:00"}]),
    20: ([{}], [{"client_id": "1999", "amount": None}]),
    21: ([{"merchant_id": None}], [{"date": "x"}]),
    22: ([{}], []),
    23: ([], [{}]),
    24: ([{"amount": None}], []),
    25: ([{}, {}], [{}]),
    26: ([{"id": None}, {"id": None}], []),
    27: ([], [{"id": "abc"}]),
    28: ([{"id": "0"}], [{"id": "0"}]),
    29: ([{"id": "029"}], [{"id": "29"}]),
}

# Expected (outcome, reason column or exposure) rows per case.
EXPECTED = {
    1: [("MATCHED", Decimal("0.00"))], 2: [("MATCHED", Decimal("0.00"))], 3: [("DATE_BREAK", Decimal("0.00"))],
    4: [("MATCHED", Decimal("0.01"))], 5: [("AMOUNT_BREAK", Decimal("0.02"))],
    6: [("CLIENT_BREAK", Decimal("0.00"))], 7: [("CARD_BREAK", Decimal("0.00"))],
    8: [("MERCHANT_BREAK", Decimal("0.00"))], 9: [("MULTI_BREAK", Decimal("5.00"))],
    10: [("MATCHED", Decimal("0.00"))], 11: [("MATCHED", Decimal("0.00"))], 12: [("MATCHED", Decimal("0.00"))],
    13: [("MATCHED", Decimal("0.01"))], 14: [("NULL_VALUE", "amount_b")], 15: [("UNPARSEABLE", "amount_b")],
    16: [("UNPARSEABLE", "date_b")], 17: [("OUT_OF_DOMAIN", "amount_b")], 18: [("OUT_OF_DOMAIN", "date_b")],
    19: [("OUT_OF_DOMAIN", "date_b")], 20: [("OUT_OF_DOMAIN", "client_id_b")],
    21: [("NULL_VALUE", "merchant_id_a")], 22: [("MISSING_IN_B", None)], 23: [("MISSING_IN_A", None)],
    24: [("MISSING_IN_B", None)], 25: [("DUPLICATE_ID", "id_a"), ("DUPLICATE_ID", "id_a"), ("MISSING_IN_A", None)],
    26: [("NULL_VALUE", "id_a"), ("NULL_VALUE", "id_a")], 27: [("UNPARSEABLE", "id_b")],
    28: [("OUT_OF_DOMAIN", "id_a"), ("OUT_OF_DOMAIN", "id_b")], 29: [("MATCHED", Decimal("0.00"))],
}


def feeds(spark, cases):
    a = [row(c, **ch) for c in cases for ch in CASES[c][0]]
    b = [row(c, **ch) for c in cases for ch in CASES[c][1]]
    return spark.createDataFrame(a, COLUMNS), spark.createDataFrame(b, COLUMNS)


def outcomes(spark, cases, duplicates_on="typed"):
    a, b = feeds(spark, cases)
    spec = CARD_TRANSACTIONS
    if duplicates_on == "typed":
        return M.feed_outcomes(a, b, spec, FIXED_RUN.as_of)
    return M.outcomes(validated_feed(a, spec, "a", FIXED_RUN.as_of, duplicates_on=duplicates_on),
                      validated_feed(b, spec, "b", FIXED_RUN.as_of, duplicates_on=duplicates_on), spec, duplicates_on)


def case_of(r):
    text = r["raw_id_a"] if r["raw_id_a"] is not None else r["raw_id_b"]
    if text is None:
        return 26
    if text == "0":
        return 28
    return int(text) if text.isdigit() else 27


@pytest.fixture(scope="module")
def all_cases(spark):
    out = outcomes(spark, sorted(CASES))
    pairs = M.reconciled_pairs(out, CARD_TRANSACTIONS, FIXED_RUN)
    quarantine = M.quarantine_rows(out, CARD_TRANSACTIONS, FIXED_RUN)
    return out.collect(), pairs, quarantine


def test_every_case_gets_its_outcome(all_cases):
    rows, pairs, _ = all_cases
    exposure = {r["id"]: abs((r["amount_a"] or 0) - (r["amount_b"] or 0)) for r in pairs.collect()}
    got = Counter()
    for r in rows:
        case = case_of(r)
        detail = exposure[r["id"]] if r["kind"] == "status" else r["reason_column"]
        got[(case, r["outcome"], detail)] += 1
    want = Counter((c, o, d) for c, expected in EXPECTED.items() for o, d in expected)
    assert got == want


def test_totals_and_row_conservation(all_cases):
    rows, pairs, quarantine = all_cases
    assert pairs.count() == 14
    assert quarantine.count() == 19
    statuses = Counter(r["status"] for r in pairs.collect())
    assert statuses["MATCHED"] == 8 and sum(statuses.values()) == 14
    total = R.total_exposure(R.pair_exposure(pairs)).collect()[0]
    assert total["total_exposure_usd"] == Decimal("5.04")
    sides = sum((r["raw_id_a"] is not None or r["raw_date_a"] is not None) + (
        r["raw_id_b"] is not None or r["raw_date_b"] is not None) for r in rows)
    assert sides == 29 + 26


def test_client_risk_of_the_cases(all_cases):
    _, pairs, _ = all_cases
    risk = {r["client_id"]: r for r in R.counterparty_risk(R.pair_exposure(pairs)).collect()}
    assert (risk[10]["total_trades"], risk[10]["matched_trades"], risk[10]["total_breaks"]) == (13, 7, 6)
    assert risk[10]["break_rate_pct"] == 46.15
    assert risk[1998]["matched_trades"] == 1


def test_written_key_variants_are_duplicates_by_default(spark):
    a = spark.createDataFrame([row(30), row("030")], COLUMNS)
    b = spark.createDataFrame([row(30)], COLUMNS)
    spec = CARD_TRANSACTIONS
    out = M.outcomes(validated_feed(a, spec, "a", FIXED_RUN.as_of), validated_feed(b, spec, "b", FIXED_RUN.as_of), spec)
    assert sorted(r["outcome"] for r in out.collect()) == ["DUPLICATE_ID", "DUPLICATE_ID", "MISSING_IN_A"]


def test_raw_duplicate_mode_pairs_every_variant(spark):
    a = spark.createDataFrame([row(30), row("030")], COLUMNS)
    b = spark.createDataFrame([row(30)], COLUMNS)
    spec = CARD_TRANSACTIONS
    out = M.outcomes(validated_feed(a, spec, "a", FIXED_RUN.as_of, duplicates_on=RAW),
                     validated_feed(b, spec, "b", FIXED_RUN.as_of, duplicates_on=RAW), spec, RAW)
    assert sorted(r["outcome"] for r in out.collect()) == ["MATCHED", "MATCHED"]


def test_break_rate_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 0)], "b long, n long")
    got = [r[0] for r in df.select(R.break_rate_pct(df["b"], df["n"])).collect()]
    assert got == [14.38, 33.33, 66.67, None]


def test_break_mix_on_no_pairs_is_six_null_rows(spark):
    empty = spark.createDataFrame([], "reconciliation_status string")
    rows = R.break_type_distribution(empty).collect()
    assert [r["break_type"] for r in rows] == ["Amount Break", "Date Break", "Client Break", "Card Break",
                                              "Merchant Break", "Multi Break"]
    assert all(r["break_count"] is None for r in rows)


def test_a_callers_own_specification_changes_order_tolerances_and_fields(spark):
    from feedmatch.plans.matching import LENIENT_SPEC, reconcile_with_spec
    a = spark.createDataFrame([row(1), row(2), row(3), row(4)], COLUMNS)
    b = spark.createDataFrame([row(1, amount="$100.90", card_id="99"), row(2, date="2020-01-15 12:59:00"),
                               row(3, amount="$102.00", client_id="11"), row(4, amount="$1,000")], COLUMNS)
    got = {r["id"]: (r["outcome"], r["reason_column"]) for r in reconcile_with_spec(a, b, LENIENT_SPEC).collect()}
    assert got == {1: ("MATCHED", None), 2: ("MATCHED", None), 3: ("MULTI_BREAK", None),
                   4: ("UNPARSEABLE", "amount_b")}


def test_audit_without_a_manifest_fails(spark):
    from feedmatch.plans.reconcile import first_manifest_expected
    from feedmatch.sources.manifest import MANIFEST_SCHEMA
    with pytest.raises(ValueError):
        first_manifest_expected(spark.createDataFrame([], MANIFEST_SCHEMA))


def test_results_of_another_specification_are_stored_and_read_back(spark):
    from feedmatch.plans.matching import LENIENT_SPEC
    from feedmatch.plans.reconcile import reconcile
    from feedmatch.session import work_dir
    a = spark.createDataFrame([row(1), row(2)], COLUMNS)
    b = spark.createDataFrame([row(1, amount="$100.50"), row(2, amount="n/a")], COLUMNS)
    stored = reconcile(a, b, work_dir(spark, "lenient"), LENIENT_SPEC, FIXED_RUN)
    pairs, quarantine = stored.read(spark)
    assert pairs.columns[:3] == ["id", "amount_a", "amount_b"]
    assert [r["status"] for r in pairs.collect()] == ["MATCHED"]
    assert [r["reason_column"] for r in quarantine.collect()] == ["amount_b"]



def test_status_changes_between_loads(spark):
    # Made-up stored pairs of three loads; keys 2 and 4 are stored twice in one load.
    rows = [("r1", 1, "MATCHED"), ("r1", 2, "AMOUNT_BREAK"), ("r2", 1, "MATCHED"), ("r2", 2, "MATCHED"),
            ("r2", 2, "MATCHED"), ("r2", 3, "DATE_BREAK"), ("r3", 3, "MATCHED"),
            ("r2", 4, "AMOUNT_BREAK"), ("r2", 4, "DATE_BREAK"), ("r3", 4, "MATCHED")]
    stored = spark.createDataFrame(rows, "run_id string, id long, status string")
    got = {tuple(r[:4]): r["keys"] for r in R.load_status_changes(stored).collect()}
    assert got == {(None, "r1", None, "MATCHED"): 1, (None, "r1", None, "AMOUNT_BREAK"): 1,
                   ("r1", "r2", "AMOUNT_BREAK", "MATCHED"): 1, (None, "r2", None, "DATE_BREAK"): 2,
                   (None, "r2", None, "AMOUNT_BREAK"): 1, ("r2", "r3", "DATE_BREAK", "MATCHED"): 2,
                   ("r2", "r3", "AMOUNT_BREAK", "MATCHED"): 1}


def test_pairs_by_hand(spark):
    """Every report on pairs, over three made-up pairs and two orphans whose keys differ."""
    a = [row(1), row(2), row(3, amount=None), row(4, client_id="7")]
    b = [row(1, date="2020-01-15 12:02:00", amount="$100.50"), row(2, card_id="21"), row(3, merchant_id="x"), row(5, client_id="7")]
    spec = CARD_TRANSACTIONS
    valid = [validated_feed(spark.createDataFrame(x, COLUMNS), spec, s, FIXED_RUN.as_of) for s, x in zip("ab", (a, b))]
    pairs = M.match_feeds(*valid, spec).cache()
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(M.pair_issues(pairs, spec)) == [(3, "NULL_VALUE", "amount_a")]
    assert rows(M.break_status(pairs, spec)) == [(1, "MULTI_BREAK", 2), (2, "CARD_BREAK", 1)]
    assert rows(M.orphans(pairs, spec)) == [(4, "4", "MISSING_IN_B"), (5, "5", "MISSING_IN_A")]
    gaps = M.tolerance_breaks(pairs, spec, "date", "gap", "broken", "bigint").select("id", "gap", "broken")
    assert rows(gaps) == [(1, 120, True), (2, 0, False), (3, 0, False)]
    flags = M.identity_breaks(pairs, spec, {"card_id": "card", "merchant_id": "merchant"})
    assert {tuple(r) for r in flags.collect()} == {(1, False, False), (2, True, False), (3, False, None)}
    assert [tuple(r)[:3] for r in fuzzy_orphan_pairs(pairs, spec).collect()] == [(4, 5, 0)]
    pairs.unpersist()
