"""Fault injection: stable draws, the catalogue's shares, and a closed loop on a clean feed."""

from collections import Counter

from pyspark.sql import functions as F

from feedmatch.functions.draws import uniform_draw
from feedmatch.operators import faults as X
from feedmatch.plans.reconcile import closed_loop
from feedmatch.session import work_dir
from tests.test_properties import clean_feed


def test_draw_test_vector(spark):
    df = spark.createDataFrame([("1",), (None,)], "id string")
    got = [r[0] for r in df.select(uniform_draw(F.col("id"), 7, "u")).collect()]
    assert got == [2077730621, None]


def test_fault_ranges_follow_the_catalogue(spark):
    plan = X.FaultPlan()
    df = spark.createDataFrame([(c,) for c in (0, 499, 500, 899, 2500, 7677, 74991, 74992, 99999)], "u long")
    got = [r["fault"] for r in X.assign_faults(df, plan).collect()]
    assert got == ["id_shift", "id_shift", "null_date", "null_date", "date_jitter", "date_jitter",
                   "merchant_out_of_range", "none", "none"]


def test_leap_day_moves_to_the_day_before(spark):
    plan = X.FaultPlan()
    df = spark.createDataFrame([("2000-02-29 10:00:00", "date_future", 0, 0),
                                ("2024-02-29 10:00:00", "date_future", 0, 0),
                                ("2024-03-01 00:00:30", "date_jitter", 58, 0),
                                ("bad", "date_shift", 5, 0)], "date string, fault string, m long, s long")
    got = [r[0] for r in df.select(X.date_after(plan)).collect()]
    assert got == ["2100-02-28 10:00:00", "2124-02-28 10:00:00", "2024-02-29 23:59:31", "bad"]


def test_amount_faults_keep_two_decimals_and_the_sign_after_the_symbol(spark):
    plan = X.FaultPlan()
    df = spark.createDataFrame([("$0.00", "amount_rounding", 0, 0), ("$-5.00", "amount_change", 9900, 3000000000),
                                ("n/a", "amount_malformed", 0, 0), ("n/a", "amount_change", 0, 0)],
                               "amount string, fault string, m long, s long")
    got = [r[0] for r in df.select(X.amount_after(plan)).collect()]
    assert got == ["$-0.01", "$95.00", "#VALUE!", "n/a"]


def test_same_seed_same_feed_on_any_partitioning(spark):
    plan = X.FaultPlan(seed=11)
    a = clean_feed(spark, 300)
    one = X.corrupted_feed(X.assign_faults(X.row_draws(a.repartition(1), plan), plan), plan).collect()
    many = X.corrupted_feed(X.assign_faults(X.row_draws(a.repartition(9), plan), plan), plan).collect()
    assert Counter(one) == Counter(many)


def test_closed_loop_on_a_clean_feed_has_no_mismatch(spark):
    for seed in (1, 7, 42):
        a = clean_feed(spark, 3000)
        plan = X.FaultPlan(seed=seed)
        misses = closed_loop(a, work_dir(spark, "loop"), plan).collect()
        assert misses == [], misses[:5]


def test_expected_counts_sum_to_rows_plus_moved_keys(spark):
    plan = X.FaultPlan()
    labelled = X.assign_faults(X.row_draws(clean_feed(spark, 2000), plan), plan)
    counts = X.fault_counts(labelled)
    by_fault = {r["fault"]: r["rows"] for r in counts.collect()}
    expected = {r["label"]: r["rows"] for r in X.expected_outcomes(counts, plan).collect()}
    assert sum(by_fault.values()) == 2000
    assert sum(expected.values()) == 2000 + by_fault.get("id_shift", 0)
    assert abs(by_fault["none"] / 2000 - 0.25) < 0.05


def test_spread_plans_keep_group_totals_and_depend_only_on_the_seed():
    one, again, other = X.FaultPlan.spread(5), X.FaultPlan.spread(5), X.FaultPlan.spread(6)
    assert one == again and one.widths != other.widths
    widths = dict(one.widths)
    for total, names in X.CARD_FAULT_GROUPS:
        assert sum(widths[n] for n in names) == total
    assert [n for n, _ in one.widths] == [n for n, _ in X.CARD_FAULT_WIDTHS]


def test_closed_loop_with_a_spread_plan_has_no_mismatch(spark):
    misses = closed_loop(clean_feed(spark, 2000), work_dir(spark, "loop"), X.FaultPlan.spread(99)).collect()
    assert misses == []


def test_leap_days_and_the_largest_id(spark):
    # Made-up rows: a leap day sent 100 years ahead, and an id at the end of its type.
    plan = X.FaultPlan(seed=1)
    df = spark.createDataFrame([("date_future", "2024-02-29 01:02:03", "5"), ("client_change", "x", str(2 ** 63 - 1))],
                               "fault string, date string, client_id string").selectExpr("*", "7L AS m", "0L AS s")
    date, client = df.select(X.date_after(plan), X.entity_after(plan, "client_id", "client")).collect()
    assert date[0] == "2124-02-28 01:02:03" and client[1] == str((2 ** 63 - 1 + 1 + 7) % 1999)
