"""Physical plans stay on the JVM, never form all pairs, and read only the needed columns."""

from feedmatch.operators import match as M
from feedmatch.operators.validate import raw_feed, validated_feed
from feedmatch.plans import reports
from feedmatch.sources.tables import read_table
from feedmatch.spec import CARD_TRANSACTIONS as SPEC
from feedmatch.spec import FIXED_RUN as RUN

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reconciliation_plan_is_jvm_only_and_pruned(spark, small):
    a = raw_feed(read_table(spark, small, "feed_a"), SPEC)
    b = raw_feed(read_table(spark, small, "feed_b"), SPEC)
    out = M.all_outcomes(M.outcomes(validated_feed(a, SPEC, "a", RUN.as_of),
                                    validated_feed(b, SPEC, "b", RUN.as_of), SPEC), SPEC)
    text = plan_text(out)
    assert not any(f in text for f in FORBIDDEN), text
    assert "received_at" not in text and "merchant_city" not in text


def test_reports_aggregate_partially(spark, small):
    text = plan_text(reports.counterparty_risk(spark, small))
    assert "partial_count" in text
    assert "ReadSchema: struct<id:bigint,client_id_a:bigint" in text or "client_id_a" in text


def test_other_jobs_form_no_pairs_and_run_no_python(spark, small):
    from feedmatch.plans import audit, faults, matching, reconcile
    jobs = [matching.fuzzy_orphan_pairs, matching.reconcile_raw_key_duplicates, matching.landing_lag,
            faults.corrupted_feed, faults.expected_outcomes, reconcile.daily_incremental_reconcile,
            reports.dashboard_refresh, reports.monthly_exposure, audit.audit_verdicts]
    for job in jobs:
        text = plan_text(job(spark, small))
        assert not any(f in text for f in FORBIDDEN), (job.__name__, text)
