"""Continuous reconciliation: late partners, late duplicates and a restart between runs."""

import os
import time
from collections import Counter
from datetime import datetime

from feedmatch.operators import match as M
from feedmatch.operators.validate import validated_feed
from feedmatch.session import work_dir
from feedmatch.spec import CARD_TRANSACTIONS as SPEC
from feedmatch.spec import FIXED_RUN as RUN
from feedmatch.streaming import daily
from feedmatch.streaming import reconcile as S
from feedmatch.streaming.standing import StandingTables, reconcile_batch, standing_counts

SCHEMA = "id string, date string, client_id string, card_id string, amount string, merchant_id string, " \
         "received_at timestamp"


def row(key, day, **changes):
    values = {"id": key, "date": "2024-01-15 12:00:00", "client_id": "10", "card_id": "20", "amount": "$100.00",
              "merchant_id": "30", **changes}
    return (*[values[c] for c in SPEC.columns], datetime(2024, 1, day))


# Made-up landings: day 1 opens orphans, day 2 brings late partners and a late copy of key 3,
# day 3 brings a row with no key and one more copy of key 3.
LANDINGS = {
    "a": [[row("1", 1), row("2", 1), row("3", 1), row("6", 1, amount="$1.00")],
          [row("3", 2), row("5", 2, date="15/01/2024 12:00")],
          [row("03", 3)]],
    "b": [[row("1", 1), row("6", 1, amount="$1.50")],
          [row("2", 2, client_id="11"), row("3", 2), row("5", 2)],
          [row(None, 3), row("7", 3)]],
}


def land(spark, root, side, day):
    path = os.path.join(root, f"landing_{side}")
    spark.createDataFrame(LANDINGS[side][day], SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return path


def batch_outcomes(spark, days):
    rows = {s: spark.createDataFrame([r for d in days for r in LANDINGS[s][d]], SCHEMA) for s in "ab"}
    out = M.outcomes(validated_feed(rows["a"], SPEC, "a", RUN.as_of), validated_feed(rows["b"], SPEC, "b", RUN.as_of),
                     SPEC)
    return Counter(M.all_outcomes(out, SPEC).collect())


def test_stream_ends_with_the_batch_outcomes_across_a_restart(spark):
    root = work_dir(spark, "stream-test")
    tables = StandingTables("stream_test").create(spark, os.path.join(root, "tables"), SPEC)
    paths = {s: land(spark, root, s, 0) for s in "ab"}
    read = lambda: S.run_until_read(spark, paths["a"], paths["b"], os.path.join(root, "progress"), tables, SPEC, RUN)
    standing = lambda: Counter(S.standing_outcomes(spark, tables, SPEC).collect())
    read()
    first = standing()
    assert first == batch_outcomes(spark, [0])
    assert Counter(r["outcome"] for r in first.elements())["MISSING_IN_B"] == 2

    for day in (1, 2):
        for s in "ab":
            land(spark, root, s, day)
    read()
    final = standing()
    assert final == batch_outcomes(spark, [0, 1, 2])
    batch_a = spark.createDataFrame([r for d in range(3) for r in LANDINGS["a"][d]], SCHEMA)
    batch_b = spark.createDataFrame([r for d in range(3) for r in LANDINGS["b"][d]], SCHEMA)
    out = M.outcomes(validated_feed(batch_a, SPEC, "a", RUN.as_of), validated_feed(batch_b, SPEC, "b", RUN.as_of), SPEC)
    assert Counter(spark.table(tables.pairs).collect()) == Counter(M.reconciled_pairs(out, SPEC, RUN).collect())
    assert Counter(spark.table(tables.quarantine).collect()) == Counter(M.quarantine_rows(out, SPEC, RUN).collect())
    counts = {r["outcome"]: r["rows"] for r in standing_counts(spark, tables).collect()}
    assert counts == dict(Counter(r["outcome"] for r in final.elements()))
    assert counts["DUPLICATE_ID"] == 3

    read()
    assert standing() == final


def test_a_running_stream_keeps_both_tables_up_to_date(spark):
    root = work_dir(spark, "running-test")
    tables = StandingTables("running_test").create(spark, os.path.join(root, "tables"), SPEC)
    paths = {s: land(spark, root, s, 0) for s in "ab"}
    query = S.start(spark, paths["a"], paths["b"], os.path.join(root, "progress"), tables, SPEC, RUN, available_now=False, interval="1 second")
    try:
        for days in ([0], [0, 1]):
            if len(days) > 1:
                for s in "ab":
                    land(spark, root, s, 1)
            want = Counter(r["outcome"] for r in batch_outcomes(spark, days).elements())
            held = None
            for _ in range(120):
                held = Counter(r["status"] for r in spark.table(tables.pairs).collect()) + Counter(r["reason"] for r in spark.table(tables.quarantine).collect())
                if held == want:
                    break
                time.sleep(0.5)
            assert held == want
    finally:
        query.stop()


def test_a_small_batch_judges_only_the_keys_that_it_holds(spark, monkeypatch):
    tables = StandingTables("few_test").create(spark, work_dir(spark, "few-test"), SPEC)
    landed = lambda day: {s: spark.createDataFrame(LANDINGS[s][day], SCHEMA) for s in "ab"}
    reconcile_batch(landed(0), "day-0", tables, SPEC, RUN)
    judge, judged = M.feed_outcomes, set()

    def seen(a, b, *rest):
        judged.update(r["id"] for r in a.select("id").union(b.select("id")).collect())
        return judge(a, b, *rest)

    monkeypatch.setattr(M, "feed_outcomes", seen)
    reconcile_batch(landed(1), "day-1", tables, SPEC, RUN)
    assert judged == {"2", "3", "5"}
    assert Counter(S.standing_outcomes(spark, tables, SPEC).collect()) == batch_outcomes(spark, [0, 1])


def test_daily_counts_follow_late_partners(spark):
    rows = {s: spark.createDataFrame([r for d in LANDINGS[s] for r in d], SCHEMA) for s in "ab"}
    changes = daily.daily_changes(rows["a"], rows["b"], SPEC, RUN).collect()
    by_day = {(r["landing_day"].day, r["outcome"]): r["rows"] for r in changes}
    assert by_day[(1, "MISSING_IN_B")] == 2
    assert by_day[(2, "MISSING_IN_B")] == 0
    final = {}
    for r in sorted(changes, key=lambda r: r["landing_day"]):
        final[r["outcome"]] = r["rows"]
    want = Counter(r["outcome"] for r in batch_outcomes(spark, [0, 1, 2]).elements())
    assert {k: v for k, v in final.items() if v} == dict(want)


def test_daily_counts_end_at_the_batch_counts_on_stored_feeds(spark, data_root):
    from feedmatch.plans import matching, reconcile
    folder = f"{data_root}/odd"
    last = {}
    for r in sorted(reconcile.daily_incremental_reconcile(spark, folder).collect(), key=lambda r: r["landing_day"]):
        last[r["outcome"]] = r["rows"]
    batch = Counter(r["outcome"] for r in matching.all_outcomes(spark, folder).collect())
    assert {k: v for k, v in last.items() if v} == dict(batch)
