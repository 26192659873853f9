"""Sources and sinks keep every value, and every failure path fails loudly without side effects."""

import glob
import os
from collections import Counter
from datetime import datetime

import pytest

from feedmatch.operators import audit as A
from feedmatch.plans.reconcile import audited_publish
from feedmatch.session import work_dir
from feedmatch.sources.feeds import csv_feed_scan, csv_feed_sink
from feedmatch.sources.manifest import read_manifests
from feedmatch.sources.results import PAIR_LAYOUT, QUARANTINE_LAYOUT, parquet_result_scan, parquet_result_sink
from tests.test_properties import clean_feed

COLUMNS = ["id", "date", "client_id", "card_id", "amount", "merchant_id"]
# Made-up cells that a CSV round trip could damage: spaces, quotes, commas, line breaks, empties.
ODD = [(" 7 ", 'a "quoted", value', "line\nbreak", "", None, "trailing  "),
       ("007", "$1,234.56", "back\\slash", "  ", "#VALUE!", "x")]


def test_csv_round_trip_keeps_text_and_overwrites(spark):
    df = spark.createDataFrame(ODD, ", ".join(f"{c} string" for c in COLUMNS))
    target = os.path.join(work_dir(spark, "csv"), "feed")
    csv_feed_sink(df, target, COLUMNS)
    csv_feed_sink(df, target, COLUMNS)
    back = sorted(csv_feed_scan(spark, target, COLUMNS).collect(), key=lambda r: r["id"])
    want = sorted([tuple(None if v == "" else v for v in r) for r in ODD], key=lambda r: r[0])
    assert [tuple(r) for r in back] == want


def test_csv_scan_picks_columns_by_name_and_rejects_a_missing_one(spark):
    df = spark.createDataFrame(ODD, ", ".join(f"{c} string" for c in COLUMNS))
    target = os.path.join(work_dir(spark, "csv"), "feed")
    csv_feed_sink(df, target, list(reversed(COLUMNS)))
    assert csv_feed_scan(spark, target, COLUMNS).columns == COLUMNS
    with pytest.raises(ValueError):
        csv_feed_scan(spark, target, COLUMNS + ["received_at"])


def test_each_csv_file_is_read_under_its_own_header(spark):
    df = spark.createDataFrame(ODD, ", ".join(f"{c} string" for c in COLUMNS))
    target = os.path.join(work_dir(spark, "csv"), "feed")
    for i, columns in enumerate((COLUMNS, COLUMNS[::-1], [*COLUMNS[3:], *COLUMNS[:3]])):
        csv_feed_sink(df, f"{target}/{i}", columns)
    back = csv_feed_scan(spark, f"{target}/*", COLUMNS)
    assert Counter(back.collect()) == Counter(3 * csv_feed_scan(spark, f"{target}/0", COLUMNS).collect())
    csv_feed_sink(df, f"{target}/3", COLUMNS[1:])
    with pytest.raises(ValueError, match="lacks columns"):
        csv_feed_scan(spark, f"{target}/*", COLUMNS)


def test_parquet_sink_single_file_and_layout_check(spark, small):
    rows = spark.read.parquet(f"{small}/reconciled.parquet")
    target = os.path.join(work_dir(spark, "pq"), "reconciled")
    parquet_result_sink(rows, target, single_file=True)
    assert len(glob.glob(os.path.join(target, "*.parquet"))) == 1
    assert parquet_result_scan(spark, target, PAIR_LAYOUT).count() == rows.count()
    with pytest.raises(ValueError):
        parquet_result_scan(spark, target, QUARANTINE_LAYOUT)


def test_missing_manifest_is_an_error(spark):
    with pytest.raises(Exception):
        read_manifests(spark, os.path.join(work_dir(spark, "none"), "absent")).collect()


def test_publication_fails_before_work_without_targets(spark):
    a = clean_feed(spark, 10)
    expected = spark.createDataFrame([("MATCHED", 10)], "label string, expected bigint")
    with pytest.raises(ValueError):
        audited_publish(spark, a, a, expected, "absent_pairs", "absent_quarantine")


def test_run_without_manifest_never_passes(spark):
    counts = spark.createDataFrame([("r1", "MATCHED", 3), ("r2", "MATCHED", 2)], "run_id string, label string, rows long")
    manifests = spark.createDataFrame([("r1",)], "run_id string")
    expected = spark.createDataFrame([("r1", "MATCHED", 3), ("r3", "MATCHED", 1)],
                                     "run_id string, label string, expected long")
    audit = A.count_audit(counts, expected)
    verdicts = {r["run_id"]: r for r in A.audit_verdicts(audit, manifests, counts.select("run_id")).collect()}
    assert verdicts["r1"]["passed"] and not verdicts["r2"]["passed"] and not verdicts["r3"]["passed"]
    assert verdicts["r2"]["mismatched"] == 1 and verdicts["r3"]["mismatched"] == 1


def test_every_result_file_is_checked(spark):
    target = os.path.join(work_dir(spark, "mixed"), "pairs")
    rows = spark.createDataFrame([], PAIR_LAYOUT)
    rows.write.parquet(target)
    rows.drop("merchant_id_b").write.mode("append").parquet(target)
    with pytest.raises(ValueError, match="stored layout"):
        parquet_result_scan(spark, target, PAIR_LAYOUT)


def test_empty_manifest_folder_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="no run manifest"):
        read_manifests(spark, str(tmp_path))


def month_rows(spark, *months, client=1):
    """Pairs whose month is the only thing that differs; None is a pair without a time."""
    day = lambda m: m and datetime(2024, m, 5)
    row = lambda m: (m or 99, day(m), day(m), client, 1, 2, 2, None, None, 3, 3, "MATCHED", "r", datetime(2025, 1, 1))
    return spark.createDataFrame([row(m) for m in months], PAIR_LAYOUT)
