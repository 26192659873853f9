"""A key held by a third of all rows never reaches one task, and results stay whole."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedmatch.operators import match as M
from feedmatch.operators import validate
from feedmatch.operators.validate import validated_feed
from feedmatch.spec import CARD_TRANSACTIONS as SPEC
from feedmatch.spec import FIXED_RUN as RUN
from tests.test_properties import clean_feed

SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skew_session(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_no_task_receives_all_rows_of_a_hot_key(skew_session):
    spark = skew_session
    clean = clean_feed(spark, 2000)
    hot = (clean.where(F.col("id") == "7").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(1000))))
           .select(clean.columns))
    a = clean.unionByName(hot).coalesce(1)
    valid = validated_feed(a, SPEC, "a", RUN.as_of)
    per_task = valid.where(F.col("copies") == 1001).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 1001 and max(r["count"] for r in per_task) < 500

    rows = M.all_outcomes(M.outcomes(valid, validated_feed(clean, SPEC, "b", RUN.as_of), SPEC), SPEC)
    got = Counter(r["outcome"] for r in rows.collect())
    assert got == Counter(r["outcome"] for r in M.feed_outcomes(a, clean, SPEC, RUN.as_of).collect())
    assert got == Counter({"MATCHED": 1999, "DUPLICATE_ID": 1001, "MISSING_IN_A": 1})


@pytest.mark.parametrize("words", [1, 1 << 10])
def test_any_size_of_key_filter_gives_the_same_copies(spark, monkeypatch, words):
    monkeypatch.setattr(validate, "FILTER_WORDS", words)
    rows = [(i % 700 if i % 5 else None,) for i in range(1000)]
    got = validate.with_key_copies(spark.createDataFrame(rows, "k long"), F.col("k")).collect()
    times = Counter(k for k, in rows)
    assert Counter(map(tuple, got)) == Counter((k, times[k] if k is not None else None) for k, in rows)
    repeated = validate.with_key_copies(spark.createDataFrame(rows, "k long"), F.col("k"), repeated_only=True).collect()
    assert Counter(repeated) == Counter(r for r in got if r.copies != 1)


def test_building_a_query_runs_no_job(spark):
    clean = clean_feed(spark, 100)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "")
    M.outcomes(validated_feed(clean, SPEC, "a", RUN.as_of), validated_feed(clean, SPEC, "b", RUN.as_of), SPEC)
    M.feed_outcomes(clean, clean, SPEC, RUN.as_of)
    assert list(tracker.getJobIdsForGroup("building")) == []
