"""Laws every reconciliation obeys, checked on the stored feeds and on feeds built here."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedmatch.operators import match as M
from feedmatch.operators.validate import raw_feed, validated_feed
from feedmatch.sources.tables import read_table
from feedmatch.spec import CARD_TRANSACTIONS as SPEC
from feedmatch.spec import FIXED_RUN as RUN


def reconcile(a, b):
    return M.feed_outcomes(a, b, SPEC, RUN.as_of)


def test_raw_and_validated_feeds_give_the_same_outcomes(spark, data_root):
    a, b = feeds(spark, f"{data_root}/odd")
    valid = M.outcomes(validated_feed(a, SPEC, "a", RUN.as_of), validated_feed(b, SPEC, "b", RUN.as_of), SPEC)
    assert Counter(reconcile(a, b).select(valid.columns).collect()) == Counter(valid.collect())


def feeds(spark, folder):
    return raw_feed(read_table(spark, folder, "feed_a"), SPEC), raw_feed(read_table(spark, folder, "feed_b"), SPEC)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_input_row_is_in_exactly_one_outcome(spark, data_root, folder):
    a, b = feeds(spark, f"{data_root}/{folder}")
    out = reconcile(a, b)

    def present(side):
        # A usable row keeps its typed key; a rejected one carries its reason.
        return F.col(f"{SPEC.key.name}_{side}").isNotNull() | F.col(f"reason_{side}").isNotNull()

    counts = out.agg(F.count_if(present("a")).alias("a"), F.count_if(present("b")).alias("b")).collect()[0]
    assert (counts["a"], counts["b"]) == (a.count(), b.count())
    pairs = out.where(F.col("kind") == "status").count()
    assert out.count() == a.count() + b.count() - pairs - out.where(
        (F.col("kind") == "reason") & F.col("id_a").isNotNull() & F.col("id_b").isNotNull()).count()


def test_result_does_not_depend_on_partitioning(spark, data_root):
    a, b = feeds(spark, f"{data_root}/odd")
    one = M.all_outcomes(reconcile(a.repartition(1), b.repartition(1)), SPEC).collect()
    many = M.all_outcomes(reconcile(a.repartition(13), b.repartition(5)), SPEC).collect()
    assert Counter(one) == Counter(many)


def clean_feed(spark, n=500):
    """A made-up valid feed: unique keys and every field inside its domain."""
    rows = [(str(i), f"2023-{1 + i % 12:02d}-{1 + i % 28:02d} {i % 24:02d}:{i % 60:02d}:{(7 * i) % 60:02d}",
             str(i % 1999), str(i % 6145), f"${(i * 37) % 20000 - 5000}.{i % 100:02d}", str(i % 100343))
            for i in range(1, n + 1)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SPEC.columns))


def test_a_valid_feed_matches_itself(spark):
    a = clean_feed(spark)
    outcomes = Counter(r["outcome"] for r in reconcile(a, a).collect())
    assert outcomes == Counter({"MATCHED": 500})


def test_swapping_sides_keeps_every_status(spark, data_root):
    a, b = feeds(spark, f"{data_root}/sf0.001")
    forward = {(r["id"], r["outcome"]) for r in reconcile(a, b).where(F.col("kind") == "status").collect()}
    backward = {(r["id"], r["outcome"]) for r in reconcile(b, a).where(F.col("kind") == "status").collect()}
    assert forward == backward and forward
