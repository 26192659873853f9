"""Row tests of stored results, rematched orphans and restored loads, on small made-up tables."""

import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

from feedmatch.operators import match as M
from feedmatch.operators.audit import data_tests
from feedmatch.operators.fuzzy import fuzzy_orphan_pairs
from feedmatch.operators.rematch import sole_candidates
from feedmatch.sources.results import PAIR_LAYOUT, QUARANTINE_LAYOUT
from feedmatch.spec import CARD_TRANSACTIONS as SPEC

NOON = datetime(2024, 1, 15, 12)
MANIFEST = "run_id string, expected map<string,bigint>"


def pair(key, status="MATCHED", run="r1", amount_b="1.00", client_b=1):
    return (key, NOON, NOON, 1, client_b, 2, 2, Decimal("1.00"), amount_b and Decimal(amount_b), 3, 3, status, run, NOON)


def reject(reason, column, run="r1", value_b=None):
    return ("9", "x", value_b, "1", None, "2", None, "$1", None, "3", None, reason, column, run, NOON)


def test_each_wrong_row_fails_its_own_test(spark):
    pairs = [pair(1), pair(1), pair(1, run="r2"), pair(2, amount_b=None), pair(3, "DATE_BREAK"),
             pair(4, "AMOUNT_BREAK", amount_b="1.02"), pair(5, amount_b="1.01"), pair(6, None)]
    rejects = [reject("MISSING_IN_B", None), reject("MISSING_IN_B", "date_a"), reject("MISSING_IN_B", None, value_b="x"),
               reject("LOST", "date_a"), reject("NULL_VALUE", None), reject("NULL_VALUE", "zip_a"),
               reject("NULL_VALUE", "id_b", run=None)]
    found = data_tests(spark.createDataFrame(pairs, PAIR_LAYOUT), spark.createDataFrame(rejects, QUARANTINE_LAYOUT),
                       spark.createDataFrame([("r1", {})], MANIFEST), SPEC).collect()
    assert {r.test: r.failures for r in found} == {
        "pair_unique": 2, "pair_complete": 1, "status_agrees": 2, "reason_known": 1, "reason_column_fits": 3,
        "absent_side_empty": 1, "run_known": 2}
    assert all(r.passed == (r.failures == 0) for r in found)


def test_only_orphans_without_rivals_are_settled(spark):
    """Made-up orphans whose clients say which of them agree, and crowded ones at random times and amounts."""
    row = lambda key, client, second=0, cents=0: (str(key), f"2024-01-15 12:{second // 60:02d}:{second % 60:02d}", str(client), "2", f"$1.{cents:02d}", "3")
    a = [row(k, c) for k, c in ((1, 1), (2, 2), (3, 3), (4, 3), (5, 5))]
    b = [row(k, c) for k, c in ((11, 1), (12, 2), (13, 2), (14, 3), (15, 5))]
    rng = random.Random(1)
    a += [row(100 + i, 9, rng.randrange(3000), rng.randrange(9)) for i in range(80)]
    b += [row(300 + i, 9, rng.randrange(3000), rng.randrange(9)) for i in range(80)]
    pairs = M.pair_feeds(*[spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SPEC.columns)) for rows in (a, b)], SPEC).cache()
    proposed = [(r.id_a, r.id_b) for r in fuzzy_orphan_pairs(pairs, SPEC).collect()]
    sides = [Counter(side) for side in zip(*proposed)]
    want = [(x, y) for x, y in proposed if sides[0][x] == sides[1][y] == 1]
    assert sorted(map(tuple, sole_candidates(pairs, SPEC).collect())) == sorted(want)
    assert {(1, 11), (5, 15)} < set(want) and len(want) > 10 and len(proposed) > 2 * len(want)
