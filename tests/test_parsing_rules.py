"""Typing of random text agrees with a plain statement of the feed rules."""

import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmatch.functions.parsing import typed
from feedmatch.spec import CARD_TRANSACTIONS as SPEC

INTEGER = re.compile(r"^ *[+-]?[0-9]+ *$")
NUMBER = re.compile(r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$")
STAMP = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def integer_rule(text):
    if text is None or not INTEGER.match(text):
        return None
    value = int(text.strip())
    return value if -2**63 <= value < 2**63 else None


def money_rule(text):
    if text is None:
        return None
    body = text[1:] if text.startswith("$") else text
    if not NUMBER.match(body):
        return None
    try:
        value = Decimal(body.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal("1e10") else None


def time_rule(text):
    if text is None or not STAMP.match(text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def spark_values(spark, texts, field):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(typed(F.col("t"), SPEC.field(field))).collect()]


# Made-up texts drawn from the characters that feed values are built from.
INTEGER_TEXT = st.text(alphabet="0123456789+- ", max_size=22)
MONEY_TEXT = st.text(alphabet="0123456789$+-.eE, ", max_size=16)
DIGITS = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
TIME_TEXT = st.one_of(
    st.builds(lambda y, m, d, h, mi, s: f"{y}-{m}-{d} {h}:{mi}:{s}",
              st.integers(min_value=1000, max_value=9999), DIGITS, DIGITS, DIGITS, DIGITS, DIGITS),
    st.text(alphabet="0123456789-: /T", max_size=20))


@settings(max_examples=15, deadline=None)
@given(st.lists(INTEGER_TEXT, min_size=1, max_size=60))
def test_integers(spark, texts):
    assert spark_values(spark, texts, "client_id") == [integer_rule(t) for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(MONEY_TEXT, min_size=1, max_size=60))
def test_money(spark, texts):
    assert spark_values(spark, texts, "amount") == [money_rule(t) for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(TIME_TEXT, min_size=1, max_size=60))
def test_times(spark, texts):
    got = [None if v is None else v.replace(tzinfo=timezone.utc) for v in spark_values(spark, texts, "date")]
    assert got == [time_rule(t) for t in texts]


def test_signed_years_and_control_characters_do_not_type(spark):
    # Made-up damaged cells.
    cells = ["-2023-01-05 10:00:00", "+12023-01-05 10:00:00", "\x01 7", "7\x00", " 7\t"]
    df = spark.createDataFrame([(c,) for c in cells], "text string")
    date, whole, money = (typed(F.col("text"), f) for f in
                          (SPEC.field("date"), SPEC.key, SPEC.field("amount")))
    rows = df.select(date, whole, money).collect()
    assert [r[0] for r in rows] == [None] * 5
    assert [r[1] for r in rows] == [None] * 4 + [7]
    assert [r[2] is None for r in rows] == [True] * 4 + [False]
