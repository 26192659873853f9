"""Typing, domain tests and tolerance comparison of feed text, as Spark columns.

Typing never throws: text that does not fit a field's form becomes null, which the
verdict then reports as ``UNPARSEABLE``. Integers accept an optional sign and ASCII
digits with surrounding white space, fitting 64 bits. Timestamps must match the field's
pattern exactly and name a real calendar time; they are read as UTC whatever the
session time zone. Money drops one leading currency symbol, then reads a signed decimal
(exponent allowed) rounded half away from zero to the field's scale.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmatch.spec import INTEGER, MONEY, NULL_VALUE, OUT_OF_DOMAIN, TEXT, TIMESTAMP, UNPARSEABLE, FieldSpec


def is_blank(text: Column) -> Column:
    """True for null or empty text: the two forms a missing value takes."""
    return text.isNull() | (text == F.lit(""))


# White space that may surround a number; Spark's casts would also skip control characters.
_SPACE = r"[ \t\n\x0B\f\r]*"
_WHOLE = rf"\A{_SPACE}[+-]?[0-9]+{_SPACE}\z"
_DECIMAL = rf"\A{_SPACE}[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_SPACE}\z"


def _time_shape(pattern: str) -> str:
    """A regular expression for text with a digit for every letter of a date pattern."""
    parts = re.findall(r"'[^']*'|[A-Za-z]|[^A-Za-z']", pattern)
    return r"\A" + "".join("[0-9]" if p.isalpha() else re.escape(p.strip("'")) for p in parts) + r"\z"


def typed(text: Column, spec: FieldSpec) -> Column:
    """The typed value of ``text`` under the field's parser, or null."""
    if spec.kind == INTEGER:
        return F.when(text.rlike(_WHOLE), text.try_cast("bigint"))
    if spec.kind == TIMESTAMP:
        # An explicit zero offset pins the reading to UTC, independent of the session.
        read = F
        for pattern in (spec.pattern, *spec.other_patterns):
            read = read.when(text.rlike(_time_shape(pattern)), F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X")))
        return read
    if spec.kind == TEXT:
        return text
    if spec.kind == MONEY:
        symbol = spec.symbol
        body = F.when(text.startswith(symbol), text.substr(F.lit(len(symbol) + 1), F.length(text)))
        number = F.coalesce(body, text)
        return F.when(number.rlike(_DECIMAL), number.try_cast(spec.sql_type))
    raise ValueError(f"unknown field kind {spec.kind!r}")


def _bound(value: object) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def in_domain(value: Column, spec: FieldSpec, as_of: datetime | Column | None = None) -> Column:
    """True when a typed value lies in the field's inclusive range; null for a null value."""
    high = spec.high
    if spec.kind == TIMESTAMP and high is None:
        high = as_of
    test = None
    if spec.low is not None:
        test = value >= _bound(spec.low)
    if high is not None:
        upper = value <= _bound(high)
        test = upper if test is None else test & upper
    if test is None:
        test = F.when(value.isNotNull(), F.lit(True))
    return test


def faults(text: Column, value: Column, ok: Column) -> dict[str, Column]:
    """What can be wrong with a field, in the order in which it is judged, and when it is."""
    return {NULL_VALUE: is_blank(text), UNPARSEABLE: value.isNull(), OUT_OF_DOMAIN: ~ok}


def verdict(text: Column, value: Column, ok: Column) -> Column:
    """``NULL_VALUE``, ``UNPARSEABLE`` or ``OUT_OF_DOMAIN`` for a bad field, null for a good one."""
    found = F
    for label, test in faults(text, value, ok).items():
        found = found.when(test, F.lit(label))
    return found


def gap(a: Column, b: Column, spec: FieldSpec) -> Column:
    """Absolute distance between two typed values: whole seconds for timestamps."""
    if spec.kind == TIMESTAMP:
        return F.abs(F.unix_seconds(a) - F.unix_seconds(b))
    return F.abs(a - b)


def agrees(a: Column, b: Column, spec: FieldSpec) -> Column:
    """True when two typed values agree within the field's tolerance (equal if none)."""
    if spec.tolerance is None:
        return a == b
    return gap(a, b, spec) <= F.lit(spec.tolerance)
