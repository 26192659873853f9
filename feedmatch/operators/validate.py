"""Validation of one raw feed: type every field, grade it, and find each row's first problem.

A validated feed keeps, per row, the raw text of every spec column (``raw_<name>``), its
typed value (``<name>``), the number of rows sharing its key (``copies``) and its first
problem (``reason``, ``reason_column``). Problems are checked in priority order: the
key's own verdict, then a duplicated key, then each field's verdict in spec order. The
column name carries the side suffix, as in ``amount_b``.

Duplicate keys are found with a grouped count, not a window: the count is pre-aggregated on
the map side, so a key held by a third of all rows costs one partial row per task. A Bloom filter
of the repeated keys then tells most rows apart while they are scanned. Only those it lets
through look their count up, the rows of one key in several tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmatch.functions.parsing import faults, in_domain, is_blank, typed, verdict
from feedmatch.spec import DUPLICATE_ID, FeedSpec, FieldSpec, INTEGER

TYPED = "typed"
RAW = "raw"


def raw_feed(df: DataFrame, spec: FeedSpec, keep: tuple[str, ...] = (), names: dict[str, str] | None = None) -> DataFrame:
    """The spec's columns of a feed as text, plus any ``keep`` columns unchanged.

    ``names`` gives the feed's own names of columns that it calls otherwise.
    """
    return df.select(*[F.col((names or {}).get(c, c)).cast("string").alias(c) for c in spec.columns], *keep)


def parse_fields(raw: DataFrame, fields: list[FieldSpec], keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns, then the typed value of each field under its own name."""
    return raw.select(*keep, *[typed(F.col(f.name), f).alias(f.name) for f in fields])


def domain_checks(raw: DataFrame, fields: list[FieldSpec], as_of: datetime | None = None,
                  keep: tuple[str, ...] = (), suffix: str = "_ok") -> DataFrame:
    """``keep`` columns, then per field whether its typed value lies in range (null if untyped)."""
    return raw.select(*keep, *[in_domain(typed(F.col(f.name), f), f, as_of).alias(f.name + suffix)
                               for f in fields])


def _verdicts(spec: FeedSpec, as_of: datetime | None) -> dict[str, Column]:
    """Per column, its verdict computed from the raw text columns named like the spec."""
    out = {}
    for f in (spec.key, *spec.fields):
        text = F.col(f.name)
        value = typed(text, f)
        out[f.name] = verdict(text, value, in_domain(value, f, as_of))
    return out


def field_verdicts(raw: DataFrame, spec: FeedSpec, as_of: datetime | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns, then ``<name>_verdict`` for the key and every field."""
    return raw.select(*keep, *[v.alias(f"{name}_verdict") for name, v in _verdicts(spec, as_of).items()])


# Rows of one key are looked up in this many tasks.
KEY_TASKS = 16
# A filter of keys has this many words of 64 bits, whatever the number of keys.
FILTER_WORDS = 1 << 16


def pairing_key(spec: FeedSpec, within: tuple[str, ...] = ()) -> Column:
    """What a raw row is paired on, null if its key is invalid: the typed key and the ``within`` columns."""
    value = typed(F.col(spec.key.name), spec.key)
    return F.when(in_domain(value, spec.key), F.struct(*within, value.alias(spec.key.name)))


def likely_among(keys: DataFrame, key: str) -> Column:
    """True for every row whose ``key`` is in ``keys``, and for few others; never for a null ``key``.

    A Bloom filter: each key sets two bits of one word. Its size is fixed, so that more keys than it has
    room for only let more rows through.
    """
    word = F.pmod(F.shiftright(F.xxhash64(key), 12), F.lit(FILTER_WORDS))
    bits = F.expr(f"shiftleft(1L, cast(xxhash64(`{key}`) & 63 as int)) | shiftleft(1L, cast(shiftright(xxhash64(`{key}`), 6) & 63 as int))")
    filled = keys.select(word.alias("id"), bits.alias("bits")).groupBy("id").agg(F.bit_or("bits").alias("bits"))
    words = (keys.sparkSession.range(FILTER_WORDS).join(filled, "id", "left")
             .agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("words"))
             .select(F.transform("words", lambda w: w["bits"])).scalar())
    return F.when(F.col(key).isNull(), False).otherwise(F.get(words, word).bitwiseAND(bits) == bits)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """``_key`` and ``_copies`` of every value of ``key`` that several rows hold; null is no value."""
    return (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_copies"))
            .where("_copies > 1"))


def with_key_copies(df: DataFrame, key: Column, repeated_only: bool = False) -> DataFrame:
    """Adds ``copies``, the number of rows sharing the row's ``key``, null where that is null.

    Rows that need a look-up go there by
    key and by their position in the input, which a retry keeps, so that the rows of one key always
    spread over :data:`KEY_TASKS` tasks. ``repeated_only`` leaves out keys that one row holds.
    """
    keyed = df.withColumn("_key", key)
    repeated = repeated_keys(keyed, "_key")
    likely = likely_among(repeated, "_key")
    spread = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(KEY_TASKS - 1).cast("long")))
    found = (keyed.withColumn("_task", F.monotonically_increasing_id() % KEY_TASKS).where(likely)
             .join(repeated.withColumn("_task", spread), ["_key", "_task"], "inner" if repeated_only else "left")
             .select(*df.columns, F.coalesce("_copies", F.lit(1)).alias("copies")))
    alone = F.when(F.col("_key").isNotNull(), F.lit(1)).cast("long").alias("copies")
    others = keyed.where("_key is null") if repeated_only else keyed.where(~likely)
    return found.unionByName(others.select(*df.columns, alone))


def validated_feed(raw: DataFrame, spec: FeedSpec, side: str, as_of: datetime | None = None,
                   keep: tuple[str, ...] = (), duplicates_on: str = TYPED) -> DataFrame:
    """Raw text, typed values, key copies and first problem of every row of one feed.

    ``duplicates_on="typed"`` treats ``007`` and ``7`` as the same key, which is also the
    value rows are paired on. ``duplicates_on="raw"`` judges duplicates on the exact key
    text instead, so differently written copies of one key stay usable.
    """
    key = spec.key
    names = spec.columns
    base = raw.select(*keep, *[F.col(n).alias(f"raw_{n}") for n in names],
                      typed(F.col(key.name), key).alias(key.name))
    judged = F.col(key.name if duplicates_on == TYPED else f"raw_{key.name}")
    counted = with_key_copies(base, F.when(in_domain(F.col(key.name), key), judged))
    return graded(counted, spec, side, as_of, keep)


def with_grades(rows: DataFrame, spec: FeedSpec, side: str, as_of: datetime | None, present: Column | None = None,
                suffix: str = "") -> DataFrame:
    """Adds the typed fields and the first problem of rows that have ``raw_*`` texts, the typed key and ``copies``.

    All these names end with ``suffix``. Rows where ``present`` is false have no problem.
    """
    own = lambda name: F.col(f"{name}{suffix}")
    parsed = rows.withColumns({f"{f.name}{suffix}": typed(own(f"raw_{f.name}"), f) for f in spec.fields})
    tests = []
    for f in (spec.key, *spec.fields):
        found = faults(own(f"raw_{f.name}"), own(f.name), in_domain(own(f.name), f, as_of))
        tests += [(test, label, f"{f.name}_{side}") for label, test in found.items()]
        if f is spec.key:
            tests.append((own("copies") > 1, DUPLICATE_ID, f"{f.name}_{side}"))
    problem = lambda reason, column: F.struct(F.lit(reason).alias("reason"), F.lit(column).alias("reason_column"))
    first = F.when(F.lit(False) if present is None else ~present, None)
    for test, reason, column in tests:
        first = first.when(test, problem(reason, column))
    return (parsed.withColumn("_first", first)
            .withColumns({f"{n}{suffix}": F.col("_first").getField(n) for n in ("reason", "reason_column")}).drop("_first"))


def graded(counted: DataFrame, spec: FeedSpec, side: str, as_of: datetime | None = None,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Parses every field of rows carrying ``raw_*`` texts, the typed key and ``copies``, and
    adds their first problem; the result has the columns of :func:`validated_feed`."""
    return with_grades(counted, spec, side, as_of).select(
        *keep, *[f"raw_{n}" for n in spec.columns], *spec.columns, "copies", "reason", "reason_column")


def duplicate_keys(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every row whose typed, valid key occurs on two or more rows: ``id_text, id, copies``."""
    key = spec.key
    value = typed(F.col(key.name), key)
    base = raw.select(F.col(key.name).alias("id_text"), value.alias(key.name))
    counted = with_key_copies(base, F.when(in_domain(F.col(key.name), key), F.col(key.name)), repeated_only=True)
    return counted.where(F.col("copies") > 1).select("id_text", key.name, "copies")


def rejected_keys(raw: DataFrame, spec: FeedSpec, side: str, as_of: datetime | None = None, within: tuple[str, ...] = ()) -> DataFrame:
    """The validated rows of a raw feed that cannot be paired: without a valid key, or with a repeated one.

    Keys are repeated only where the ``within`` columns are equal too. Columns beyond the specification's are kept.
    """
    key, keep = spec.key, tuple(c for c in raw.columns if c not in spec.columns)
    counted = with_key_copies(raw, pairing_key(spec, within), repeated_only=True)
    base = counted.select(*keep, *[F.col(n).alias(f"raw_{n}") for n in spec.columns], typed(F.col(key.name), key).alias(key.name), "copies")
    return graded(base, spec, side, as_of, keep)


def usable_key() -> Column:
    """True for a row whose key is valid and held by no other row of its feed."""
    return F.coalesce(F.col("copies") == 1, F.lit(False))


def unusable_keys(validated: DataFrame, spec: FeedSpec, side: str) -> DataFrame:
    """The rows whose first problem is on the key: they cannot take part in the join.

    The test reads only the key's copy count, so it runs before any field is parsed.
    """
    return validated.where(~usable_key())


def usable_rows(validated: DataFrame, spec: FeedSpec, side: str) -> DataFrame:
    """The rows whose key can be joined on, whatever problems their other fields have."""
    return validated.where(usable_key())


def profile_domains(raw: DataFrame, fields: list[FieldSpec]) -> DataFrame:
    """Per integer field: least and greatest typed value and typed, null and unparseable counts.

    One pass over the feed with partial aggregation; the result has one row per field.
    """
    aggs = []
    for f in fields:
        text = F.col(f.name)
        value = typed(text, f)
        aggs += [F.min(value).alias(f"{f.name}__min"), F.max(value).alias(f"{f.name}__max"),
                 F.count(value).alias(f"{f.name}__typed"),
                 F.count_if(is_blank(text)).alias(f"{f.name}__null"),
                 F.count_if(value.isNull() & ~is_blank(text)).alias(f"{f.name}__bad")]
    totals = raw.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("field"),
                              F.col(f"{f.name}__min").alias("min_value"),
                              F.col(f"{f.name}__max").alias("max_value"),
                              F.col(f"{f.name}__typed").alias("typed_rows"),
                              F.col(f"{f.name}__null").alias("null_rows"),
                              F.col(f"{f.name}__bad").alias("unparseable_rows")) for f in fields])
    return totals.select(F.inline(rows))


def integer_fields(spec: FeedSpec, include_key: bool = True) -> list[FieldSpec]:
    """The key (optionally) and every integer field of a spec."""
    out = [spec.key] if include_key else []
    return out + [f for f in spec.fields if f.kind == INTEGER]
