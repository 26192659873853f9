"""Pairing two validated feeds and labelling every row with exactly one outcome.

The first rule that applies decides a row's outcome:

1. A row whose key is unusable (null, untyped, out of range or duplicated) is an outcome
   alone, with that reason and column ``id_a`` or ``id_b``.
2. Other rows pair on the typed key; a row without partner is ``MISSING_IN_B`` (from A)
   or ``MISSING_IN_A`` (from B), whatever its fields hold.
3. A pair where either side has a field problem takes side a's problem, else side b's.
4. Otherwise each field is compared within its tolerance: no difference is ``MATCHED``,
   one is that field's break, several are ``MULTI_BREAK``.

:func:`feed_outcomes` builds one lazy DataFrame holding both sides' raw and typed values and
the outcome; the result tables and reports are projections and aggregates of it. One aggregate per
key counts the rows of both feeds and keeps one of each side. Fields are parsed after it, and only
rows of repeated or invalid keys are read again. :func:`outcomes` does the same for feeds that are
validated already.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmatch.functions.parsing import agrees, gap
from feedmatch.operators.validate import TYPED, pairing_key, rejected_keys, unusable_keys, usable_rows, with_grades
from feedmatch.spec import MATCHED, MISSING_IN_A, MISSING_IN_B, MULTI_BREAK, FeedSpec, RunSpec

STATUS = "status"
REASON = "reason"


def _suffixed(validated: DataFrame, side: str) -> DataFrame:
    return validated.select(*[F.col(c).alias(f"{c}_{side}") for c in validated.columns])


def match_feeds(valid_a: DataFrame, valid_b: DataFrame, spec: FeedSpec, duplicates_on: str = TYPED) -> DataFrame:
    """Usable rows of both sides, paired on the typed key; unmatched rows keep a null partner.

    Both feeds are grouped once by key, with a place for one row of each side. When
    duplicates are judged on the raw text, several rows may share a typed key, and a join
    pairs each of them. Every column of a side gets that side's suffix (``raw_id_a``, ``amount_b``).
    """
    sides = dict(zip(spec.sides, (valid_a, valid_b)))
    if duplicates_on != TYPED:
        left, right = (_suffixed(usable_rows(valid, spec, s), s) for s, valid in sides.items())
        return left.join(right, F.col(f"{spec.key.name}_{spec.sides[0]}") == F.col(f"{spec.key.name}_{spec.sides[1]}"), "full_outer")

    def placed(side: str) -> DataFrame:
        own = F.struct(*sides[side].columns)
        empty = {s: F.lit(None).cast(valid.select(F.struct(*valid.columns)).schema[0].dataType) for s, valid in sides.items()}
        return usable_rows(sides[side], spec, side).select(
            F.col(spec.key.name).alias("_key"), *[(own if s == side else empty[s]).alias(f"_{s}") for s in sides])

    a, b = sides
    pairs = (placed(a).unionByName(placed(b)).groupBy("_key")
             .agg(*[F.any_value(f"_{s}", F.lit(True)).alias(f"_{s}") for s in sides]))
    return pairs.select(*[F.col(f"_{s}").getField(c).alias(f"{c}_{s}") for s, valid in sides.items() for c in valid.columns])


def key_states(rows: dict[str, DataFrame], spec: FeedSpec, within: tuple[str, ...] = ()) -> DataFrame:
    """``_key`` (see :func:`~feedmatch.operators.validate.pairing_key`), and of each side's raw ``rows`` how many hold it (``copies_a``) and one of them (``row_a``)."""
    kinds = {s: raw.select(F.struct(*raw.columns)).schema[0].dataType for s, raw in rows.items()}

    def placed(side: str) -> DataFrame:
        own = F.struct(*rows[side].columns)
        return rows[side].select(pairing_key(spec, within).alias("_key"), *[
            (own if s == side else F.lit(None).cast(kind)).alias(f"row_{s}") for s, kind in kinds.items()])

    a, b = rows
    return (placed(a).unionByName(placed(b)).where("_key is not null").groupBy("_key")
            .agg(*[F.count(f"row_{s}").alias(f"copies_{s}") for s in rows], *[F.any_value(f"row_{s}", F.lit(True)).alias(f"row_{s}") for s in rows]))


def pair_feeds(raw_a: DataFrame, raw_b: DataFrame, spec: FeedSpec, as_of: datetime | None = None,
               within: tuple[str, ...] = ()) -> DataFrame:
    """Usable rows of two raw feeds, paired on the typed key and validated; the columns of :func:`match_feeds`.

    Rows pair only where the ``within`` columns of both feeds are equal too. Columns beyond the specification's are kept.
    """
    sides = dict(zip(spec.sides, (raw_a, raw_b)))
    single = {s: F.coalesce(F.col(f"copies_{s}") == 1, F.lit(False)) for s in sides}
    a, b = single.values()
    pairs = key_states(sides, spec, within).where(a | b)
    text = lambda s, c: F.when(single[s], F.col(f"row_{s}").getField(c)).alias(f"raw_{c}_{s}" if c in spec.columns else f"{c}_{s}")
    pairs = pairs.select(*[x for s, raw in sides.items() for x in (
        *(text(s, c) for c in raw.columns), F.when(single[s], F.col("_key").getField(spec.key.name)).alias(f"{spec.key.name}_{s}"),
        F.when(single[s], F.lit(1)).cast("long").alias(f"copies_{s}"))])
    for s in sides:
        pairs = with_grades(pairs, spec, s, as_of, single[s], f"_{s}")
    return pairs


def feed_outcomes(raw_a: DataFrame, raw_b: DataFrame, spec: FeedSpec, as_of: datetime | None = None,
                  within: tuple[str, ...] = ()) -> DataFrame:
    """Every row of two raw feeds in exactly one outcome row, in the columns of :func:`outcomes`.

    Rows that differ in the ``within`` columns are reconciled apart.
    """
    rows = pair_feeds(raw_a, raw_b, spec, as_of, within)
    for side, raw in zip(spec.sides, (raw_a, raw_b)):
        rows = rows.unionByName(_suffixed(rejected_keys(raw, spec, side, as_of, within), side), allowMissingColumns=True)
    return _labelled(rows, spec)


def both_present(spec: FeedSpec) -> Column:
    """True on a row of the paired feeds where both sides have a usable row."""
    a, b = spec.sides
    key = spec.key.name
    return F.col(f"{key}_{a}").isNotNull() & F.col(f"{key}_{b}").isNotNull()


def break_flags(spec: FeedSpec) -> dict[str, Column]:
    """Per field, true when the two typed values disagree beyond the tolerance."""
    a, b = spec.sides
    return {f.name: ~agrees(F.col(f"{f.name}_{a}"), F.col(f"{f.name}_{b}"), f) for f in spec.fields}


def break_count(spec: FeedSpec) -> Column:
    """The number of fields of a pair that disagree beyond their tolerance."""
    flags = break_flags(spec)
    return sum(F.coalesce(flag, F.lit(False)).cast("int") for flag in flags.values())


def status(spec: FeedSpec) -> Column:
    """``MATCHED``, the single broken field's label, or ``MULTI_BREAK``."""
    flags = break_flags(spec)
    n = break_count(spec)
    single = F.coalesce(*[F.when(flag, F.lit(f.break_label)) for f, flag in zip(spec.fields, flags.values())])
    return F.when(n == 0, F.lit(MATCHED)).when(n == 1, single).otherwise(F.lit(MULTI_BREAK))


def field_gap(spec: FeedSpec, name: str) -> Column:
    """The absolute gap between the two sides' typed values of one field."""
    a, b = spec.sides
    return gap(F.col(f"{name}_{a}"), F.col(f"{name}_{b}"), spec.field(name))


def outcomes(valid_a: DataFrame, valid_b: DataFrame, spec: FeedSpec, duplicates_on: str = TYPED) -> DataFrame:
    """Every row of both feeds in exactly one outcome row.

    Columns: ``id`` (typed key, null for an unusable key), ``outcome`` (status or
    reason), ``kind`` (``status`` for a compared pair, else ``reason``),
    ``reason_column``, then each side's validated columns with the side suffix; the
    absent side of an orphan or key reject is all null. ``duplicates_on`` must be as in
    :func:`~feedmatch.operators.validate.validated_feed`.
    """
    rows = match_feeds(valid_a, valid_b, spec, duplicates_on)
    for side, valid in zip(spec.sides, (valid_a, valid_b)):
        rows = rows.unionByName(_suffixed(unusable_keys(valid, spec, side), side), allowMissingColumns=True)
    return _labelled(rows, spec)


def _labelled(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Paired and rejected rows with their outcome."""
    # The number of rows that hold a side's key: 1 if it can be paired, null without a key or a row.
    a, b = spec.sides
    here = {s: F.coalesce(F.col(f"copies_{s}") == 1, F.lit(False)) for s in (a, b)}
    missing = F.when(here[a] & ~here[b], F.lit(MISSING_IN_B)).when(here[b] & ~here[a], F.lit(MISSING_IN_A))
    side = F.when(F.col(f"reason_{a}").isNotNull(), F.lit(a)).when(F.col(f"reason_{b}").isNotNull(), F.lit(b))
    of_side = lambda name: F.when(F.col("_side") == a, F.col(f"{name}_{a}")).otherwise(F.col(f"{name}_{b}"))
    labelled = rows.withColumns({"_missing": missing, "_side": F.when(missing.isNull(), side)})
    problem = F.when(F.col("_side").isNotNull(), of_side("reason"))
    compared = F.col("_missing").isNull() & F.col("_side").isNull()
    usable = F.when(here[a], F.col(f"{spec.key.name}_{a}")).when(here[b], F.col(f"{spec.key.name}_{b}"))
    return labelled.select(
        usable.alias("id"), F.when(compared, status(spec)).otherwise(F.ifnull(F.col("_missing"), problem)).alias("outcome"),
        F.when(compared, F.lit(STATUS)).otherwise(F.lit(REASON)).alias("kind"),
        F.when(F.col("_side").isNotNull(), of_side("reason_column")).alias("reason_column"), *rows.columns)


def all_outcomes(out: DataFrame, spec: FeedSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """``id_a, id_b`` (raw key texts), ``id`` (typed key), ``outcome``, ``reason_column``, then ``extra``."""
    a, b = spec.sides
    key = spec.key.name
    return out.select(F.col(f"raw_{key}_{a}").alias(f"id_{a}"), F.col(f"raw_{key}_{b}").alias(f"id_{b}"),
                      "id", "outcome", "reason_column", *extra)


def run_stamp(df: DataFrame, run: RunSpec) -> DataFrame:
    """Adds ``run_id`` (``yyyyMMdd'T'HHmmss'Z'`` in UTC) and ``loaded_at``, the same on every row."""
    return df.withColumns({"run_id": F.lit(run.run_id), "loaded_at": F.lit(run.loaded_at).cast("timestamp")})


def reconciled_pairs(out: DataFrame, spec: FeedSpec, run: RunSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """The compared pairs: typed key, both sides' typed values side by side, status, stamp.

    ``extra`` columns of ``out`` are carried after the stamp.
    """
    a, b = spec.sides
    values = [F.col(f"{f.name}_{s}") for f in spec.fields for s in (a, b)]
    rows = out.where(F.col("kind") == STATUS).select(F.col("id").alias(spec.key.name), *values,
                                                     F.col("outcome").alias("status"), *extra)
    stamped = run_stamp(rows, run)
    return stamped.select(*[c for c in stamped.columns if c not in extra], *extra)


def quarantine_rows(out: DataFrame, spec: FeedSpec, run: RunSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every other outcome, with both sides' raw text, the reason and its column, and the stamp.

    ``id`` is side a's key text, else side b's. ``extra`` columns of ``out`` are carried
    after the stamp.
    """
    a, b = spec.sides
    key = spec.key.name
    values = [F.col(f"raw_{f.name}_{s}").alias(f"{f.name}_{s}") for f in spec.fields for s in (a, b)]
    rows = out.where(F.col("kind") == REASON).select(
        F.coalesce(F.col(f"raw_{key}_{a}"), F.col(f"raw_{key}_{b}")).alias(key), *values,
        F.col("outcome").alias("reason"), "reason_column", *extra)
    stamped = run_stamp(rows, run)
    return stamped.select(*[c for c in stamped.columns if c not in extra], *extra)


def orphans(pairs: DataFrame, spec: FeedSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable rows without a partner: ``id``, ``id_text``, ``MISSING_IN_B``/``MISSING_IN_A``, then ``keep``."""
    a, b = spec.sides
    key = spec.key.name
    lonely_a = pairs.where(F.col(f"{key}_{b}").isNull()).select(
        F.col(f"{key}_{a}").alias(key), F.col(f"raw_{key}_{a}").alias("id_text"),
        F.lit(MISSING_IN_B).alias("reason"), *[F.col(f"{c}_{a}").alias(c) for c in keep])
    lonely_b = pairs.where(F.col(f"{key}_{a}").isNull()).select(
        F.col(f"{key}_{b}").alias(key), F.col(f"raw_{key}_{b}").alias("id_text"),
        F.lit(MISSING_IN_A).alias("reason"), *[F.col(f"{c}_{b}").alias(c) for c in keep])
    return lonely_a.unionByName(lonely_b)


def pair_issues(pairs: DataFrame, spec: FeedSpec) -> DataFrame:
    """Pairs where either side has a field problem: side a's first problem, else side b's."""
    a, b = spec.sides
    key = spec.key.name
    return (pairs.where(both_present(spec) & (F.col(f"reason_{a}").isNotNull() | F.col(f"reason_{b}").isNotNull()))
            .select(F.col(f"{key}_{a}").alias(key),
                    F.coalesce(F.col(f"reason_{a}"), F.col(f"reason_{b}")).alias("reason"),
                    F.coalesce(F.col(f"reason_column_{a}"), F.col(f"reason_column_{b}")).alias("reason_column")))


def tolerance_breaks(pairs: DataFrame, spec: FeedSpec, name: str, gap_name: str, flag_name: str,
                     gap_type: str) -> DataFrame:
    """Pairs where both typed values of a toleranced field exist: the values, gap and break flag."""
    a, b = spec.sides
    key = spec.key.name
    f = spec.field(name)
    va, vb = F.col(f"{name}_{a}"), F.col(f"{name}_{b}")
    d = field_gap(spec, name)
    return (pairs.where(both_present(spec) & va.isNotNull() & vb.isNotNull())
            .select(F.col(f"{key}_{a}").alias(key), va.alias(f"{name}_{a}"), vb.alias(f"{name}_{b}"),
                    d.cast(gap_type).alias(gap_name), (d > F.lit(f.tolerance)).alias(flag_name)))


def identity_breaks(pairs: DataFrame, spec: FeedSpec, names: dict[str, str]) -> DataFrame:
    """Every pair with a flag per exact-match field: true if the typed values differ, null if one is missing."""
    a, b = spec.sides
    key = spec.key.name
    return pairs.where(both_present(spec)).select(
        F.col(f"{key}_{a}").alias(key),
        *[(F.col(f"{n}_{a}") != F.col(f"{n}_{b}")).alias(flag) for n, flag in names.items()])


def break_status(pairs: DataFrame, spec: FeedSpec) -> DataFrame:
    """Pairs with no problem on either side: their status and the number of broken fields."""
    a, b = spec.sides
    key = spec.key.name
    clean = both_present(spec) & F.col(f"reason_{a}").isNull() & F.col(f"reason_{b}").isNull()
    return pairs.where(clean).select(F.col(f"{key}_{a}").alias(key), status(spec).alias("status"),
                                     break_count(spec).cast("int").alias("breaks"))
