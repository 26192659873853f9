"""Fault injection: turn a clean feed into a labelled, corrupted counterparty feed.

Each row gets three stable draws (choice ``u``, magnitude ``m``, sign ``s``) hashed from
the seed and its key text, so the result is the same on any partitioning and survives
recomputation after a lost executor. The choice draw picks at most one fault per row by
integer weight; the fault changes exactly one cell, and its catalogue entry says which
outcome a correct reconciliation must give the row. Everything is one projection: no
shuffle, no cache, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmatch.functions.draws import uniform_draw
from feedmatch.functions.formatting import money_text, timestamp_text
from feedmatch.functions.parsing import typed
from feedmatch.spec import CARD_TRANSACTIONS, FeedSpec

NONE = "none"

# The fault catalogue, in draw order: each fault's share of the choice draw, out of
# 100,000. Key faults come first, then one null per non-key field, then the value faults.
CARD_FAULT_WIDTHS = (
    ("id_shift", 500),
    ("null_date", 400),
    ("null_client_id", 400),
    ("null_card_id", 400),
    ("null_amount", 400),
    ("null_merchant_id", 400),
    ("date_jitter", 5178),
    ("date_shift", 5178),
    ("date_future", 5178),
    ("date_malformed", 5178),
    ("amount_rounding", 5178),
    ("amount_change", 5178),
    ("amount_fat_finger", 5178),
    ("amount_malformed", 5178),
    ("client_change", 5178),
    ("client_out_of_range", 5178),
    ("card_change", 5178),
    ("card_out_of_range", 5178),
    ("merchant_change", 5178),
    ("merchant_out_of_range", 5178),
)

# Fixed group shares for seeded plans: the key fault, the null faults, the value faults.
CARD_FAULT_GROUPS = (
    (500, ("id_shift",)),
    (2000, ("null_date", "null_client_id", "null_card_id", "null_amount", "null_merchant_id")),
    (72500, ("date_jitter", "date_shift", "date_future", "date_malformed", "amount_rounding", "amount_change",
             "amount_fat_finger", "amount_malformed", "client_change", "client_out_of_range", "card_change",
             "card_out_of_range", "merchant_change", "merchant_out_of_range")),
)

# The outcome each fault must produce; a moved key leaves an orphan on both sides.
CARD_FAULT_OUTCOMES = {
    "none": ("MATCHED",),
    "id_shift": ("MISSING_IN_A", "MISSING_IN_B"),
    "null_date": ("NULL_VALUE",),
    "null_client_id": ("NULL_VALUE",),
    "null_card_id": ("NULL_VALUE",),
    "null_amount": ("NULL_VALUE",),
    "null_merchant_id": ("NULL_VALUE",),
    "date_jitter": ("MATCHED",),
    "date_shift": ("DATE_BREAK",),
    "date_future": ("OUT_OF_DOMAIN",),
    "date_malformed": ("UNPARSEABLE",),
    "amount_rounding": ("MATCHED",),
    "amount_change": ("AMOUNT_BREAK",),
    "amount_fat_finger": ("OUT_OF_DOMAIN",),
    "amount_malformed": ("UNPARSEABLE",),
    "client_change": ("CLIENT_BREAK",),
    "client_out_of_range": ("OUT_OF_DOMAIN",),
    "card_change": ("CARD_BREAK",),
    "card_out_of_range": ("OUT_OF_DOMAIN",),
    "merchant_change": ("MERCHANT_BREAK",),
    "merchant_out_of_range": ("OUT_OF_DOMAIN",),
}

# Fixed magnitudes: key offset, out-of-range offsets, and the draw ranges of the value faults.
KEY_OFFSET = 100_000_000
OUT_OF_RANGE_OFFSETS = {"client_id": 100_000, "card_id": 1_000_000, "merchant_id": 1_000_000}
JITTER_SECONDS = 59          # date_jitter moves 1 to 59 seconds either way
SHIFT_SECONDS = (120, 10680)  # date_shift moves 120 + (m mod 10680) seconds later
FUTURE_YEARS = 100
MALFORMED_DATE_PATTERN = "dd/MM/yyyy HH:mm"
ROUNDING_CENTS = 1
CHANGE_CENTS = (100, 9901)    # amount_change moves 1.00 + (m mod 9901) / 100 either way
FAT_FINGER = 1_000_000
MALFORMED_AMOUNT = "#VALUE!"


@dataclass(frozen=True)
class FaultPlan:
    """Seed and fault weights for one corrupted feed; the weights sum to at most ``scale``."""

    seed: int = 7
    widths: tuple[tuple[str, int], ...] = CARD_FAULT_WIDTHS
    outcomes: tuple[tuple[str, tuple[str, ...]], ...] = tuple(CARD_FAULT_OUTCOMES.items())
    scale: int = 100_000
    spec: FeedSpec = CARD_TRANSACTIONS

    @property
    def weights(self) -> dict[str, float]:
        return {name: width / self.scale for name, width in self.widths}

    @classmethod
    def spread(cls, seed: int, groups: tuple[tuple[int, tuple[str, ...]], ...] = None,
               scale: int = 100_000, spec: FeedSpec = CARD_TRANSACTIONS) -> FaultPlan:
        """A plan whose faults share fixed group totals in proportions drawn from ``seed``.

        ``groups`` pairs a total width (out of ``scale``) with the faults that split it;
        by default the key fault keeps 0.5%, the null faults share 2% and the value
        faults share 72.5%. Widths are whole numbers and every group keeps its total, so
        one seed always gives the same plan.
        """
        import random

        groups = groups or CARD_FAULT_GROUPS
        rng = random.Random(seed)
        widths = []
        for total, names in groups:
            draws = [rng.random() for _ in names]
            exact = [total * d / sum(draws) for d in draws]
            whole = [int(x) for x in exact]
            order = sorted(range(len(names)), key=lambda i: exact[i] - whole[i], reverse=True)
            for i in order[:total - sum(whole)]:
                whole[i] += 1
            widths += list(zip(names, whole))
        return cls(seed=seed, widths=tuple(widths), scale=scale, spec=spec)


def row_draws(raw: DataFrame, plan: FaultPlan, key: str = "id") -> DataFrame:
    """Adds the draws ``u``, ``m`` and ``s`` from the seed and the raw key text."""
    text = F.col(key)
    return raw.withColumns({n: uniform_draw(text, plan.seed, n) for n in ("u", "m", "s")})


def fault_choice(plan: FaultPlan) -> Column:
    """The fault whose share of ``u mod scale`` covers the row, or ``none``."""
    c = F.pmod(F.col("u"), F.lit(plan.scale))
    choice = None
    upper = 0
    for name, width in plan.widths:
        upper += width
        choice = (F.when(c < upper, F.lit(name)) if choice is None else choice.when(c < upper, F.lit(name)))
    return F.coalesce(choice.otherwise(F.lit(NONE)), F.lit(NONE))


def assign_faults(drawn: DataFrame, plan: FaultPlan) -> DataFrame:
    """Adds ``fault``: at most one per row; a null key draws nothing and stays clean."""
    return drawn.withColumn("fault", fault_choice(plan))


def _sign() -> Column:
    return F.when(F.col("s") < F.lit(2**31), F.lit(-1)).otherwise(F.lit(1))


def _is(fault: str) -> Column:
    return F.col("fault") == F.lit(fault)


def key_after(plan: FaultPlan) -> Column:
    """``id_shift`` moves the typed key past the feed's range; other rows keep their text."""
    key = plan.spec.key
    moved = F.try_add(typed(F.col(key.name), key), F.lit(KEY_OFFSET)).cast("string")
    return F.when(_is("id_shift") & moved.isNotNull(), moved).otherwise(F.col(key.name))


def date_after(plan: FaultPlan, name: str = "date") -> Column:
    """Jitter, shift, post-date or reformat the typed time; untyped text stays as it is."""
    f = plan.spec.field(name)
    value = typed(F.col(name), f)
    seconds = F.unix_seconds(value)
    m = F.col("m")
    jitter = F.timestamp_seconds(seconds + _sign() * (F.lit(1) + F.pmod(m, F.lit(JITTER_SECONDS))))
    shift = F.timestamp_seconds(seconds + F.lit(SHIFT_SECONDS[0]) + F.pmod(m, F.lit(SHIFT_SECONDS[1])))
    # 29 February becomes the 28th, whether or not the later year has a 29th.
    leap_day = (F.month(value) == 2) & (F.dayofmonth(value) == 29)
    future = F.timestamp_add("YEAR", F.lit(FUTURE_YEARS), F.timestamp_add("DAY", -leap_day.cast("int"), value))
    changed = (F.when(_is("date_jitter"), timestamp_text(jitter, f.pattern))
               .when(_is("date_shift"), timestamp_text(shift, f.pattern))
               .when(_is("date_future"), timestamp_text(future, f.pattern))
               .when(_is("date_malformed"), timestamp_text(value, MALFORMED_DATE_PATTERN)))
    return F.when(value.isNotNull() & changed.isNotNull(), changed).otherwise(F.col(name))


def amount_after(plan: FaultPlan, name: str = "amount") -> Column:
    """Nudge, change or inflate the typed amount, or garble any amount text.

    Untyped text stays as it is, except that ``amount_malformed`` always writes ``#VALUE!``.
    """
    f = plan.spec.field(name)
    value = typed(F.col(name), f)
    cents = F.lit(10 ** f.scale)
    change = (F.lit(CHANGE_CENTS[0]) + F.pmod(F.col("m"), F.lit(CHANGE_CENTS[1]))).cast("decimal(20,0)") / cents
    rounding = (F.lit(ROUNDING_CENTS).cast("decimal(20,0)") / cents)

    def step(delta: Column) -> Column:
        return money_text(value + (_sign() * delta).cast(f"decimal(20,{f.scale})"), f.scale, f.symbol)

    changed = (F.when(_is("amount_rounding"), step(rounding))
               .when(_is("amount_change"), step(change))
               .when(_is("amount_fat_finger"),
                     money_text(value + F.lit(FAT_FINGER).cast("decimal(20,0)"), f.scale, f.symbol)))
    garbled = F.when(_is("amount_malformed"), F.lit(MALFORMED_AMOUNT))
    return F.coalesce(garbled, F.when(value.isNotNull() & changed.isNotNull(), changed), F.col(name))


def entity_after(plan: FaultPlan, name: str, prefix: str) -> Column:
    """``<prefix>_change`` picks another valid id; ``<prefix>_out_of_range`` pushes it out."""
    f = plan.spec.field(name)
    value = typed(F.col(name), f)
    size = f.high - f.low + 1
    other = F.lit(f.low) + F.pmod(F.pmod(value, F.lit(size)) + F.lit(1 - f.low)
                                     + F.pmod(F.col("m"), F.lit(size - 1)), F.lit(size))
    pushed = F.try_add(value, F.lit(OUT_OF_RANGE_OFFSETS[name]))
    changed = (F.when(_is(f"{prefix}_change"), other.cast("string"))
               .when(_is(f"{prefix}_out_of_range"), pushed.cast("string")))
    return F.when(value.isNotNull() & changed.isNotNull(), changed).otherwise(F.col(name))


ENTITY_PREFIXES = {"client_id": "client", "card_id": "card", "merchant_id": "merchant"}


def null_after(name: str) -> Column:
    """``null_<name>`` blanks the field; the key is never blanked."""
    return F.when(_is(f"null_{name}"), F.lit(None).cast("string")).otherwise(F.col(name))


def corrupted_columns(plan: FaultPlan) -> dict[str, Column]:
    """Each spec column after the row's fault; a row's single fault touches one cell only."""
    spec = plan.spec
    out = {spec.key.name: key_after(plan)}
    for f in spec.fields:
        if f.kind == "timestamp":
            after = date_after(plan, f.name)
        elif f.kind == "money":
            after = amount_after(plan, f.name)
        else:
            after = entity_after(plan, f.name, ENTITY_PREFIXES.get(f.name, f.name))
        out[f.name] = F.when(_is(f"null_{f.name}"), F.lit(None).cast("string")).otherwise(after)
    return out


def corrupted_feed(labelled: DataFrame, plan: FaultPlan) -> DataFrame:
    """The counterparty feed: the spec columns after each row's fault, and nothing else."""
    return labelled.select(*[c.alias(n) for n, c in corrupted_columns(plan).items()])


def fault_counts(labelled: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per ``by`` columns and fault name, clean rows under ``none``."""
    return labelled.groupBy(*by, "fault").agg(F.count(F.lit(1)).alias("rows"))


def expected_outcomes(counts: DataFrame, plan: FaultPlan, by: tuple[str, ...] = ()) -> DataFrame:
    """Turns fault counts into the outcome counts a correct reconciliation reports.

    A moved key counts under both orphan reasons, so the totals exceed the row count by
    the number of moved keys.
    """
    catalogue = F.create_map(*[x for name, labels in plan.outcomes
                               for x in (F.lit(name), F.array(*[F.lit(v) for v in labels]))])
    labels = counts.select(*by, F.explode(F.element_at(catalogue, F.col("fault"))).alias("label"), "rows")
    return labels.groupBy(*by, "label").agg(F.sum("rows").cast("bigint").alias("rows")).where(F.col("rows") > 0)


def expected_label(plan: FaultPlan, side_a_label: str = "MISSING_IN_B") -> Column:
    """The outcome a side-A row must get for its fault; a moved key leaves it ``MISSING_IN_B``."""
    single = {name: (side_a_label if len(labels) > 1 else labels[0]) for name, labels in plan.outcomes}
    catalogue = F.create_map(*[x for name, label in single.items() for x in (F.lit(name), F.lit(label))])
    return F.element_at(catalogue, F.col("fault"))
