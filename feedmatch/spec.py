"""Declarative description of two transaction feeds and of one reconciliation run.

A :class:`FeedSpec` names the join key and the compared fields, in priority order. Each
:class:`FieldSpec` says how its text is typed, which values are valid, when two values
agree and which break label a disagreement gets. Operators read everything they need
from the spec, so the same code reconciles any pair of feeds; ``CARD_TRANSACTIONS`` is
the preset for the card-transaction feeds.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone
from decimal import Decimal

INTEGER = "integer"
TIMESTAMP = "timestamp"
MONEY = "money"
TEXT = "text"

UTC = timezone.utc

# Outcome vocabulary: the seven pair statuses and the six quarantine reasons.
MATCHED = "MATCHED"
MULTI_BREAK = "MULTI_BREAK"
STATUSES = ("MATCHED", "DATE_BREAK", "AMOUNT_BREAK", "CLIENT_BREAK", "CARD_BREAK",
            "MERCHANT_BREAK", "MULTI_BREAK")
NULL_VALUE = "NULL_VALUE"
UNPARSEABLE = "UNPARSEABLE"
OUT_OF_DOMAIN = "OUT_OF_DOMAIN"
DUPLICATE_ID = "DUPLICATE_ID"
MISSING_IN_A = "MISSING_IN_A"
MISSING_IN_B = "MISSING_IN_B"
REASONS = ("NULL_VALUE", "UNPARSEABLE", "OUT_OF_DOMAIN", "DUPLICATE_ID", "MISSING_IN_A",
           "MISSING_IN_B")


@dataclass(frozen=True)
class FieldSpec:
    """One text column of a feed.

    ``kind`` picks the parser: ``integer`` (optional sign and digits), ``timestamp``
    (one strict pattern or one of ``other_patterns``, read as UTC), ``money`` (optional leading
    currency symbol, then a decimal rounded to ``scale`` places) or ``text`` (as it is). ``low``/``high`` bound valid values,
    inclusive, and ``None`` leaves that side open, except that ``high=None`` on a
    timestamp means the run's ``as_of`` time. ``tolerance`` is
    the largest gap that still agrees (seconds for timestamps); ``None`` means the two
    values must be equal. ``break_label`` names the status of a pair that differs on
    this field alone.
    """

    name: str
    kind: str
    low: object = None
    high: object = None
    tolerance: object = None
    break_label: str | None = None
    pattern: str = "yyyy-MM-dd HH:mm:ss"
    other_patterns: tuple[str, ...] = ()
    symbol: str = "$"
    precision: int = 12
    scale: int = 2

    @property
    def sql_type(self) -> str:
        if self.kind == INTEGER:
            return "bigint"
        if self.kind == TIMESTAMP:
            return "timestamp"
        if self.kind == TEXT:
            return "string"
        return f"decimal({self.precision},{self.scale})"


@dataclass(frozen=True)
class FeedSpec:
    """The key and the compared fields of a feed, in the order problems are reported."""

    key: FieldSpec
    fields: tuple[FieldSpec, ...]
    sides: tuple[str, str] = ("a", "b")

    @property
    def columns(self) -> list[str]:
        """Raw text columns a feed must provide: the key, then the fields."""
        return [self.key.name] + [f.name for f in self.fields]

    def field(self, name: str) -> FieldSpec:
        for f in (self.key, *self.fields):
            if f.name == name:
                return f
        raise KeyError(name)


@dataclass(frozen=True)
class RunSpec:
    """Identity and clock of one run.

    ``as_of`` is the latest valid transaction time; ``run_time`` stamps the outputs.
    Both default to the moment the spec is built, so pass them to make runs repeatable.
    """

    as_of: datetime = field(default_factory=lambda: datetime.now(UTC).replace(microsecond=0))
    run_time: datetime | None = None

    @property
    def loaded_at(self) -> datetime:
        return (self.run_time or self.as_of).astimezone(UTC)

    @property
    def run_id(self) -> str:
        return self.loaded_at.strftime("%Y%m%dT%H%M%SZ")


# The card-transaction feeds: key, then the compared fields in priority order.
# Valid ranges are inclusive; dates run from 2010-01-01 to the run's as_of time.
CARD_TRANSACTIONS = FeedSpec(
    key=FieldSpec("id", INTEGER, low=1),
    fields=(
        FieldSpec("date", TIMESTAMP, low=datetime(2010, 1, 1, tzinfo=UTC), high=None,
                  tolerance=60, break_label="DATE_BREAK"),
        FieldSpec("client_id", INTEGER, low=0, high=1998, break_label="CLIENT_BREAK"),
        FieldSpec("card_id", INTEGER, low=0, high=6144, break_label="CARD_BREAK"),
        FieldSpec("amount", MONEY, low=Decimal("-50000"), high=Decimal("50000"),
                  tolerance=Decimal("0.01"), break_label="AMOUNT_BREAK"),
        FieldSpec("merchant_id", INTEGER, low=0, high=100342, break_label="MERCHANT_BREAK"),
    ),
)

# The fixed clock of the stored test loads: as_of and load time 2025-01-01 00:00:00 UTC.
FIXED_RUN = RunSpec(as_of=datetime(2025, 1, 1, tzinfo=UTC))
