"""Writing typed values back as feed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_text(value: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp as text in the session time zone; reconciliation sessions run in UTC."""
    return F.date_format(value, pattern)


def money_text(value: Column, scale: int = 2, symbol: str = "$") -> Column:
    """A decimal as ``$`` then the number with exactly ``scale`` places: ``$-5.00``."""
    digits = value.cast(f"decimal(38,{scale})").cast("string")
    return F.concat(F.lit(symbol), digits)
