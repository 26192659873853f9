"""Stable per-row random draws that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_draw(key_text: Column, seed: int, stream: str) -> Column:
    """An integer from 0 to 2**32 - 1 drawn from ``seed:key:stream``.

    It is the first eight hexadecimal digits of the MD5 digest of that text, so rows
    with equal key text get equal draws on any cluster, and a null key draws null.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_text, F.lit(f":{stream}")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
