"""Joins with an explicit, checked broadcast decision."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20
ROW_BYTES = 64  # what a row costs besides its text


def text_bytes(table: DataFrame) -> int:
    """Estimated size of a table in memory: the length of its texts and a fixed cost per row."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in table.dtypes if kind == "string"]
    return table.agg(F.coalesce(F.sum(sum(texts, F.lit(ROW_BYTES))), F.lit(0))).first()[0]


def join_checked(left: DataFrame, right: DataFrame, on, how: str = "left", limit: int = BROADCAST_BYTES) -> DataFrame:
    """Join, broadcasting ``right`` only if it is measured at ``limit`` bytes or less.

    Above that Spark's shuffle join is used, where adaptive execution splits skewed partitions of ``left``.
    """
    return left.join(F.broadcast(right) if text_bytes(right) <= limit else right, on, how)


def join_lookups(
    left: DataFrame, lookups: Sequence[DataFrame], conditions: Sequence[Column], whole: DataFrame, limit: int = BROADCAST_BYTES
) -> DataFrame:
    """Left-join several lookup tables, all parts of ``whole``, which is measured once for all of them as in ``join_checked``."""
    small = text_bytes(whole) <= limit
    for lookup, condition in zip(lookups, conditions, strict=True):
        left = left.join(F.broadcast(lookup) if small else lookup, condition, "left")
    return left
