"""Repair of the history tables: status spellings, rows from after the application, repeated rows."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import nan_to_null

LATE, REPEATED = "after_application", "repeated_row"


def mended_level(column: str, levels: Sequence[str]):
    """The listed level that a text equals apart from the case of A to Z and outer spaces; any other text as it is."""
    plain = F.translate(F.trim(F.col(column)), string.ascii_uppercase, string.ascii_lowercase)
    out = F.col(column)
    for level in levels:
        out = F.when(plain == level.lower(), F.lit(level)).otherwise(out)
    return out


def repair_rows(history: DataFrame, status: str, day: str, levels: Sequence[str]) -> DataFrame:
    """Each different row once with mended status, a ``reason`` and ``n_rows``: null for the row to keep, else why rows go.

    NaN becomes null.  Rows dated on or after day 0 go; of rows that are then equal in every column one stays.  Equal
    rows are counted within tasks first, so a row that repeats many times is no hot spot.  Repairing kept rows again
    changes nothing.
    """
    columns = history.columns
    numbers = {c for c, kind in history.dtypes if kind in ("double", "float")}
    mended = history.select(*[
        mended_level(c, levels).alias(c) if c == status else nan_to_null(F.col(c)).alias(c) if c in numbers else F.col(c) for c in columns
    ])
    counted = mended.groupBy(*columns).agg(F.count(F.lit(1)).alias("times"))

    def part(reason, n):
        return F.struct(reason.cast("string").alias("reason"), n.cast("long").alias("n_rows"))

    times = F.col("times")
    split = F.array(part(F.lit(None), F.lit(1)), part(F.lit(REPEATED), times - 1))
    parts = F.when(F.col(day) >= 0, F.array(part(F.lit(LATE), times))).otherwise(F.filter(split, lambda x: x["n_rows"] > 0))
    return counted.select(*columns, F.inline(parts))
