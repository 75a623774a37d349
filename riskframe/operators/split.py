"""Exact, reproducible stratified train/validation split.

Each row is ordered by a seeded 64-bit hash of its key, so membership depends
only on the seed and the key.  Per class, the validation quota is
a largest-remainder share of ``ceil(fraction * n)`` rows.  Rows are cut
at the quota in two levels: hash ranges (the top bits of the hash) are counted
per class in a small table whose running totals say how many rows precede each
range; a window partitioned by (class, range) numbers rows inside a range.  No
task ever holds a whole class.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe import config

RANGE_BITS = 12


def class_quotas(counts: dict, fraction: float) -> dict:
    """Validation rows per class: ceil(fraction * n) overall, shared by largest remainder."""
    total = sum(counts.values())
    want = math.ceil(fraction * total - 1e-9)
    exact = {c: fraction * n for c, n in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    rest = want - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), str(c)))
    for c in order[:rest]:
        quota[c] += 1
    return quota


def class_positions(df: DataFrame, key: str, label: str, seed: int) -> tuple[DataFrame, dict]:
    """``df`` with each row's ``position`` in the random order of its class, from 1, and the number of rows per class.

    Rows without a label form a class of their own.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    keyed = df.withColumn("_h", h).withColumn("_r", F.shiftrightunsigned(F.col("_h"), 64 - RANGE_BITS))
    ranges = keyed.groupBy(label, "_r").agg(F.count(F.lit(1)).alias("_n")).collect()  # at most 2^RANGE_BITS rows per class
    before: list[tuple] = []
    counts: dict = {}
    for r in sorted(ranges, key=lambda r: (str(r[label]), r["_r"])):
        before.append((r[label], r["_r"], counts.get(r[label], 0)))
        counts[r[label]] = counts.get(r[label], 0) + r["_n"]
    label_type = df.schema[label].dataType.simpleString()
    cut = df.sparkSession.createDataFrame(before, f"_class {label_type}, _range long, _before long")
    w = Window.partitionBy(label, "_r").orderBy("_h", key)
    placed = keyed.join(F.broadcast(cut), F.col(label).eqNullSafe(F.col("_class")) & (F.col("_r") == F.col("_range")))
    return placed.withColumn("position", F.col("_before") + F.row_number().over(w)).drop("_h", "_r", "_class", "_range", "_before"), counts


def _by_class(label: str, values: dict):
    """The value of each row's class."""
    out = F.lit(None).cast("long")
    for name, value in values.items():
        out = F.when(F.col(label).eqNullSafe(F.lit(name)), F.lit(value)).otherwise(out)
    return out


def stratified_split(
    df: DataFrame,
    key: str = config.KEY,
    label: str = config.LABEL,
    fraction: float = config.VALID_FRACTION,
    seed: int = config.SEED,
) -> DataFrame:
    """``df`` with a boolean ``is_valid`` column marking the validation rows."""
    placed, counts = class_positions(df, key, label, seed)
    return placed.withColumn("is_valid", F.col("position") <= _by_class(label, class_quotas(counts, fraction))).drop("position")


def stratified_folds(df: DataFrame, folds: int, key: str = config.KEY, label: str = config.LABEL, seed: int = config.SEED) -> DataFrame:
    """``df`` with a column ``fold`` from 1 to ``folds``; the folds' row counts differ by at most one within each class."""
    placed, _ = class_positions(df, key, label, seed)
    return placed.withColumn("fold", (F.col("position") % folds + 1).cast("int")).drop("position")
