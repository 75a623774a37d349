"""Ranking and probability metrics: exact ROC AUC, binned ROC AUC, log-loss.

Exact AUC needs, for every positive, the number of negatives scored below it.
A global running sum would push all rows of a group through one task, so it is
computed in two levels instead: distinct scores are cut into value ranges by
approximate quantiles; per-range totals (a small table) give the negatives
below each range; a window partitioned by (group, range) adds the negatives
below a score inside its range.  Every task sees about 1/B of a group's
distinct scores.  Sums are kept in integer arithmetic (twice the AUC numerator)
so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import nan_to_null

RANGES = 64
EPS = 1e-15


def _pairs(pos: Column, neg: Column) -> Column:
    """Number of pairs; beyond a few billion rows it outgrows 64 bits."""
    return pos.cast("decimal(19,0)") * neg.cast("decimal(19,0)")


def _bounds(per_score: DataFrame, group: str, ranges: int) -> DataFrame:
    qs = [i / ranges for i in range(1, ranges)]
    return per_score.groupBy(group).agg(F.percentile_approx("s", qs, 10 * ranges).alias("bounds"))


def auc_by_group(df: DataFrame, group: str, score: str, label: str, ranges: int = RANGES) -> DataFrame:
    """(group, n, n_pos, auc) with ties counted one half; rows with NULL or NaN score or label are skipped.

    ``auc`` is NULL when a group lacks either class.
    """
    rows = df.select(
        F.col(group).alias("g"), nan_to_null(F.col(score).cast("double")).alias("s"), F.col(label).cast("long").alias("y")
    ).where(F.col("s").isNotNull() & F.col("y").isNotNull())
    per_score = rows.groupBy("g", "s").agg(F.sum("y").alias("pos"), (F.count(F.lit(1)) - F.sum("y")).alias("neg"))
    bounds = _bounds(per_score, "g", ranges)  # one small row per group
    ranged = per_score.join(F.broadcast(bounds.withColumnRenamed("g", "g2")), F.col("g") == F.col("g2")).select(
        "g", "s", "pos", "neg", F.size(F.array_distinct(F.filter("bounds", lambda b: b < F.col("s")))).alias("r")
    )
    totals = ranged.groupBy("g", "r").agg(F.sum("neg").alias("rneg"))
    wg = Window.partitionBy("g").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    below = totals.select("g", "r", F.coalesce(F.sum("rneg").over(wg), F.lit(0)).alias("neg_before_range"))
    wr = Window.partitionBy("g", "r").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    scored = ranged.join(F.broadcast(below), ["g", "r"]).select(
        "g",
        "pos",
        "neg",
        (F.col("neg_before_range") + F.coalesce(F.sum("neg").over(wr), F.lit(0))).alias("neg_below"),
    )
    twice = _pairs(F.col("pos"), F.lit(2) * F.col("neg_below") + F.col("neg"))
    agg = scored.groupBy("g").agg(
        F.sum(twice).alias("twice_num"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("twice_num").cast("double") / (F.lit(2.0) * F.col("n_pos") * F.col("n_neg")))
    return agg.select(
        F.col("g").alias(group),
        (F.col("n_pos") + F.col("n_neg")).cast("bigint").alias("n"),
        F.col("n_pos").cast("bigint").alias("n_pos"),
        auc.alias("auc"),
    )


def roc_auc(df: DataFrame, score: str, label: str) -> float | None:
    """Exact ROC AUC of one score column against a 0/1 label (ties one half)."""
    row = auc_by_group(df.withColumn("_g", F.lit(0)), "_g", score, label).first()
    return None if row is None else row.auc


def long_scores(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """(column_name, s, y) rows: every listed column's value next to the label."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(f"`{c}`").cast("double")).alias("s")) for c in columns]
    )
    return df.select(F.col(label).alias("y"), F.inline(pairs))


def column_auc(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """(column_name, n, n_pos, auc) for each column used as a score for ``label`` = 1."""
    spark = df.sparkSession
    res = auc_by_group(long_scores(df, columns, label), "column_name", "s", "y")
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    return (
        names.join(res, "column_name", "left")
        .orderBy("_pos")
        .select(
            "column_name",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
            "auc",
        )
    )


def _bin_counts(columns: Sequence[str], edges: dict):
    """Positives and negatives of each column's bins; a column without edges is binned by value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {c: np.zeros((2, len(e) + 1), dtype=np.int64) for c, e in edges.items() if e is not None}

        def counted(name: str, bins: np.ndarray, pos: np.ndarray, neg: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([name] * len(bins), pa.string()), pa.array(bins, pa.float64()), pa.array(pos, pa.int64()), pa.array(neg, pa.int64())],
                names=["column_name", "bin", "pos", "neg"],
            )

        for batch in batches:
            label = batch.column("y").to_numpy()
            for i, name in enumerate(columns):
                column = batch.column(str(i))
                if name not in edges or column.null_count == len(column):
                    continue
                there = column.is_valid().to_numpy(zero_copy_only=False)
                value, y = column.drop_null().to_numpy(), label[there]
                if name in totals:
                    place, size = np.searchsorted(edges[name], value), totals[name].shape[1]
                    pos = np.bincount(place, y, size).astype(np.int64)
                    totals[name] += [pos, np.bincount(place, minlength=size) - pos]
                else:
                    distinct, place = np.unique(value, return_inverse=True)
                    pos = np.bincount(place, y).astype(np.int64)
                    yield counted(name, distinct, pos, np.bincount(place) - pos)
        for name, (pos, neg) in totals.items():
            seen = np.flatnonzero(pos + neg)
            yield counted(name, seen, pos[seen], neg[seen])

    return run


def binned_auc(df: DataFrame, columns: Sequence[str], label: str, bins: int = 4096) -> DataFrame:
    """Approximate AUC per column from an equal-frequency histogram of ``bins`` bins.

    A score's bin is the number of approximate quantile boundaries below it;
    pairs inside one bin count one half, so the error is at most the share of
    positive-negative pairs that share a bin.  A column with at most ``bins``
    distinct values is binned by value and gets its exact AUC.  One pass builds
    the sketch, one counts the bins within each task; the running sum runs over at
    most ``bins`` rows per column.
    """
    spark = df.sparkSession
    long = long_scores(df, columns, label).where(F.col("s").isNotNull() & F.col("y").isNotNull())
    qs = [i / bins for i in range(1, bins)]
    sketch = long.groupBy("column_name").agg(
        F.percentile_approx("s", qs, 10 * bins).alias("bounds"), F.approx_count_distinct("s", 0.01).alias("nd")
    )
    edges = {r.column_name: None if r.nd <= bins // 2 else np.unique(r.bounds) for r in sketch.collect()}  # at most ``bins`` numbers a column
    values = [nan_to_null(F.col(f"`{c}`").cast("double")).alias(str(i)) for i, c in enumerate(columns)]
    rows = df.where(F.col(label).isNotNull()).select(F.col(label).cast("long").alias("y"), *values)
    counts = rows.mapInArrow(_bin_counts(columns, edges), "column_name string, bin double, pos long, neg long")
    by_bin = counts.groupBy("column_name", "bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    w = Window.partitionBy("column_name").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    twice = _pairs(F.col("pos"), F.lit(2) * F.coalesce(F.sum("neg").over(w), F.lit(0)) + F.col("neg"))
    agg = by_bin.select("column_name", "pos", "neg", twice.alias("t")).groupBy("column_name").agg(
        F.sum("t").alias("t"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("t").cast("double") / (F.lit(2.0) * F.col("n_pos") * F.col("n_neg")))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    return (
        names.join(agg, "column_name", "left")
        .orderBy("_pos")
        .select(
            "column_name",
            F.coalesce(F.col("n_pos") + F.col("n_neg"), F.lit(0)).cast("bigint").alias("n"),
            F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
            auc.alias("auc"),
        )
    )


def clipped(p: Column, eps: float = EPS) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def log_loss_expr(p: Column, y: Column, eps: float = EPS) -> Column:
    pc = clipped(p, eps)
    return -(y * F.ln(pc) + (F.lit(1) - y) * F.ln(F.lit(1.0) - pc))


def log_loss(df: DataFrame, prob: str, label: str) -> float | None:
    row = df.agg(F.avg(log_loss_expr(F.col(prob), F.col(label).cast("double")))).first()
    return row[0]


def score_log_loss(df: DataFrame, columns: Sequence[str], label: str, invert: bool = True) -> DataFrame:
    """(column_name, n, log_loss) reading each column (or 1 minus it) as a probability of ``label`` = 1."""
    y = F.col(label).cast("double")
    items = []
    for c in columns:
        v = nan_to_null(F.col(f"`{c}`").cast("double"))
        p = (F.lit(1.0) - v) if invert else v
        items.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(v).cast("bigint").alias("n"),
                F.avg(F.when(v.isNotNull(), log_loss_expr(p, y))).alias("log_loss"),
            )
        )
    return df.agg(F.array(*items).alias("cols")).select(F.inline("cols"))


def calibration_bands(df: DataFrame, prob: str, label: str, bins: int = 10) -> DataFrame:
    """Rows cut into ``bins`` equal-frequency bands of ``prob``: band, n_rows, mean_predicted, observed_rate.

    Band edges come from one approximate-quantile pass (``bins - 1`` numbers,
    folded into the plan as a literal array); a row's band is one plus the
    number of distinct edges below its score, so equal scores share a band.
    Rows are then counted per band in one aggregate.
    """
    found = df.agg(F.percentile_approx(prob, [i / bins for i in range(1, bins)], 10000)).first()[0] or []
    edges = F.array(*[F.lit(float(e)) for e in found]) if found else F.array().cast("array<double>")
    banded = df.withColumn("band", (F.size(F.array_distinct(F.filter(edges, lambda b: b < F.col(prob)))) + 1).cast("int"))
    return (
        banded.groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(prob).alias("mean_predicted"),
            F.avg(F.col(label).cast("double")).alias("observed_rate"),
        )
        .orderBy("band")
    )
