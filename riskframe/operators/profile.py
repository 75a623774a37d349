"""Table profiles: missing values, shapes, class balance, distinct counts, quantiles, previews.

Every per-column profile is one global aggregate over the table (a single scan
with partial aggregation in each task), unpivoted afterwards into one row per
column.  The result size is bounded by the schema, not the data, so the final
ranking window over it is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import is_missing, nan_to_null, numeric_columns


def _unpivot_struct(items: Sequence[tuple[str, Sequence[Column]]], names: Sequence[str]) -> Column:
    """An array of structs (column_name, position, *values), one per item, ready for ``inline``."""
    structs = [
        F.struct(F.lit(name).alias("column_name"), F.lit(pos).alias("position"), *[v.alias(n) for v, n in zip(vals, names)])
        for pos, (name, vals) in enumerate(items, start=1)
    ]
    return F.array(*structs)


def na_counts(df: DataFrame) -> DataFrame:
    """(column_name, position, na_count, n_rows): NULL, or NaN in floating columns, counts as missing."""
    items = [(f.name, [F.count_if(is_missing(f.name, f.dataType))]) for f in df.schema.fields]
    agg = df.agg(_unpivot_struct(items, ["na_count"]).alias("cols"), F.count(F.lit(1)).alias("n_rows"))
    return agg.select(F.inline("cols"), "n_rows")


def missing_profile(df: DataFrame) -> DataFrame:
    """One row per column: na_count, na_pct (0 to 100) and rank (1 = highest share, ties by position)."""
    base = na_counts(df).withColumn("na_pct", F.try_divide(F.col("na_count") * 100.0, F.col("n_rows")))
    w = Window.orderBy(F.desc_nulls_last("na_pct"), "position")
    return base.select(
        "column_name",
        F.col("na_count").cast("bigint").alias("na_count"),
        F.col("na_pct").cast("double").alias("na_pct"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def missing_gap(train: DataFrame, test: DataFrame, exclude: Sequence[str] = ("TARGET",)) -> DataFrame:
    """Per column of ``test``: the missing share in each table and their difference (test minus train)."""
    cols = [c for c in test.columns if c not in exclude]
    a = na_counts(train.select(*cols)).select("column_name", "position", F.try_divide(F.col("na_count") * 100.0, F.col("n_rows")).alias("train_na_pct"))
    b = na_counts(test.select(*cols)).select("column_name", F.try_divide(F.col("na_count") * 100.0, F.col("n_rows")).alias("test_na_pct"))
    return (
        a.join(b, "column_name")
        .orderBy("position")
        .select("column_name", "train_na_pct", "test_na_pct", (F.col("test_na_pct") - F.col("train_na_pct")).alias("gap"))
    )


def table_shapes(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, n_columns, n_rows) for each named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit(len(df.columns)).cast("int").alias("n_columns"), "n_rows"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_balance(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """Rows per label value and their share of all rows."""
    w = Window.partitionBy()
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(label, "n_rows", (F.col("n_rows") / F.sum("n_rows").over(w)).alias("share"))


def preview(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest keys, every column; a top-k that does not depend on file layout."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def status_level_counts(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(table_name, status_value, n_rows) for every raw status value, NULL included as its own row."""
    parts = [
        df.groupBy(F.col(col).alias("status_value")).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "status_value", "n_rows"
        )
        for name, (df, col) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_cardinality(df: DataFrame, exact_below: int = 100_000, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per string column.

    A HyperLogLog++ sketch (relative standard error ``rsd``) estimates every
    column in one pass.  Columns whose estimate is below ``exact_below`` are then
    counted exactly from the long (column, value) form: after map-side distinct
    those columns shuffle at most their distinct values, so every count under the
    bound (small counts in particular) is exact and only high-cardinality
    columns keep the sketch's estimate.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    spark = df.sparkSession
    if not text:
        return spark.createDataFrame([], "column_name string, n_distinct bigint")
    items = [(c, [F.approx_count_distinct(c, rsd)]) for c in text]
    est = df.agg(_unpivot_struct(items, ["est"]).alias("cols")).select(F.inline("cols"))
    est_rows = est.collect()  # one row per string column: bounded by the schema
    small = [r.column_name for r in est_rows if r.est < exact_below]
    exact = {}
    if small:
        pairs = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in small])
        long = df.select(F.inline(pairs)).where(F.col("v").isNotNull()).distinct()
        exact = {r.k: r.n for r in long.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(r.column_name, int(exact.get(r.column_name, 0) if r.column_name in small else r.est)) for r in est_rows]
    return spark.createDataFrame(rows, "column_name string, n_distinct bigint")


def approx_quantiles(df: DataFrame, exclude: Sequence[str] = (), qs: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0), accuracy: int = 10000) -> DataFrame:
    """Min, quartiles and max of every numeric column in one pass.

    Inner quantiles come from Spark's Greenwald-Khanna sketch with rank error at
    most n / ``accuracy``; q = 0 and 1 are the exact minimum and maximum.  NaN is
    not a value.  Output: (column_name, q, n, value).
    """
    cols = numeric_columns(df, exclude)
    inner = [q for q in qs if 0.0 < q < 1.0]
    items = []
    for c in cols:
        v = nan_to_null(F.col(c).cast("double"))
        items.append((c, [F.count(v), F.min(v), F.max(v), F.percentile_approx(v, inner, accuracy)]))
    agg = df.agg(_unpivot_struct(items, ["n", "vmin", "vmax", "vq"]).alias("cols")).select(F.inline("cols"))
    qvals = []
    for q in qs:
        if q == 0.0:
            val = F.col("vmin")
        elif q == 1.0:
            val = F.col("vmax")
        else:
            val = F.col("vq")[inner.index(q)]
        qvals.append(F.struct(F.lit(float(q)).alias("q"), val.cast("double").alias("value")))
    return agg.select("column_name", "position", F.col("n").cast("bigint").alias("n"), F.explode(F.array(*qvals)).alias("qv")).select(
        "column_name", F.col("qv.q").alias("q"), "n", F.col("qv.value").alias("value")
    )


# Shares below this floor are raised to it before the logarithm, so a bin that
# is empty on one side adds a large but finite term (a common convention).
PSI_SHARE_FLOOR = 1e-4


def drift_edges(df: DataFrame, columns: Sequence[str], bins: int = 10, accuracy: int = 10000) -> dict[str, list[float]]:
    """Equal-frequency bin edges per column (``bins - 1`` approximate quantiles, duplicates removed).

    One aggregate pass over ``df``; the result holds at most ``bins - 1``
    numbers per column, so it is bounded by the schema.
    """
    qs = [i / bins for i in range(1, bins)]
    row = df.agg(*[F.percentile_approx(nan_to_null(F.col(f"`{c}`").cast("double")), qs, accuracy).alias(f"e{i}") for i, c in enumerate(columns)]).first()
    return {c: sorted(set(row[f"e{i}"] or [])) for i, c in enumerate(columns)}


def _bin_of(c: str, edges: list[float]) -> Column:
    """-1 for a missing value, else the number of edges strictly below it (0 .. len(edges))."""
    v = nan_to_null(F.col(f"`{c}`").cast("double"))
    if edges:
        arr = F.array(*[F.lit(float(e)) for e in edges])
        b = F.size(F.filter(arr, lambda e: e < v))
    else:
        b = F.lit(0)
    return F.when(v.isNull(), F.lit(-1)).otherwise(b)


def _bin_counts(df: DataFrame, edges: dict[str, list[float]], side: str) -> DataFrame:
    """(column_name, bin, side, n) for one table: every row lands in one bin per column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _bin_of(c, e).cast("int").alias("bin")) for c, e in edges.items()])
    return df.select(F.inline(pairs)).groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n")).withColumn("side", F.lit(side))


def population_stability(
    expected: DataFrame,
    actual: DataFrame,
    columns: Sequence[str],
    bins: int = 10,
    floor: float = PSI_SHARE_FLOOR,
) -> DataFrame:
    """Population stability index of every column, ``actual`` against ``expected``, highest drift first.

    Bins are the deciles (for ``bins`` = 10) of ``expected``, plus one bin for
    missing values, so a shift in the missing share counts as drift too.  With
    e and a a bin's share of the rows in each table,
    PSI = sum over bins of (a - e) * ln(a / e), shares floored at ``floor``.
    Columns whose values all fall in one bin still get a PSI (from the missing bin).

    Work: one quantile pass over ``expected``, then one scan of each table in
    which every row adds to at most bins + 1 counters per column (partial
    aggregation keeps the shuffle at columns x bins rows per task).
    Output: (column_name, n_bins, expected_na_pct, actual_na_pct, psi, rank).
    """
    cols = list(columns)
    edges = drift_edges(expected, cols, bins)
    counts = _bin_counts(expected, edges, "e").unionByName(_bin_counts(actual, edges, "a"))
    totals = Window.partitionBy("column_name", "side")
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(totals))
    wide = shares.groupBy("column_name", "bin").agg(
        F.coalesce(F.sum(F.when(F.col("side") == "e", F.col("share"))), F.lit(0.0)).alias("e"),
        F.coalesce(F.sum(F.when(F.col("side") == "a", F.col("share"))), F.lit(0.0)).alias("a"),
    )
    ef = F.greatest(F.col("e"), F.lit(floor))
    af = F.greatest(F.col("a"), F.lit(floor))
    per_col = wide.groupBy("column_name").agg(
        F.sum((af - ef) * F.ln(af / ef)).alias("psi"),
        (F.sum(F.when(F.col("bin") == -1, F.col("e"))) * 100.0).alias("expected_na_pct"),
        (F.sum(F.when(F.col("bin") == -1, F.col("a"))) * 100.0).alias("actual_na_pct"),
    )
    spark = expected.sparkSession
    meta = spark.createDataFrame([(c, i, len(edges[c]) + 1) for i, c in enumerate(cols, start=1)], "column_name string, position int, n_bins int")
    w = Window.orderBy(F.desc_nulls_last("psi"), "position")
    return meta.join(per_col, "column_name", "left").select(
        "column_name",
        "n_bins",
        F.coalesce(F.col("expected_na_pct"), F.lit(0.0)).alias("expected_na_pct"),
        F.coalesce(F.col("actual_na_pct"), F.lit(0.0)).alias("actual_na_pct"),
        "psi",
        F.row_number().over(w).cast("int").alias("rank"),
    )
