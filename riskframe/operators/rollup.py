"""Per-applicant rollups of the two history tables.

Each rollup is a single ``groupBy(key).agg(...)``: the status counts and rates
are fused into the same aggregate with ``count_if``, so a history table is
scanned once and shuffled once.  Every aggregate is algebraic (count, sum, max,
avg), so Spark combines partial results on the map side before the shuffle; a
placeholder applicant that owns a large share of the rows therefore sends one
partial row per map task, not its raw rows.

The aggregate expressions are exposed as lists so that the streaming rollups
and the incremental feature-table merge use exactly the same definitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import config
from riskframe.functions.columns import nan_to_null, safe_ratio, sum0


def _num(df: DataFrame, name: str) -> Column:
    """A numeric input column with NaN folded into NULL."""
    return nan_to_null(name, df.schema[name].dataType)


def _status_count(status: Column, value: str) -> Column:
    """Rows whose status equals ``value`` exactly; NULL when the key has no non-null status."""
    return F.when(F.count(status) > 0, F.count_if(status == F.lit(value)))


# ---------------------------------------------------------------- bureau

BUREAU_AGGREGATE_COLUMNS = (
    ("BUREAU_CNT", "bigint"),
    ("BUREAU_DAYS_CREDIT_MAX", "bigint"),
    ("BUREAU_DAYS_CREDIT_AVG", "double"),
    ("BUREAU_CREDIT_DAY_OVERDUE_MAX", "bigint"),
    ("BUREAU_AMT_CREDIT_SUM_OVERDUE_SUM", "double"),
    ("BUREAU_CNT_CREDIT_PROLONG_SUM", "bigint"),
    ("BUREAU_AMT_CREDIT_SUM_DEBT_MAX", "double"),
    ("BUREAU_AMT_CREDIT_SUM_DEBT_SUM", "double"),
    ("BUREAU_AMT_CREDIT_SUM_SUM", "double"),
)
BUREAU_STATUS_FEATURES = tuple((col, "bigint") for _, col in config.BUREAU_STATUS_COLUMNS)
BUREAU_FEATURE_COLUMNS = BUREAU_AGGREGATE_COLUMNS + BUREAU_STATUS_FEATURES


def bureau_aggregate_exprs(bureau: DataFrame) -> list[Column]:
    """The nine amount and date aggregates of outside debts."""
    b = bureau
    exprs = [
        F.count("SK_ID_BUREAU"),
        F.max(_num(b, "DAYS_CREDIT")),
        F.avg(_num(b, "DAYS_CREDIT")),
        F.max(_num(b, "CREDIT_DAY_OVERDUE")),
        sum0(_num(b, "AMT_CREDIT_SUM_OVERDUE")),
        sum0(_num(b, "CNT_CREDIT_PROLONG")),
        F.max(_num(b, "AMT_CREDIT_SUM_DEBT")),
        sum0(_num(b, "AMT_CREDIT_SUM_DEBT")),
        sum0(_num(b, "AMT_CREDIT_SUM")),
    ]
    return [e.cast(t).alias(n) for e, (n, t) in zip(exprs, BUREAU_AGGREGATE_COLUMNS)]


def bureau_status_exprs(status_col: str = "CREDIT_ACTIVE") -> list[Column]:
    """Exact-match counts of the four known outside-debt statuses."""
    s = F.col(status_col)
    return [_status_count(s, value).cast("bigint").alias(col) for value, col in config.BUREAU_STATUS_COLUMNS]


def bureau_features(bureau: DataFrame, key: str = config.KEY) -> DataFrame:
    """Thirteen outside-debt features per non-null key, in one aggregate."""
    return (
        bureau.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*bureau_aggregate_exprs(bureau), *bureau_status_exprs())
    )


def bureau_aggregates(bureau: DataFrame, key: str = config.KEY) -> DataFrame:
    """The nine amount and date aggregates per non-null key, without status counts."""
    return bureau.where(F.col(key).isNotNull()).groupBy(key).agg(*bureau_aggregate_exprs(bureau))


def status_counts_long(history: DataFrame, status_col: str, key: str = config.KEY) -> DataFrame:
    """(key, status, n_rows) for every co-occurring non-null key and raw status value.

    Status levels are discovered from the data; absent combinations have no row.
    This is the long form of a crosstab and needs no driver-side level list.
    """
    return (
        history.where(F.col(key).isNotNull() & F.col(status_col).isNotNull())
        .groupBy(key, status_col)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


# ---------------------------------------------------------------- previous applications

PREV_AGGREGATE_COLUMNS = (
    ("PREV_APP_CNT", "bigint"),
    ("PREV_APP_AMT_CREDIT_SUM", "double"),
    ("PREV_APP_AMT_CREDIT_MAX", "double"),
    ("PREV_APP_CREDIT_APP_RATIO_AVG", "double"),
    ("PREV_APP_ANNUITY_CREDIT_RATIO_AVG", "double"),
    ("PREV_APP_CNT_PAYMENT_AVG", "double"),
    ("PREV_APP_LAST_DAYS_DECISION", "bigint"),
    ("PREV_APP_ANNUITY_CREDIT_AVG", "double"),
)
PREV_RATE_COLUMNS = (("PREV_APP_APPROVED_RATE", "double"), ("PREV_APP_REFUSED_RATE", "double"))
PREV_FEATURE_COLUMNS = PREV_AGGREGATE_COLUMNS + PREV_RATE_COLUMNS


def history_ratio_exprs(prev: Column | DataFrame) -> dict[str, Column]:
    """Granted-to-asked and annuity-to-granted ratios of an earlier-application row."""
    return {out: safe_ratio(F.col(a), F.col(b)) for out, a, b in config.HISTORY_RATIOS}


def history_ratios(prev: DataFrame) -> DataFrame:
    """Every earlier-application row with its two ratios (NULL where undefined)."""
    r = history_ratio_exprs(prev)
    return prev.select("SK_ID_PREV", config.KEY, *[e.alias(n) for n, e in r.items()])


def prev_aggregate_exprs(prev: DataFrame) -> list[Column]:
    """Eight amount, term and date aggregates; the ratio means are means of row ratios."""
    p = prev
    ratios = history_ratio_exprs(p)
    missing = [c for _, a, b in config.HISTORY_RATIOS for c in (a, b) if c not in p.columns]
    if missing:
        raise ValueError(f"previous_application lacks ratio inputs: {', '.join(sorted(set(missing)))}")
    exprs = [
        F.count("SK_ID_PREV"),
        sum0(_num(p, "AMT_CREDIT")),
        F.max(_num(p, "AMT_CREDIT")),
        F.avg(ratios["CREDIT_APP_RATIO"]),
        F.avg(ratios["ANNUITY_CREDIT_RATIO"]),
        F.avg(_num(p, "CNT_PAYMENT")),
        F.max(_num(p, "DAYS_DECISION")),
        F.avg(_num(p, "AMT_ANNUITY")),
    ]
    return [e.cast(t).alias(n) for e, (n, t) in zip(exprs, PREV_AGGREGATE_COLUMNS)]


def _prev_known_total(status: Column) -> Column:
    return F.count_if(status.isin([v for v, _ in config.PREV_STATUS_COLUMNS]))


def prev_rate_exprs(status_col: str = "NAME_CONTRACT_STATUS") -> list[Column]:
    """Approved and refused shares among the four known outcomes; NULL on a zero total."""
    s = F.col(status_col)
    total = _prev_known_total(s)
    return [
        F.try_divide(F.count_if(s == F.lit("Approved")), total).cast("double").alias("PREV_APP_APPROVED_RATE"),
        F.try_divide(F.count_if(s == F.lit("Refused")), total).cast("double").alias("PREV_APP_REFUSED_RATE"),
    ]


def prev_features(prev: DataFrame, key: str = config.KEY) -> DataFrame:
    """Ten earlier-application features per non-null key, in one aggregate."""
    return prev.where(F.col(key).isNotNull()).groupBy(key).agg(*prev_aggregate_exprs(prev), *prev_rate_exprs())


def prev_aggregates(prev: DataFrame, key: str = config.KEY) -> DataFrame:
    return prev.where(F.col(key).isNotNull()).groupBy(key).agg(*prev_aggregate_exprs(prev))


def prev_status_counts(prev: DataFrame, key: str = config.KEY, status_col: str = "NAME_CONTRACT_STATUS") -> DataFrame:
    """Counts of the four known statuses (0 when absent) and their total, per key with a non-null status."""
    s = F.col(status_col)
    counts = [F.count_if(s == F.lit(v)).cast("bigint").alias(c) for v, c in config.PREV_STATUS_COLUMNS]
    return (
        prev.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*counts, _prev_known_total(s).cast("bigint").alias("PREV_APP_TOTAL_CNT"), F.count(s).alias("_n_status"))
        .where(F.col("_n_status") > 0)
        .drop("_n_status")
    )


def prev_status_rates(prev: DataFrame, key: str = config.KEY, status_col: str = "NAME_CONTRACT_STATUS") -> DataFrame:
    s = F.col(status_col)
    return (
        prev.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(_prev_known_total(s).cast("bigint").alias("PREV_APP_TOTAL_CNT"), *prev_rate_exprs(status_col))
    )
