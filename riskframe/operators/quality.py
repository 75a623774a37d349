"""Data-quality checks of the history tables: coverage, dirty-row counts, orphan keys, quarantine.

Counting checks aggregate the history by key first and only then join the
per-key result to the application keys, so a placeholder key that owns a large
share of the rows is collapsed by map-side partial aggregation before any join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import config
from riskframe.operators.joins import join_checked

BUREAU_LEVELS = tuple(v for v, _ in config.BUREAU_STATUS_COLUMNS)
PREV_LEVELS = tuple(v for v, _ in config.PREV_STATUS_COLUMNS)

ISSUES = ("null_key", "orphan_key", "null_child_id", "repeat", "late", "unknown_status")


def application_keys(apps: Sequence[DataFrame], key: str = config.KEY) -> DataFrame:
    """Distinct non-null keys of the given application tables, with a marker column."""
    keys = None
    for a in apps:
        k = a.select(key).where(F.col(key).isNotNull())
        keys = k if keys is None else keys.unionByName(k)
    return keys.distinct().withColumn("_is_app", F.lit(True))


def _unknown_status(status: str, levels: Sequence[str]) -> Column:
    s = F.col(status)
    return s.isNull() | ~s.isin(list(levels))


def history_issue_counts(
    name: str,
    history: DataFrame,
    app_keys: DataFrame,
    child: str,
    date: str,
    status: str,
    levels: Sequence[str],
    key: str = config.KEY,
) -> DataFrame:
    """Six (table_name, issue, n_rows) rows for one history table, zeros included."""
    per_key = history.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    orphan = (
        per_key.where(F.col(key).isNotNull())
        .join(app_keys, key, "left_anti")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_key"))
    )
    flat = history.agg(
        F.count_if(F.col(key).isNull()).alias("null_key"),
        F.count_if(F.col(child).isNull()).alias("null_child_id"),
        F.count_if(F.col(date).isNotNull() & (F.col(date) >= 0)).alias("late"),
        F.count_if(_unknown_status(status, levels)).alias("unknown_status"),
    )
    repeat = (
        history.groupBy(*history.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeat"))
    )
    wide = flat.crossJoin(orphan).crossJoin(repeat)  # three single-row results
    pairs = F.array(*[F.struct(F.lit(i).alias("issue"), F.col(i).cast("bigint").alias("n_rows")) for i in ISSUES])
    return wide.select(F.lit(name).alias("table_name"), F.inline(pairs))


def history_quality_report(bureau: DataFrame, prev: DataFrame, apps: Sequence[DataFrame]) -> DataFrame:
    keys = application_keys(apps)
    b = history_issue_counts("bureau", bureau, keys, "SK_ID_BUREAU", "DAYS_CREDIT", "CREDIT_ACTIVE", BUREAU_LEVELS)
    p = history_issue_counts(
        "previous_application", prev, keys, "SK_ID_PREV", "DAYS_DECISION", "NAME_CONTRACT_STATUS", PREV_LEVELS
    )
    return b.unionByName(p)


def orphan_keys(name: str, history: DataFrame, app_keys: DataFrame, key: str = config.KEY) -> DataFrame:
    """(table_name, key, n_rows) for non-null history keys that no application holds."""
    per_key = history.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return per_key.join(app_keys, key, "left_anti").select(F.lit(name).alias("table_name"), key, "n_rows")


def history_coverage(apps: dict[str, DataFrame], bureau: DataFrame, prev: DataFrame, key: str = config.KEY) -> DataFrame:
    """Per application table: how many applications have bureau rows, earlier applications, both or neither."""
    b_keys = bureau.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_b", F.lit(1))
    p_keys = prev.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_p", F.lit(1))
    parts = []
    for name, app in apps.items():
        j = app.select(key).join(b_keys, key, "left").join(p_keys, key, "left")
        hb, hp = F.col("_b").isNotNull(), F.col("_p").isNotNull()
        parts.append(
            j.agg(
                F.count(F.lit(1)).alias("n_applications"),
                F.count_if(hb).alias("n_with_bureau"),
                F.count_if(hp).alias("n_with_prev"),
                F.count_if(hb & hp).alias("n_with_both"),
                F.count_if(~hb & ~hp).alias("n_with_neither"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_reason(history: DataFrame, app_keys: DataFrame, key: str = config.KEY) -> DataFrame:
    """Every bureau row with ``reason``, the first failing check, or NULL when the row passes.

    The orphan check joins the rows to the set of orphan keys (keys of no
    application), which is small next to the rows and is broadcast only after
    its size is checked.
    """
    orphan = (
        history.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.lit(True).alias("_orphan"))
        .join(app_keys, key, "left_anti")
    )
    flagged = join_checked(history, orphan, key, "left")
    reason = (
        F.when(F.col(key).isNull(), "null_key")
        .when(F.col("_orphan").isNotNull(), "orphan_key")
        .when(F.col("SK_ID_BUREAU").isNull(), "null_bureau_id")
        .when(_unknown_status("CREDIT_ACTIVE", BUREAU_LEVELS), "unknown_status")
    )
    return flagged.select(*[F.col(c) for c in history.columns], reason.alias("reason"))


def split_quarantine(history: DataFrame, app_keys: DataFrame, clean_path: str, quarantine_path: str) -> tuple[str, str]:
    """Write passing rows to ``clean_path`` and failing rows with their reason to ``quarantine_path``.

    The reasoned rows are computed once and cut into two outputs from a
    persisted copy, so the orphan join runs once.
    """
    reasoned = quarantine_reason(history, app_keys).persist()
    try:
        reasoned.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
        reasoned.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    finally:
        reasoned.unpersist()
    return clean_path, quarantine_path
