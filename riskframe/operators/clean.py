"""Projections and cleaning of application tables.

All steps are narrow (row-local) projections that Catalyst fuses into the scan's
whole-stage-codegen span, so cleaning costs one pass and no shuffle.  Column
names are matched exactly and case-sensitively in Python before a single
``select``, because Spark's own ``drop`` matches names case-insensitively.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe import config
from riskframe.functions.columns import nan_to_null, safe_ratio


def column_plan(
    columns: Sequence[str],
    drop: Iterable[str] = config.STATIC_DROP,
    key: str = config.KEY,
    label: str = config.LABEL,
    prefix: str = config.DOCUMENT_PREFIX,
    prefix_keep: str = config.DOCUMENT_KEEP,
) -> list[tuple[str, int, bool, str]]:
    """(column, position, kept, reason) for every column, in input order.

    Reasons: 'key', 'label', 'static_drop', 'document_flag' or 'feature'.
    """
    dropped = set(drop)
    plan = []
    for pos, name in enumerate(columns, start=1):
        if name == key:
            plan.append((name, pos, True, "key"))
        elif name == label:
            plan.append((name, pos, True, "label"))
        elif name in dropped:
            plan.append((name, pos, False, "static_drop"))
        elif name.startswith(prefix) and name != prefix_keep:
            plan.append((name, pos, False, "document_flag"))
        else:
            plan.append((name, pos, True, "feature"))
    return plan


def column_plan_frame(spark: SparkSession, df: DataFrame, **kw) -> DataFrame:
    """The column plan of ``df`` as a DataFrame (column_name, position, kept, reason)."""
    schema = "column_name string, position int, kept boolean, reason string"
    return spark.createDataFrame(column_plan(df.columns, **kw), schema)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns, ignoring absent ones; exact, case-sensitive names."""
    gone = set(names)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in gone])


def drop_by_prefix(df: DataFrame, prefix: str = config.DOCUMENT_PREFIX, keep: str = config.DOCUMENT_KEEP) -> DataFrame:
    """Drop every column starting with ``prefix`` except exactly ``keep``."""
    return drop_columns(df, [c for c in df.columns if c.startswith(prefix) and c != keep])


def sentinel_to_null(df: DataFrame, column: str = "DAYS_EMPLOYED", code: int = config.DAYS_EMPLOYED_SENTINEL) -> DataFrame:
    """Turn ``code`` in ``column`` into NULL, if the column exists; everything else unchanged."""
    if column not in df.columns:
        return df
    return df.withColumn(column, F.nullif(F.col(column), F.lit(code).cast(df.schema[column].dataType)))


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Fold NaN into NULL in every floating-point column."""
    return df.select(
        *[
            nan_to_null(f.name, f.dataType).alias(f.name)
            if isinstance(f.dataType, (T.FloatType, T.DoubleType))
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def ratio_columns(df: DataFrame, ratios: Iterable[tuple[str, str, str]]) -> dict[str, Column]:
    """Ratio expressions for the (output, dividend, divisor) triples whose inputs exist."""
    have = set(df.columns)
    return {out: safe_ratio(F.col(a), F.col(b)) for out, a, b in ratios if a in have and b in have}


def add_ratios(df: DataFrame, ratios: Iterable[tuple[str, str, str]] = config.INCOME_RATIOS) -> DataFrame:
    """Append guarded ratios (NULL on a NULL/NaN input or a zero divisor); skip a ratio with an absent input."""
    exprs = ratio_columns(df, ratios)
    return df.withColumns(exprs) if exprs else df


def require_columns(df: DataFrame, names: Iterable[str], table: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required columns: {', '.join(missing)}")


def clean_applications(df: DataFrame) -> DataFrame:
    """Static drops, document-flag drop, sentinel, NaN folding and the two income ratios.

    The same function serves labelled and to-be-scored applications; the key and
    label (when present) are kept, so rows keep their identity.
    """
    kept = [name for name, _, keep, _ in column_plan(df.columns) if keep]
    out = df.select(*[F.col(f"`{c}`") for c in kept])
    out = sentinel_to_null(nan_to_null_all(out))
    return add_ratios(out, config.INCOME_RATIOS)


def income_ratios(df: DataFrame, key: str = config.KEY) -> DataFrame:
    """Key plus the two income ratios for every application row."""
    return df.select(F.col(key), *[e.alias(n) for n, e in ratio_columns(df, config.INCOME_RATIOS).items()])


def fill_categoricals(df: DataFrame, columns: Iterable[str] = config.CATEGORICALS, token: str = config.MISSING_TOKEN) -> DataFrame:
    """Replace NULL in the given (present) categoricals with ``token``; other text is kept byte for byte."""
    fill = {c: F.coalesce(F.col(c).cast("string"), F.lit(token)) for c in columns if c in df.columns}
    return df.withColumns(fill) if fill else df


def application_columns_after_cleaning(columns: Sequence[str]) -> list[str]:
    """Kept application columns other than key and label, in input order."""
    return [name for name, _, keep, reason in column_plan(columns) if keep and reason == "feature"]
