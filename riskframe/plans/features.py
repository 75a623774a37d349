"""Model-ready feature tables: cleaned applications joined to both history rollups.

Plan shape (one lazy plan): scan applications -> narrow cleaning projection;
scan each history table -> one partial+final aggregate by key; two left joins on
the key.  Each rollup's exchange is hash-partitioned on the key, so a
sort-merge join reuses it and only the applications are shuffled once more;
AQE switches a join to broadcast at run time when a rollup turns out small.
No broadcast is hinted, because the rollups grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe import config
from riskframe.operators.clean import clean_applications, fill_categoricals
from riskframe.operators.rollup import (
    BUREAU_FEATURE_COLUMNS,
    PREV_FEATURE_COLUMNS,
    bureau_features,
    prev_features,
)

RATIO_COLUMNS = tuple(name for name, _, _ in config.INCOME_RATIOS)
HISTORY_COLUMNS = tuple(n for n, _ in BUREAU_FEATURE_COLUMNS) + tuple(n for n, _ in PREV_FEATURE_COLUMNS)


class FeatureSchemaError(ValueError):
    """Raised when scoring features do not line up with the training features."""


def feature_table(
    applications: DataFrame,
    bureau: DataFrame,
    prev: DataFrame,
    key: str = config.KEY,
    label: str | None = config.LABEL,
) -> DataFrame:
    """One row per application: cleaned columns (categoricals filled), ratios, then history features.

    An application without history rows gets NULL in every feature of that
    table, counts included.  History keys without an application leave no trace.
    A stray label column on scoring input is dropped when ``label`` is None.
    """
    apps = applications
    if label is None and config.LABEL in apps.columns:
        apps = apps.drop(config.LABEL)
    cleaned = fill_categoricals(clean_applications(apps))
    joined = cleaned.join(bureau_features(bureau, key), key, "left").join(prev_features(prev, key), key, "left")
    return joined.select(*[F.col(f"`{c}`") for c in cleaned.columns], *HISTORY_COLUMNS)


def model_columns(df: DataFrame, key: str = config.KEY, label: str = config.LABEL) -> list[str]:
    """Feature columns of a feature table: everything but key and label, in order."""
    return [c for c in df.columns if c not in (key, label)]


def compact_view(df: DataFrame, key: str = config.KEY, label: str = config.LABEL) -> DataFrame:
    """Key, label (if any), income ratios and history features of a feature table."""
    head = [key] + ([label] if label in df.columns else [])
    return df.select(*head, *RATIO_COLUMNS, *HISTORY_COLUMNS)


def schema_match_rows(train: DataFrame, score: DataFrame, label: str = config.LABEL) -> list[tuple]:
    """(column, train_position, score_position, train_type, score_type, ok) for every column in either table."""
    t = {f.name: (i, f.dataType.simpleString()) for i, f in enumerate(train.schema.fields, start=1)}
    s = {f.name: (i, f.dataType.simpleString()) for i, f in enumerate(score.schema.fields, start=1)}
    # Positions compare after removing the label, which only the training table has.
    t_wo = {n: i for i, n in enumerate([c for c in train.columns if c != label], start=1)}
    rows = []
    for name in list(t) + [n for n in s if n not in t]:
        tp, tt = t.get(name, (None, None))
        sp, st = s.get(name, (None, None))
        if name == label and sp is None:
            ok = True
        else:
            ok = tp is not None and sp is not None and t_wo.get(name) == sp and tt == st
        rows.append((name, tp, sp, tt, st, ok))
    return rows


def check_schema_match(train_columns: list[tuple[str, str]], score: DataFrame, label: str = config.LABEL) -> None:
    """Fail when ``score`` does not carry the training feature columns in the same order and types."""
    want = [(n, t) for n, t in train_columns if n != label]
    have = [(f.name, f.dataType.simpleString()) for f in score.schema.fields]
    if want != have:
        bad = [w for w, h in zip(want, have) if w != h] or (want[len(have):] + have[len(want):])
        raise FeatureSchemaError(f"scoring features differ from training features, first differences: {bad[:5]}")
