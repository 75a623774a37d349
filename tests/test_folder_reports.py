"""Reports over a folder of small made-up tables with known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from riskframe.plans import folder_jobs as fj
from riskframe.session import scratch_path

TRAIN = [
    (1, 0, "a", 1.0, 2.0, 365243), (2, 1, "b", 2.0, 4.0, -10), (3, 0, None, 3.0, 6.5, None), (4, 0, "a", None, float("nan"), -20), (5, 1, "A", 4.0, 7.0, -30),
]
TEST = [(6, "a", 1.0, None, -1), (7, None, None, None, -2)]
BUREAU = [
    (1, 10, "Active", -5), (1, 10, "Active", -5), (1, 11, "active", 3), (None, 12, "Closed", -1), (9, 13, "Sold", -1), (9, None, None, None), (6, 14, "Closed", -9),
]
PREVIOUS = [(20, 1, "Approved", -3), (21, 2, "Refused", 0), (21, 2, "Refused", 0), (22, 8, "other", -1)]


@pytest.fixture(scope="module")
def folder(spark):
    path = scratch_path(spark, "made-tables")
    numbers = "EXT_SOURCE_1 double, EXT_SOURCE_2 double, DAYS_EMPLOYED long"
    tables = {
        "application_train": (TRAIN, f"SK_ID_CURR long, TARGET int, CODE_GENDER string, {numbers}"),
        "application_test": (TEST, f"SK_ID_CURR long, CODE_GENDER string, {numbers}"),
        "bureau": (BUREAU, "SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_ACTIVE string, DAYS_CREDIT long"),
        "previous_application": (PREVIOUS, "SK_ID_PREV long, SK_ID_CURR long, NAME_CONTRACT_STATUS string, DAYS_DECISION long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_shapes_and_classes(spark, folder):
    assert rows(fj.table_shape(spark, folder)) == {("application_train", 6, 5), ("application_test", 5, 2), ("bureau", 4, 7), ("previous_application", 4, 4)}
    assert rows(fj.class_balance(spark, folder)) == {(0, 3, 0.6), (1, 2, 0.4)}


def test_status_levels_are_listed_as_they_are(spark, folder):
    got = rows(fj.status_level_counts(spark, folder))
    assert got == {("bureau", s, n) for s, n in (("Active", 2), ("active", 1), ("Closed", 2), ("Sold", 1), (None, 1))} | {
        ("previous_application", s, n) for s, n in (("Approved", 1), ("Refused", 2), ("other", 1))
    }


def test_missing_shares_of_both_tables(spark, folder):
    got = {r["column_name"]: tuple(r)[1:] for r in fj.train_test_missing_gap(spark, folder).collect()}
    assert got["EXT_SOURCE_2"] == (20.0, 100.0, 80.0) and got["CODE_GENDER"] == (20.0, 50.0, 30.0)
    from riskframe.operators.profile import missing_gap

    train = spark.read.parquet(f"{folder}/application_train.parquet")
    assert all(r["gap"] is None for r in missing_gap(train, train.drop("TARGET").where("false")).collect())


def test_distinct_values_and_quantiles(spark, folder):
    assert {r[0]: r[1] for r in fj.approx_category_cardinality(spark, folder).collect()} == {"CODE_GENDER": 3}
    got = {r["column_name"]: r for r in fj.approx_numeric_quantiles(spark, folder).collect()}
    assert {1.0, 4.0} <= set(tuple(got["EXT_SOURCE_1"])[1:])


def test_preview_has_the_smallest_keys(spark):
    from riskframe.operators.profile import preview

    made = spark.range(100).select((100 - F.col("id")).alias("k"), F.lit("x").alias("t")).repartition(5)
    assert [tuple(r) for r in preview(made, "k", 3).collect()] == [(1, "x"), (2, "x"), (3, "x")]


def test_history_checks(spark, folder):
    counts = {(t, i): n for t, i, n in rows(fj.history_quality_report(spark, folder))}
    assert [counts["bureau", i] for i in ("null_key", "orphan_key", "null_child_id", "repeat", "late", "unknown_status")] == [1, 2, 1, 1, 1, 2]
    assert [counts["previous_application", i] for i in ("null_key", "orphan_key", "null_child_id", "repeat", "late", "unknown_status")] == [0, 1, 0, 1, 2, 1]
    assert rows(fj.orphan_history_keys(spark, folder)) == {("bureau", 9, 2), ("previous_application", 8, 1)}
    assert rows(fj.history_coverage(spark, folder)) == {("application_train", 5, 1, 2, 1, 3), ("application_test", 2, 1, 0, 0, 1)}
    assert sorted(r["reason"] for r in fj.bureau_quarantine(spark, folder).collect()) == ["null_key", "orphan_key", "orphan_key", "unknown_status"]


def test_document_flags_and_sentinel(spark, sf_small):
    kept = sorted((r["position"], r["column_name"]) for r in fj.drop_document_flags(spark, sf_small).collect())
    assert [c for _, c in kept if c.startswith("FLAG_DOCUMENT_")] == ["FLAG_DOCUMENT_3"]
    assert [p for p, _ in kept] == list(range(1, len(kept) + 1))
    plan = fj.application_column_plan(spark, sf_small).collect()
    assert len(plan) == len(spark.read.parquet(f"{sf_small}/application_train.parquet").columns)
    assert all(r[-1] for r in fj.feature_schema_match(spark, sf_small).collect())
