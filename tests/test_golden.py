"""Small hand-built tables with known answers: nulls, zero divisors, sentinels, unknown statuses, orphan keys."""

from __future__ import annotations

import math

import pytest

from riskframe.operators import metrics
from riskframe.plans.features import feature_table

APP_SCHEMA = (
    "SK_ID_CURR bigint, TARGET int, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, "
    "DAYS_EMPLOYED bigint, OCCUPATION_TYPE string, FLAG_DOCUMENT_3 int, FLAG_DOCUMENT_30 int, FLAG_MOBIL int"
)
APPS = [
    (1, 0, 100.0, 200.0, 10.0, -500, "A", 1, 0, 1),
    (2, 1, 0.0, 300.0, 30.0, 365243, None, 0, 0, 1),
    (3, 0, 200.0, 100.0, None, -10, "B", 1, 1, 1),
    (4, 1, None, 50.0, 5.0, None, "A", 0, 0, 1),
]
BUREAU_SCHEMA = (
    "SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_ACTIVE string, DAYS_CREDIT bigint, CREDIT_DAY_OVERDUE bigint, "
    "AMT_CREDIT_SUM_OVERDUE double, CNT_CREDIT_PROLONG bigint, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM double"
)
BUREAU = [
    (1, 10, "Active", -100, 5, 20.0, 1, 50.0, 100.0),
    (1, 11, "Closed", -300, 0, 0.0, 0, None, 200.0),
    (1, None, "Sold", -200, 0, 0.0, 2, -10.0, 50.0),
    (2, 12, "Bad debt", -50, 90, 70.0, 0, None, None),
    (3, 13, None, -20, 0, 0.0, 0, 5.0, 10.0),
    (9, 14, "Active", -1, 0, 0.0, 0, 1.0, 1.0),
    (None, 15, "Active", -1, 0, 0.0, 0, 1.0, 1.0),
]
PREV_SCHEMA = (
    "SK_ID_CURR bigint, SK_ID_PREV bigint, NAME_CONTRACT_STATUS string, AMT_APPLICATION double, AMT_CREDIT double, "
    "AMT_ANNUITY double, CNT_PAYMENT double, DAYS_DECISION bigint"
)
PREV = [
    (1, 20, "Approved", 100.0, 100.0, 10.0, 12.0, -30),
    (1, 21, "Refused", 400.0, 200.0, 40.0, 24.0, -10),
    (1, 22, "Pending", 0.0, 50.0, None, None, -5),
    (2, 23, "Canceled", 0.0, 0.0, None, None, -7),
    (3, 24, "Pending", 10.0, None, 1.0, 6.0, -9),
]

# Expected features per key (1, 2, 3, 4) worked out by hand from the rules.
EXPECTED = {
    "DAYS_EMPLOYED": (-500, None, -10, None),
    "OCCUPATION_TYPE": ("A", "__MISSING__", "B", "A"),
    "CREDIT_TO_INCOME": (2.0, None, 0.5, None),
    "ANNUITY_TO_INCOME": (0.1, None, None, None),
    "BUREAU_CNT": (2, 1, 1, None),
    "BUREAU_DAYS_CREDIT_MAX": (-100, -50, -20, None),
    "BUREAU_DAYS_CREDIT_AVG": (-200.0, -50.0, -20.0, None),
    "BUREAU_CREDIT_DAY_OVERDUE_MAX": (5, 90, 0, None),
    "BUREAU_AMT_CREDIT_SUM_OVERDUE_SUM": (20.0, 70.0, 0.0, None),
    "BUREAU_CNT_CREDIT_PROLONG_SUM": (3, 0, 0, None),
    "BUREAU_AMT_CREDIT_SUM_DEBT_MAX": (50.0, None, 5.0, None),
    "BUREAU_AMT_CREDIT_SUM_DEBT_SUM": (40.0, 0.0, 5.0, None),
    "BUREAU_AMT_CREDIT_SUM_SUM": (350.0, 0.0, 10.0, None),
    "BUREAU_ACTIVE_CNT": (1, 0, None, None),
    "BUREAU_BAD_DEBT_CNT": (0, 1, None, None),
    "BUREAU_CLOSED_CNT": (1, 0, None, None),
    "BUREAU_SOLD_CNT": (1, 0, None, None),
    "PREV_APP_CNT": (3, 1, 1, None),
    "PREV_APP_AMT_CREDIT_SUM": (350.0, 0.0, 0.0, None),
    "PREV_APP_AMT_CREDIT_MAX": (200.0, 0.0, None, None),
    "PREV_APP_CREDIT_APP_RATIO_AVG": (0.75, None, None, None),
    "PREV_APP_ANNUITY_CREDIT_RATIO_AVG": (0.15, None, None, None),
    "PREV_APP_CNT_PAYMENT_AVG": (18.0, None, 6.0, None),
    "PREV_APP_LAST_DAYS_DECISION": (-5, -7, -9, None),
    "PREV_APP_ANNUITY_CREDIT_AVG": (25.0, None, 1.0, None),
    "PREV_APP_APPROVED_RATE": (0.5, 0.0, None, None),
    "PREV_APP_REFUSED_RATE": (0.5, 0.0, None, None),
}


@pytest.fixture(scope="module")
def golden(spark):
    apps = spark.createDataFrame(APPS, APP_SCHEMA)
    bureau = spark.createDataFrame(BUREAU, BUREAU_SCHEMA)
    prev = spark.createDataFrame(PREV, PREV_SCHEMA)
    return feature_table(apps, bureau, prev)


def test_golden_feature_table(golden):
    rows = {r.SK_ID_CURR: r.asDict() for r in golden.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert "FLAG_DOCUMENT_30" not in golden.columns and "FLAG_MOBIL" not in golden.columns
    assert "FLAG_DOCUMENT_3" in golden.columns
    for col, values in EXPECTED.items():
        for key, want in zip((1, 2, 3, 4), values):
            got = rows[key][col]
            if isinstance(want, float):
                assert got is not None and math.isclose(got, want, rel_tol=1e-12), (col, key, got, want)
            else:
                assert got == want, (col, key, got, want)


def test_scoring_table_drops_stray_label(spark):
    apps = spark.createDataFrame(APPS, APP_SCHEMA)
    empty_b = spark.createDataFrame([], BUREAU_SCHEMA)
    empty_p = spark.createDataFrame([], PREV_SCHEMA)
    t = feature_table(apps, empty_b, empty_p, label=None)
    assert "TARGET" not in t.columns
    assert t.where("BUREAU_CNT IS NOT NULL OR PREV_APP_CNT IS NOT NULL").count() == 0


def test_auc_with_tie_and_log_loss(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double")
    assert math.isclose(metrics.roc_auc(df, "s", "y"), 0.875)
    assert math.isclose(metrics.log_loss(df, "s", "y"), 0.438905, rel_tol=1e-5)
