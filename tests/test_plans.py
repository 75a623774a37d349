"""Physical plan shape: one shuffle per rollup, pruned scans, no Python in the feature path."""

from __future__ import annotations

import pytest

from riskframe.plans import folder_jobs as fj


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [fj.bureau_features, fj.prev_features])
def test_rollup_has_one_exchange(spark, data_root, capsys, job):
    plan = _plan(job(spark, str(data_root / "sf0.01")), capsys)
    assert plan.count("- Exchange (") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feature_table_prunes_and_stays_in_jvm(spark, data_root, capsys):
    plan = _plan(fj.build_train_features(spark, str(data_root / "sf0.01")), capsys)
    assert "Python" not in plan
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    bureau_scan = next(s for s in scans if "SK_ID_BUREAU" in s)
    assert "AMT_CREDIT_SUM_LIMIT" not in bureau_scan and "CREDIT_TYPE" not in bureau_scan
    app_scan = next(s for s in scans if "TARGET" in s)
    assert "COMMONAREA_AVG" not in app_scan and "FLAG_DOCUMENT_2:" not in app_scan


def test_rollup_filter_reaches_scan(spark, data_root, capsys):
    plan = _plan(fj.bureau_features(spark, str(data_root / "sf0.01")), capsys)
    assert "PushedFilters: [IsNotNull(SK_ID_CURR)]" in plan
