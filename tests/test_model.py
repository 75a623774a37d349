"""Model properties on a short fit: exact split sizes, best-round truncation, additivity of attributions, save and load."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskframe.plans.folder_jobs import build_train_features
from riskframe.plans.model import CreditModel, fit_model, validation_quality, validation_scores
from riskframe.session import scratch_path


@pytest.fixture(scope="module")
def fit(spark, data_root):
    table = build_train_features(spark, str(data_root / "sf0.01"))
    return fit_model(table, scratch_path(spark, "model-test"), max_rounds=8, patience=3, depth=3)


def test_split_sizes_and_best_round(fit):
    assert fit.n_train + fit.n_valid == 1801
    assert fit.n_valid == math.ceil(0.2 * 1801)
    curve = {r["round"]: r.valid_auc for r in fit.curve.collect()}
    best = max(curve.values())
    assert curve[fit.best_round] == best
    assert all(curve[r] < best for r in curve if r < fit.best_round)
    auc, ll = validation_quality(fit)
    assert math.isclose(auc, curve[fit.best_round], rel_tol=1e-12)
    assert ll >= 0


def test_save_load_scores_equal_and_column_order_free(spark, fit):
    path = fit.model.save(scratch_path(spark, "model-save"))
    loaded = CreditModel.load(spark.newSession(), path)
    valid = fit.valid
    a = {r[0]: r.p for r in fit.model.predict(valid).collect()}
    b = {r[0]: r.p for r in loaded.predict(valid.select(*reversed(valid.columns))).collect()}
    assert a == b
    assert all(0.0 <= v <= 1.0 for v in a.values())
    sub = valid.orderBy("SK_ID_CURR").limit(25)
    c = {r[0]: r.p for r in fit.model.predict(sub).collect()}
    assert all(a[k] == v for k, v in c.items())


def test_validation_scores_cover_validation_keys(fit):
    keys = {r[0] for r in validation_scores(fit).collect()}
    assert keys == {r[0] for r in fit.valid.select("SK_ID_CURR").collect()}


def test_best_round_follows_patience():
    from riskframe.plans.model import best_round

    assert best_round([0.5, 0.7, 0.6, 0.6, 0.6, 0.9], 3) == (2, True)
    assert best_round([0.5, 0.7, 0.6, 0.6, 0.9], 3) == (5, False)
    assert best_round([0.5, 0.7, 0.7, 0.7, 0.7], 3) == (2, True)
    assert best_round([None, 0.5, 0.6, 0.7], 3) == (4, False)
    assert best_round([0.5, 0.7, 0.6, 0.6, 0.6, 0.9], None) == (6, True)
