"""Boosting that goes on from saved rounds, and ordered category statistics, against plain loops on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators.metrics import auc_by_group
from riskframe.operators.split import stratified_folds, stratified_split
from riskframe.plans import boosting, encode
from riskframe.plans.boosting import Boosting
from riskframe.session import scratch_path


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up applicants whose default follows from two of three numbers."""
    rng = np.random.default_rng(4)
    a, b, c, noise = rng.normal(size=(4, 3000))
    label = (a + (b > 0.5) + 0.5 * noise > 0.8).astype(int)
    data = [(i, int(y), float(x), float(z), float(w)) for i, (y, x, z, w) in enumerate(zip(label, a, b, c))]
    return spark.createDataFrame(data, "id long, y int, a double, b double, label double").repartition(5)


def begin(rows) -> Boosting:
    return Boosting.begin(rows, ["a", "b", "label"], "id", "y", depth=3, rate=0.1, seed=7)


def same(first: Boosting, second: Boosting) -> bool:
    return len(first.trees) == len(second.trees) and all(
        np.array_equal(getattr(s, part), getattr(t, part)) for s, t in zip(first.trees, second.trees) for part in ("features", "cuts", "values", "rows")
    )


def test_a_stopped_run_goes_on_to_the_same_trees(spark, rows):
    whole, stopped = begin(rows), begin(rows)
    whole.grow(rows, "id", "y", 60)
    stopped.grow(rows, "id", "y", 23)
    loaded = Boosting.load(spark.newSession(), stopped.save(spark, scratch_path(spark, "run")))
    loaded.check(rows, "id", "y", depth=3)
    loaded.grow(rows.coalesce(1), "id", "y", 60)
    assert same(whole, loaded)
    with pytest.raises(ValueError, match="depth, training rows"):
        loaded.check(rows.where("id > 5"), "id", "y", depth=4)


def test_trees_find_what_drives_defaults(rows):
    run = begin(rows)
    run.grow(rows, "id", "y", 40)
    local = rows.toPandas()
    margin = run.ensemble().margins(local[["a", "b", "label"]].to_numpy())
    order = np.argsort(np.argsort(margin[:, -1], kind="stable"))
    positive = local["y"].to_numpy() == 1
    auc = (order[positive].sum() - positive.sum() * (positive.sum() - 1) / 2) / (positive.sum() * (~positive).sum())
    assert auc > 0.93
    assert all(t.rows.sum() == len(local) for t in run.trees)
    mean = (1 / (1 + np.exp(-2 * margin[:, -1]))).mean()
    assert mean == pytest.approx(positive.mean(), abs=0.01)


def test_auc_of_every_round_equals_the_exact_metric(spark, rows, monkeypatch):
    run = begin(rows)
    run.grow(rows, "id", "y", 25)
    local = rows.toPandas()
    margins = run.ensemble().margins(local[["a", "b", "label"]].to_numpy())
    long = [(i + 1, float(m), int(y)) for i in range(25) for m, y in zip(margins[:, i], local["y"])]
    exact = {r["g"]: r["auc"] for r in auc_by_group(spark.createDataFrame(long, "g int, m double, y int"), "g", "m", "y").collect()}
    assert run.round_auc(rows, "id", "y") == exact
    monkeypatch.setattr(boosting, "RANGE", 400)
    assert run.round_auc(rows, "id", "y", 21) == {i: exact[i] for i in range(21, 26)}
    assert run.round_auc(rows.where("y = 0"), "id", "y", 25) == {25: None}


def test_the_work_of_a_round_does_not_grow_with_the_trees(rows, monkeypatch):
    run, most = begin(rows), []
    valued = Boosting._valued
    monkeypatch.setattr(Boosting, "_valued", lambda self, kept, f, c, recent: most.append(len(recent)) or valued(self, kept, f, c, recent))
    run.grow(rows, "id", "y", 45)
    assert len(most) == 45 and max(most) < boosting.KEPT


def test_splits_are_searched_on_features_that_lie_side_by_side_in_memory(rows, monkeypatch):
    run, found, splits = begin(rows), [], boosting._splits
    monkeypatch.setattr(boosting, "_splits", lambda bins, *more: found.append(bins.flags.c_contiguous) or splits(bins, *more))
    run.grow(rows, "id", "y", 3)
    assert found == [True] * 3


def test_blocks_of_trees_get_the_leaf_values_of_all_rows_in_few_jobs(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "SAMPLE", 1500)
    passes, settled = [], Boosting._settled
    monkeypatch.setattr(Boosting, "_settled", lambda self, kept, block: passes.append(len(block)) or settled(self, kept, block))
    whole, stopped = begin(rows), begin(rows)
    whole.grow(rows, "id", "y", 60)
    assert len(passes) == boosting.PASSES * 60 / boosting.KEPT
    stopped.grow(rows, "id", "y", 23)
    assert same(stopped, Boosting(**whole.__dict__ | {"trees": whole.trees[:23]}))
    stopped.grow(rows.coalesce(1), "id", "y", 60)
    assert same(whole, stopped)
    local = rows.toPandas()
    bins = np.stack([np.searchsorted(b, local[c]) for b, c in zip(whole.borders, whole.features)])
    margin, label = np.full(len(local), whole.start), local["y"].to_numpy()
    for tree in whole.trees:
        leaf, p = tree.leaf(bins), 1 / (1 + np.exp(-margin))
        step = -whole.rate * np.bincount(leaf, p - label, 8) / (np.bincount(leaf, p * (1 - p), 8) + boosting.SMOOTHING)
        assert np.array_equal(tree.rows, np.bincount(leaf, minlength=8))
        assert tree.values == pytest.approx(step, abs=1e-3)
        margin = margin + tree.values[leaf]


def test_one_pass_sums_slopes_and_curves_exactly(monkeypatch):
    rng = np.random.default_rng(5)
    bins = rng.integers(0, [[40], [64], [2], [3]], (4, 50_000)).astype(np.uint8)
    slope, curve = boosting._slopes(rng.normal(size=50_000), (bins[1] > 30).astype(int))
    weight, factor, unit = boosting._packed(slope, curve)
    assert weight.cumsum()[-1] == np.rint(slope / unit).sum() * factor + np.rint(curve / unit).sum()
    assert np.abs(weight).sum() < 2**53 and unit < boosting.UNIT / 1000

    passes, sums = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda x, w=None, minlength=0: passes.append(minlength > 64) or sums(x, w, minlength))
    features, cuts = boosting._splits(bins, boosting._paired(bins), slope, curve, 2)
    assert sum(passes) == 2 * len(boosting._paired(bins))  # one for each pair of columns and level
    monkeypatch.undo()

    def gain(leaf: np.ndarray) -> float:
        slopes, curves = (np.bincount(leaf, w) for w in (slope, curve))
        return (slopes**2 / (curves + boosting.SMOOTHING * boosting.UNIT)).sum()

    leaf = np.zeros(50_000, dtype=int)
    for feature, cut in zip(features, cuts, strict=True):
        best = max(gain(2 * leaf + (own > c)) for own in bins for c in range(own.max()))
        leaf = 2 * leaf + (bins[feature] > cut)
        assert gain(leaf) == pytest.approx(best, rel=1e-6)


def test_no_rows_can_not_train(rows):
    with pytest.raises(ValueError, match="no labelled rows"):
        begin(rows.where("id < 0"))


def test_ordered_statistics_equal_a_loop(spark, monkeypatch):
    monkeypatch.setattr(encode, "STRETCH_ROWS", 30)
    rng = np.random.default_rng(2)
    levels = ["x", "X", "x ", None, "rare", "__MISSING__"]
    data = [(i * 7, int(rng.random() < 0.3), levels[rng.choice(6, p=[0.5, 0.2, 0.1, 0.1, 0.01, 0.09])], "same", bool(rng.random() < 0.2)) for i in range(400)]
    split = spark.createDataFrame(data, "k long, t int, c1 string, c2 string, is_valid boolean").repartition(3)
    got = encode.ordered_statistics(split, ["c1", "c2"], "k", "t").collect()
    assert len(got) == 800
    place = {r["k"]: r["position"] for r in got}
    train = sorted((r for r in data if not r[4]), key=lambda r: place[r[0]])
    assert [place[r[0]] for r in train] == list(range(1, len(train) + 1))
    assert [r[0] for r in train] != sorted(r[0] for r in train)
    by_key = {r[0]: r for r in data}
    for r in got:
        column = 2 if r["column_name"] == "c1" else 3
        own = by_key[r["k"]]
        text = own[column] or "__MISSING__"
        before = [t for t in train if (t[column] or "__MISSING__") == text and (own[4] or place[t[0]] < place[own[0]])]
        assert r["n_seen"] == len(before) and r["value"] == pytest.approx((sum(t[1] for t in before) + 0.5) / (len(before) + 1))
        assert (r["position"] is None) == own[4]


def test_folds_and_split_keep_rows_without_a_label(spark):
    data = [(i, None if i % 5 == 0 else int(i % 3 == 0)) for i in range(103)]
    df = spark.createDataFrame(data, "k long, t int")
    split = stratified_split(df, "k", "t")
    assert split.count() == 103 and split.where("is_valid").count() == 21
    folds = stratified_folds(df, 5, "k", "t").groupBy("t", "fold").count().collect()
    for label in (None, 0, 1):
        sizes = [r["count"] for r in folds if r["t"] == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_auc_of_more_pairs_than_64_bits_count(spark):
    from riskframe.operators import metrics

    huge = metrics._pairs(F.lit(4_000_000_000), F.lit(9_000_000_000))
    assert int(spark.range(3).agg(F.sum(huge)).first()[0]) == 3 * 36 * 10**18
    rows = spark.createDataFrame([(0, 0.1, 0), (0, 0.2, 1), (0, 0.2, 0)], "g int, s double, y int")
    assert auc_by_group(rows, "g", "s", "y").first()["auc"] == 0.75
