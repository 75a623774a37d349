"""Operators checked against brute-force computations on small tables built here, odd rows included."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import metrics, profile, split
from riskframe.plans.trees import Ensemble
from riskframe.session import scratch_path
from riskframe.sources import csv


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return tot / (len(pos) * len(neg))


def test_exact_auc_matches_pair_count(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(3):
        for _ in range(400):
            y = int(rng.random() < 0.3)
            s = float(np.round(rng.normal(y * 0.5, 1.0), 1))  # rounding makes many ties
            rows.append((f"g{g}", s, y))
    rows.append(("g0", None, 1))
    rows.append(("g0", float("nan"), 0))
    df = spark.createDataFrame(rows, "g string, s double, y int")
    got = {r.g: r for r in metrics.auc_by_group(df, "g", "s", "y", ranges=8).collect()}
    for g in ("g0", "g1", "g2"):
        sub = [(s, y) for gg, s, y in rows if gg == g and s is not None and not math.isnan(s)]
        want = _brute_auc([s for s, _ in sub], [y for _, y in sub])
        assert math.isclose(got[g].auc, want, rel_tol=1e-12)
        assert got[g].n == len(sub)


def test_binned_auc_close_and_exact_when_few_values(spark):
    rng = np.random.default_rng(3)
    ys = (rng.random(3000) < 0.2).astype(int)
    cont = rng.normal(ys * 0.7, 1.0)
    coarse = np.round(cont)
    df = spark.createDataFrame([(int(y), float(a), float(b)) for y, a, b in zip(ys, cont, coarse)], "y int, a double, b double")
    got = {r.column_name: r.auc for r in metrics.binned_auc(df, ["a", "b"], "y", bins=256).collect()}
    assert abs(got["a"] - _brute_auc(cont, ys)) <= 0.005 * _brute_auc(cont, ys)
    assert math.isclose(got["b"], _brute_auc(coarse, ys), rel_tol=1e-12)


def test_stratified_split_is_exact_and_stable(spark):
    rows = [(k * 7 + 3, int(k % 13 == 0)) for k in range(2000)]
    df = spark.createDataFrame(rows, "SK_ID_CURR bigint, TARGET int")
    a = split.stratified_split(df)
    counts = {(r.TARGET, r.is_valid): r["count"] for r in a.groupBy("TARGET", "is_valid").count().collect()}
    total_valid = counts.get((0, True), 0) + counts.get((1, True), 0)
    assert total_valid == math.ceil(0.2 * 2000)
    for cls in (0, 1):
        n = counts.get((cls, True), 0) + counts.get((cls, False), 0)
        assert abs(counts.get((cls, True), 0) - 0.2 * n) <= 1
    b = split.stratified_split(df.repartition(5).orderBy(F.rand(1)))
    assert a.where("is_valid").select("SK_ID_CURR").exceptAll(b.where("is_valid").select("SK_ID_CURR")).count() == 0
    c = split.stratified_split(df, seed=7)
    assert a.where("is_valid").select("SK_ID_CURR").exceptAll(c.where("is_valid").select("SK_ID_CURR")).count() > 0


def _tiny_ensemble():
    # Two depth-2 trees over three features, with covers and leaf values made up for the test.
    feature = np.array([[0, 1, 2, -1, -1, -1, -1], [2, 0, -1, -1, -1, -1, -1]])
    threshold = np.array([[0.5, 0.3, 0.7, 0, 0, 0, 0], [0.4, 0.6, 0, 0, 0, 0, 0]])
    left = np.array([[1, 3, 5, -1, -1, -1, -1], [1, 3, -1, -1, -1, -1, -1]])
    right = np.array([[2, 4, 6, -1, -1, -1, -1], [2, 4, -1, -1, -1, -1, -1]])
    value = np.array([[0.0, 0.1, -0.2, 0.5, -0.3, 0.2, -0.6], [0.0, 0.3, -0.1, 0.4, -0.2, 0, 0]])
    cover = np.array([[100, 60, 40, 20, 40, 10, 30], [100, 70, 30, 25, 45, 0, 0]], dtype=float)
    return Ensemble(feature, threshold, left, right, value, cover, np.array([1.0, 0.5]), 2)


def _cond_value(ens, t, x, subset, j=0):
    if ens.left[t, j] < 0:
        return ens.value[t, j]
    f = ens.feature[t, j]
    l, r = ens.left[t, j], ens.right[t, j]
    if f in subset:
        return _cond_value(ens, t, x, subset, l if x[f] <= ens.threshold[t, j] else r)
    c = ens.cover[t, j]
    return (ens.cover[t, l] * _cond_value(ens, t, x, subset, l) + ens.cover[t, r] * _cond_value(ens, t, x, subset, r)) / c


def test_csv_round_trip_keeps_odd_text(spark):
    # Made-up rows with awkward text: commas, quotes, spaces, non-ASCII letters, the word NA, empty text.
    rows = [
        (1, 'a, "quoted" value', 1.5),
        (2, "  padded  ", None),
        (3, "Žluťoučký kůň", -0.0),
        (4, "NA", 1e-300),
        (5, "", 123456789.123456789),
        (6, None, float("nan")),
        (7, "line\nbreak", 2.0),
    ]
    df = spark.createDataFrame(rows, "k bigint, t string, v double")
    path = scratch_path(spark, "csv-test")
    csv.write_csv(df, path)
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path, df.schema)
    got = sorted((r.k, r.t, r.v) for r in back.collect())
    assert len(got) == len(rows)
    for (k, t, v), (k2, t2, v2) in zip(sorted(rows, key=lambda r: r[0]), got):
        assert (k, t) == (k2, t2)
        assert (v is None and v2 is None) or (math.isnan(v) and math.isnan(v2)) or v == v2


def test_calibration_bands_match_brute_force(spark):
    rng = np.random.default_rng(5)
    p = rng.random(1000)
    y = (rng.random(1000) < p).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(p, y)], "p double, y int")
    bands = metrics.calibration_bands(df, "p", "y", 10).collect()
    assert sum(b.n_rows for b in bands) == 1000
    edges = sorted(set(np.quantile(p, [i / 10 for i in range(1, 10)], method="inverted_cdf")))
    for b in bands:
        lo = edges[b.band - 2] if b.band >= 2 else -np.inf
        hi = edges[b.band - 1] if b.band - 1 < len(edges) else np.inf
        members = (p > lo) & (p <= hi)
        assert abs(b.n_rows - members.sum()) <= 10
        assert abs(b.observed_rate - y[members].mean()) <= 0.1


def _brute_psi(expected, actual, edges, floor=profile.PSI_SHARE_FLOOR):
    def bin_of(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return -1
        return sum(1 for e in edges if e < v)

    def shares(vals):
        out = {}
        for v in vals:
            out[bin_of(v)] = out.get(bin_of(v), 0) + 1
        return {b: n / len(vals) for b, n in out.items()}

    e, a = shares(expected), shares(actual)
    total = 0.0
    for b in set(e) | set(a):
        ef, af = max(e.get(b, 0.0), floor), max(a.get(b, 0.0), floor)
        total += (af - ef) * math.log(af / ef)
    return total, 100.0 * e.get(-1, 0.0), 100.0 * a.get(-1, 0.0)


def test_population_stability_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    n_e, n_a = 600, 400
    e_x = [float(v) for v in rng.normal(0, 1, n_e)]
    a_x = [float(v) for v in rng.normal(0.4, 1.2, n_a)]  # shifted: should drift
    e_c = [1.0] * n_e  # constant on both sides
    a_c = [1.0] * n_a
    e_m = [float(v) if i % 3 else None for i, v in enumerate(rng.integers(0, 5, n_e))]
    a_m = [None] * n_a  # entirely missing on the scored side
    e_x[0], e_x[1] = float("nan"), None  # odd rows: NaN and NULL both count as missing
    exp = spark.createDataFrame(list(zip(e_x, e_c, e_m)), "x double, c double, m double")
    act = spark.createDataFrame(list(zip(a_x, a_c, a_m)), "x double, c double, m double")
    got = {r.column_name: r for r in profile.population_stability(exp, act, ["x", "c", "m"]).collect()}
    edges = profile.drift_edges(exp, ["x", "c", "m"])
    for name, ev, av in (("x", e_x, a_x), ("c", e_c, a_c), ("m", e_m, a_m)):
        psi, e_na, a_na = _brute_psi(ev, av, edges[name])
        assert math.isclose(got[name].psi, psi, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(got[name].expected_na_pct, e_na, abs_tol=1e-9)
        assert math.isclose(got[name].actual_na_pct, a_na, abs_tol=1e-9)
        assert got[name].n_bins == len(edges[name]) + 1
    assert got["c"].psi == 0.0
    assert got["x"].rank == 2 and got["m"].rank == 1
    # The edges are the expected side's deciles.
    present = np.array([v for v in e_x if v is not None and not math.isnan(v)])
    want = sorted(set(np.quantile(present, [i / 10 for i in range(1, 10)], method="inverted_cdf")))
    assert np.allclose(edges["x"], want)


def test_binned_auc_counts_bins_within_tasks(spark):
    rows = spark.range(0, 20_000, 1, 2).selectExpr("cast(id % 3 = 0 as int) y", "if(id % 7 = 0, null, cast(id as double)) a", "double('NaN') b")
    edges = {"a": np.arange(0.0, 20_000, 400)}
    counts = rows.selectExpr("cast(y as long) y", "a `0`", "nullif(b, double('NaN')) `1`").mapInArrow(
        metrics._bin_counts(["a", "b"], edges), "column_name string, bin double, pos long, neg long"
    ).collect()
    assert len(counts) <= 2 * 51
    assert sum(r.pos + r.neg for r in counts) == rows.where("a is not null").count()
    got = {r.column_name: (r.n, r.auc) for r in metrics.binned_auc(rows, ["a", "b"], "y", bins=64).collect()}
    assert got["b"] == (0, None) and got["a"][0] == 17_142
