"""Models and scores in service: safe replacement, retraining, late history, smaller offers and the points scorecard."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskframe import config
from riskframe.operators.split import stratified_split
from riskframe.plans import  scorecard
from riskframe.session import scratch_path
from riskframe.sources import versions


def test_a_failed_write_leaves_the_earlier_version(spark):
    base = scratch_path(spark, "versions")
    assert versions.current(spark, base) is None

    def broken(folder: str) -> None:
        spark.range(5).write.parquet(folder)
        raise OSError("stopped half-way")

    for size in (3, 4):
        versions.replace(spark, base, spark.range(size).write.parquet)
        with pytest.raises(OSError):
            versions.replace(spark, base, broken)
        assert spark.read.parquet(versions.current(spark, base)).count() == size


def test_scorecard_adds_up(spark):
    draw, nan = random.Random(5), float("nan")
    rows = []
    for key in range(1500):
        level, number = draw.choice(["a", "", "b c", None]), draw.choice([None, nan, *range(12)])
        risk = 0.15 + 0.4 * (level == "a") + 0.3 * (number in (1, 2, 3))
        rows.append((key, int(draw.random() < risk), level, None if number is None else float(number), 7, None, key % 5 == 0))
    split = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, level string, number double, same int, empty double, is_valid boolean")
    card, auc = scorecard.fit_scorecard(split)
    bins = card.collect()
    train = [r for r in rows if not r[-1]]
    assert auc > 0.65
    base = next(r for r in bins if r["feature"] == "__BASE__")
    assert (base["n_rows"], base["n_defaults"]) == (len(train), sum(r[1] for r in train))

    def points(feature: str, value) -> float:
        for r in bins:
            if r["feature"] == feature and (
                r["level"] == ("__MISSING__" if value is None or value != value else value) if r["level"] is not None
                else value is not None and value == value and (r["lower"] is None or r["lower"] <= value) and (r["upper"] is None or value < r["upper"])
            ):
                seen[feature, r["bin"]] += 1
                return r["points"]
        raise AssertionError((feature, value))

    seen, total = Counter(), 0.0
    for _, _, *values, _ in train:
        total += 1 / (1 + math.exp(-base["points"] - sum(points(f, v) for f, v in zip(("level", "number", "same", "empty"), values, strict=True))))
    assert seen == {(r["feature"], r["bin"]): r["n_rows"] for r in bins if r is not base}
    assert total == pytest.approx(base["n_defaults"], rel=1e-2)
    assert max(Counter(r["feature"] for r in bins if r["level"] is None).values()) <= 10
