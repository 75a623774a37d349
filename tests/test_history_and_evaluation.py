"""Open debts, history repair and judgement of scores against plain loops on made-up rows."""

from __future__ import annotations

import random

import pytest

from riskframe import config
from riskframe.operators import exposure, repair
from riskframe.plans import folder_jobs
from riskframe.session import scratch_path


def test_peak_open_debts_equal_a_count_of_every_day(spark):
    draw, nan = random.Random(1), float("nan")
    rows = [(k, draw.choice([None, *range(-9, 3)]), draw.choice([None, nan, *map(float, range(-9, 4))]), draw.choice([None, nan, -5.0, 1.5, 10.0]))
            for k in range(40) for _ in range(draw.randint(1, 12))]
    rows += [(None, -3, None, 1.0), *[(99, -4, -2.0, 2.0)] * 50, (100, 5, None, 3.0)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, DAYS_CREDIT long, DAYS_ENDDATE_FACT double, AMT_CREDIT_SUM double").repartition(4)
    got = {r[0]: tuple(r)[1:] for r in exposure.peak_open_debts(df).collect()}
    assert got.keys() == {k for k, *_ in rows if k is not None}
    known = lambda x: x is not None and x == x
    for key, found in got.items():
        days = {}
        for d in range(-12, 1):
            held = [a for k, s, e, a in rows if k == key and s is not None and s <= d and (not known(e) or e >= d)]
            days[d] = len(held), sum(a for a in held if known(a))
        most = max(n for n, _ in days.values())
        latest = max(d for d, (n, _) in days.items() if n == most) if most else None
        assert found[:3] == (most, latest, days[0][0])
        assert found[3] == pytest.approx(max(0, *(a for _, a in days.values())))


def test_repair_keeps_each_row_once_and_repeats_nothing(spark):
    rows = [(1, " active", -5, 1.0), (1, "Active", -5, 1.0), (1, "ACTIVE ", -5, float("nan")), (1, "Active", -5, None), (2, "Actíve", None, 2.0),
            (2, "Sold", 0, 2.0), (2, "sold", 0, 2.0), (None, None, -1, None), (3, "bad  debt", -1, 1.0), (3, "Bad Debt", -1, 1.0)]
    df = spark.createDataFrame(rows, "k long, status string, day long, amount double")
    checked = repair.repair_rows(df, "status", "day", ("Active", "Sold", "Bad debt"))
    kept = checked.where("reason is null").drop("reason", "n_rows")
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, kept.collect()), key=key) == sorted(
        [(1, "Active", -5, 1.0), (1, "Active", -5, None), (2, "Actíve", None, 2.0), (None, None, -1, None), (3, "bad  debt", -1, 1.0), (3, "Bad debt", -1, 1.0)], key=key
    )
    assert sum(r["n_rows"] for r in checked.collect()) == len(rows)
    gone = {(r["reason"], r["n_rows"]) for r in checked.where("reason is not null").collect()}
    assert gone == {("repeated_row", 1), ("after_application", 2)}
    again = repair.repair_rows(kept, "status", "day", ("Active", "Sold", "Bad debt"))
    assert again.where("reason is not null").isEmpty() and again.count() == kept.count()


def test_features_read_repaired_histories(spark, sf_small):
    read = folder_jobs.repair_histories(spark, sf_small, scratch_path(spark, "repaired"))
    table = folder_jobs.build_train_features(spark, sf_small, read)
    assert table.count() == spark.read.parquet(f"{sf_small}/application_train.parquet").count()
    assert table.where("BUREAU_DAYS_CREDIT_MAX >= 0 or PREV_APP_LAST_DAYS_DECISION >= 0").isEmpty()


@pytest.fixture(scope="module")
def scored(spark):
    """Made-up scores with many ties."""
    draw = random.Random(3)
    rows = [(i, int(draw.random() < 0.2), round(draw.random(), 2), draw.choice([None, float("nan"), 100.0]), draw.choice(["a", " A", "b", None])) for i in range(731)]
    return spark.createDataFrame(rows, f"{config.KEY} long, {config.LABEL} int, proba double, AMT_CREDIT double, level string")
