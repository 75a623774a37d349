"""Training and scoring from headed CSV tables: same features as from Parquet, seeded split, errors that name what is missing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe import config
from riskframe.plans import model_jobs
from riskframe.plans.folder_jobs import build_score_features, build_train_features
from riskframe.sources.csv import write_csv
from riskframe.sources.tables import MissingLabelError, MissingTablesError, read_csv_table, read_table

TABLES = sorted({*config.TRAIN_TABLES, *config.PREDICT_TABLES})


@pytest.fixture(scope="module")
def csv_folder(spark, sf_small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("csv"))
    for name in TABLES:
        table = read_table(spark, sf_small, name)
        write_csv(table.select(*[F.nanvl(c, F.lit(None)).alias(c) if t == "double" else F.col(c) for c, t in table.dtypes]), f"{folder}/{name}.csv")
    return folder


def test_column_types_are_those_of_parquet(spark, sf_small, csv_folder):
    for name in TABLES:
        assert read_csv_table(spark, csv_folder, name).dtypes == read_table(spark, sf_small, name).dtypes


@pytest.mark.parametrize("build", [build_train_features, build_score_features])
def test_features_equal_those_from_parquet(spark, sf_small, csv_folder, build):
    ours = build(spark, csv_folder, read_csv_table).toPandas().sort_values(config.KEY, ignore_index=True)
    expected = build(spark, sf_small).toPandas().sort_values(config.KEY, ignore_index=True)
    assert len(expected) > 0
    for column in expected.columns:
        same = (ours[column] == expected[column]) | (ours[column].isna() & expected[column].isna())
        if expected[column].dtype == float:
            same |= (ours[column] - expected[column]).abs() <= 1e-9 * expected[column].abs()
        assert same.all(), column


def test_seed_drives_the_split_and_a_rerun_replaces_the_outputs(spark, csv_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(model_jobs, "SETTINGS", {"max_rounds": 3, "patience": 2, "depth": 2})
    model, out = str(tmp_path / "model"), str(tmp_path / "out")
    scores, held_out = [], []
    for seed in (1, 1, 2):
        model_jobs.train_model(spark, csv_folder, model, seed=seed, read=read_csv_table)
        fit, _ = model_jobs.get_fit(spark, csv_folder, seed=seed, read=read_csv_table)
        held_out.append({r[0] for r in fit.valid.select(config.KEY).collect()})
        rows = model_jobs.score_applications(spark, csv_folder, model, out, read=read_csv_table).collect()
        scores.append(sorted((r[config.KEY], r.TARGET) for r in rows))
    assert len(scores[0]) == read_csv_table(spark, csv_folder, "application_test").count()
    assert all(0 <= p <= 1 for _, p in scores[0])
    assert scores[0] == scores[1] and held_out[0] == held_out[1] != held_out[2]


def test_errors_name_every_missing_table_and_the_label(spark, csv_folder, tmp_path):
    write_csv(read_csv_table(spark, csv_folder, "application_test"), f"{tmp_path}/application_train.csv")
    with pytest.raises(MissingTablesError, match="bureau, previous_application"):
        model_jobs.train_model(spark, str(tmp_path), f"{tmp_path}/model", read=read_csv_table)
    for name in ("bureau", "previous_application"):
        write_csv(read_csv_table(spark, csv_folder, name), f"{tmp_path}/{name}.csv")
    with pytest.raises(MissingLabelError):
        model_jobs.train_model(spark, str(tmp_path), f"{tmp_path}/model", read=read_csv_table)
