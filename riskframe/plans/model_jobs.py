"""Model jobs over an input folder: train, go on training, compare, tune, evaluate, score, explain.

A fit is the expensive step, so jobs share it: a fit is stored under a
fingerprint of its input files (with their sizes and times) and settings, and
every job that asks for the same model reads it.  Models and outputs are
written under the session's checkpoint root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import config
from riskframe.plans import explain, features
from riskframe.plans.encode import CategoryEncoding, level_statistics, ordered_statistics
from riskframe.plans.folder_jobs import build_score_features, build_train_features, write_table
from riskframe.plans.boosting import Boosting
from riskframe.plans.model import (
    CreditModel, FitResult, ModelInputs, fit_inputs, prepare_inputs, scored_quality, side_by_side, validation_quality,
    validation_scores,
)
from riskframe.operators import metrics
from riskframe.operators.split import stratified_split
from riskframe.plans.trees import read_ensemble
from riskframe.session import checkpoint_root, scratch_path
from riskframe.sources import versions
from riskframe.sources.tables import TableReader, load_mode, load_tables, read_table

_FITS: dict[str, tuple[FitResult, str]] = {}
_INPUTS: dict[str, ModelInputs] = {}

# Learner settings of the jobs; read at call time so a session can change them.
SETTINGS = {"max_rounds": config.GBT_ROUNDS, "patience": config.GBT_PATIENCE, "depth": config.GBT_DEPTH}

# (name, extra depth over the default, feature level) of the feature-set comparison.
FEATURE_SETS = (
    ("application", 0, 0),
    ("with_bureau", 1, 1),
    ("with_previous", 0, 2),
)


def _feature_set(table: DataFrame, level: int) -> list[str]:
    """Application features, plus bureau features (level 1), plus earlier-application features (level 2)."""
    from riskframe.operators.rollup import BUREAU_FEATURE_COLUMNS, PREV_FEATURE_COLUMNS

    bureau = [n for n, _ in BUREAU_FEATURE_COLUMNS]
    prev = [n for n, _ in PREV_FEATURE_COLUMNS]
    base = [c for c in features.model_columns(table) if c not in bureau and c not in prev]
    return base + (bureau if level >= 1 else []) + (prev if level >= 2 else [])


def _fingerprint(spark: SparkSession, folder: str, read: TableReader, *settings: object) -> str:
    """Hash of settings and of the path, size and time of every input file, on any file system."""
    files = [f for name in config.TRAIN_TABLES for f in read(spark, folder, name).inputFiles()]
    listed = spark.read.format("binaryFile").load(files).select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    content = listed.agg(F.bit_xor("file"), F.count("file")).first()
    return hashlib.sha1(json.dumps([*content, read.__name__, *settings]).encode()).hexdigest()[:20]


def prepared_inputs(spark: SparkSession, folder: str, seed: int = config.SEED, read: TableReader = read_table, reuse: bool = True) -> ModelInputs:
    """Split and encoded rows of the labelled feature table, written once for all fits of this process."""
    key = _fingerprint(spark, folder, read, seed)
    if key not in _INPUTS or not reuse:
        table = build_train_features(spark, folder, read)
        _INPUTS[key] = prepare_inputs(stratified_split(table, seed=seed), scratch_path(spark, "model-inputs"), seed=seed)
    return _INPUTS[key]


def _load_fit(spark: SparkSession, base: str) -> FitResult | None:
    try:
        info = json.loads(spark.read.text(f"{base}/done").first()[0])
    except AnalysisException:
        return None
    model = CreditModel.load(spark, f"{base}/model")
    valid = spark.read.parquet(f"{base}/valid")
    valid_in = model.model_input(valid).persist()
    ens = read_ensemble(spark, f"{base}/model/gbt")
    curve = spark.read.parquet(f"{base}/curve")
    return FitResult(model, curve, info["best_round"], info["rounds_fitted"], info["n_train"], info["n_valid"], valid, ens,
                     {"valid_in": valid_in})


def _store_fit(spark: SparkSession, fit: FitResult, base: str) -> None:
    fit.model.save(f"{base}/model")
    fit.curve.write.mode("overwrite").parquet(f"{base}/curve")
    fit.valid.write.mode("overwrite").parquet(f"{base}/valid")
    info = {k: getattr(fit, k) for k in ("best_round", "rounds_fitted", "n_train", "n_valid")}
    # Written last: a fit is reused only when complete.
    spark.createDataFrame([(json.dumps(info),)], "value string").coalesce(1).write.mode("overwrite").text(f"{base}/done")


def get_fit(
    spark: SparkSession,
    folder: str,
    level: int = 2,
    extra_depth: int = 0,
    early_stop: bool = True,
    reuse: bool = True,
    seed: int = config.SEED,
    read: TableReader = read_table,
) -> tuple[FitResult, str]:
    """Fit (or reuse) the model on a feature set; returns the fit and the saved model folder.

    Fits are reused within the process and, through the shared checkpoint
    folder, across runs: a finished fit is stored under a fingerprint of its
    input files and settings, and loaded instead of refitted while both are unchanged.
    Without ``reuse`` the tables are read and the model is fitted anew; later calls in this process then share that fit.
    """
    depth = SETTINGS["depth"] + extra_depth
    max_rounds = SETTINGS["max_rounds"]
    patience = SETTINGS["patience"] if early_stop else None
    key = _fingerprint(spark, folder, read, level, depth, config.GBT_STEP, max_rounds, patience, seed)
    if key not in _FITS or not reuse:
        base = f"{checkpoint_root(spark)}/riskframe/fits/{key}" if reuse else scratch_path(spark, "fit")
        fit = _load_fit(spark, base) if reuse else None
        if fit is None:
            inputs = prepared_inputs(spark, folder, seed, read, reuse)
            inputs = inputs.only(_feature_set(inputs.valid_rows, level))
            fit = fit_inputs(inputs, scratch_path(spark, "model"), max_rounds, patience, depth, config.GBT_STEP)
            _store_fit(spark, fit, base)
        _FITS[key] = (fit, f"{base}/model")
    return _FITS[key]


def train_model(
    spark: SparkSession, folder: str, model_path: str, seed: int = config.SEED, read: TableReader = read_table
) -> DataFrame:
    """Train the default model from a folder's present tables and save it with its column roles at ``model_path``.

    ``seed`` drives the split and the fit.  ``read=read_csv_table`` takes a folder of headed CSV tables.
    """
    load_mode(spark, folder, "train", read)
    fit, _ = get_fit(spark, folder, reuse=False, seed=seed, read=read)
    versions.replace(spark, model_path, fit.model.save)
    auc, _ = validation_quality(fit)
    row = (fit.n_train, fit.n_valid, len(fit.model.roles.features), fit.best_round, auc)
    return spark.createDataFrame([row], "n_train bigint, n_valid bigint, n_features int, best_round int, valid_auc double")


def train_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return train_model(spark, folder, scratch_path(spark, "default_model"))


def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit exactly the configured number of rounds (no early stop) and report validation quality."""
    fit, _ = get_fit(spark, folder, early_stop=False)
    auc, ll = validation_quality(fit)
    return spark.createDataFrame([(fit.model.roles.rounds, auc, ll)], "n_trees int, valid_auc double, valid_log_loss double")


def best_iteration(spark: SparkSession, folder: str) -> DataFrame:
    """Validation AUC after every round up to the stopping round, with the best round marked."""
    fit, _ = get_fit(spark, folder)
    last = min(fit.best_round + SETTINGS["patience"], SETTINGS["max_rounds"])
    return fit.curve.where(F.col("round") <= last).select(
        F.col("round").cast("int").alias("round"), "valid_auc", (F.col("round") == F.lit(fit.best_round)).alias("is_best")
    )


def validation_predictions(spark: SparkSession, folder: str) -> DataFrame:
    fit, _ = get_fit(spark, folder)
    return validation_scores(fit).select(config.KEY, config.LABEL, "proba")


def model_save_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Score the validation rows with the fitted model and with a copy reloaded in a new session."""
    fit, _ = get_fit(spark, folder)
    path = fit.model.save(scratch_path(spark, "saved_model"))
    other = spark.newSession()
    loaded = CreditModel.load(other, path)
    valid = other.read.parquet(_valid_path(spark, fit))
    shuffled = valid.select(*reversed(valid.columns))  # column order must not matter
    a = fit.model.predict(spark.read.parquet(_valid_path(spark, fit)), "p_saved").drop(config.LABEL)
    b = loaded.predict(shuffled, "p_loaded").drop(config.LABEL)
    return a.join(b, config.KEY)


def _valid_path(spark: SparkSession, fit: FitResult) -> str:
    if "valid_path" not in fit.extra:
        fit.extra["valid_path"] = write_table(fit.valid, scratch_path(spark, "validation_rows"))
    return fit.extra["valid_path"]


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    fit, _ = get_fit(spark, folder)
    return explain.importance_frame(spark, fit.ensemble, fit.model.roles.features)


def shap_values(spark: SparkSession, folder: str) -> DataFrame:
    fit, _ = get_fit(spark, folder)
    return explain.shap_long(fit.extra["valid_in"], fit.ensemble, fit.model.roles.features, config.KEY)


def shap_summary(spark: SparkSession, folder: str) -> DataFrame:
    fit, _ = get_fit(spark, folder)
    long = explain.shap_long(fit.extra["valid_in"], fit.ensemble, fit.model.roles.features, config.KEY)
    return explain.shap_summary(long, fit.model.roles.features)


def score_applications(
    spark: SparkSession, folder: str, model_path: str, out_path: str, read: TableReader = read_table
) -> DataFrame:
    """Score every application of ``folder`` with the saved model; write a headed two-column CSV folder.

    Fails naming every missing input table.  The scores become the current version at ``out_path`` (``sources.versions``)
    once they are complete; a run that stops half-way leaves the earlier ones readable.
    """
    table = build_score_features(spark, folder, read)
    model = CreditModel.load(spark, model_path)
    features.check_schema_match(model.roles.table_schema, table)
    scored = model.predict(table, "TARGET").select(config.KEY, "TARGET")
    written = versions.replace(spark, out_path, scored.write.option("header", True).csv)
    return spark.read.schema(f"{config.KEY} bigint, TARGET double").option("header", True).csv(written)


def score_applications_job(spark: SparkSession, folder: str) -> DataFrame:
    load_tables(spark, folder, sorted({*config.TRAIN_TABLES, *config.PREDICT_TABLES}))
    _, path = get_fit(spark, folder)
    return score_applications(spark, folder, path, scratch_path(spark, "submission"))


def scored_with_reasons(spark: SparkSession, folder: str) -> DataFrame:
    fit, path = get_fit(spark, folder)
    model = CreditModel.load(spark, path)
    inputs = model.model_input(build_score_features(spark, folder))
    from pyspark.ml.functions import vector_to_array

    scored = model.gbt.transform(model.assemble(inputs)).withColumn("TARGET", vector_to_array("probability")[1])
    scored = scored.drop("features", "rawPrediction", "probability", "prediction")
    return explain.top_reasons(scored, fit.ensemble, model.roles.features, config.KEY, "TARGET")


def compare_feature_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Validation AUC of the model on three growing feature sets, all over one split."""
    prepared_inputs(spark, folder)  # shared by the three fits

    def row(feature_set: tuple) -> tuple:
        name, extra_depth, level = feature_set
        fit, _ = get_fit(spark, folder, level=level, extra_depth=extra_depth)
        return name, len(fit.model.roles.features), validation_quality(fit)[0]

    return spark.createDataFrame(side_by_side(row, FEATURE_SETS), "name string, n_features int, valid_auc double")


def _labelled_split(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_split(read_table(spark, folder, "application_train").select(config.KEY, config.LABEL, *config.CATEGORICALS))


def ordered_category_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Each application category as the default rate of the training rows before it; levels' final rates are saved for scoring."""
    split = _labelled_split(spark, folder)
    level_statistics(split.where(~F.col("is_valid"))).write.parquet(scratch_path(spark, "category-levels"))
    return ordered_statistics(split)


def encode_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve categoricals of the training rows as numbers: key, label and one ordered statistic for each."""
    train = _labelled_split(spark, folder).where(~F.col("is_valid")).drop("is_valid")
    return CategoryEncoding(config.CATEGORICALS, level_statistics(train)).ordered(train, config.KEY, config.LABEL, config.SEED)


def resume_training(spark: SparkSession, folder: str, stop_round: int = 500) -> DataFrame:
    """Train up to ``stop_round`` rounds, then let a second run go on from what the first saved; one row for each run."""
    last, depth, step = SETTINGS["max_rounds"], SETTINGS["depth"], config.GBT_STEP
    if not 1 <= stop_round < last:
        raise ValueError(f"stop_round must be from 1 to {last - 1}")
    saved, rows = scratch_path(spark, "unfinished-run"), []
    for number, end in ((1, stop_round), (2, last)):
        inputs = prepared_inputs(spark, folder)
        if number == 1:
            run = inputs.begin(depth, step)
        else:
            run = Boosting.load(spark.newSession(), saved)
            run.check(inputs.train, config.KEY, config.LABEL, features=inputs.roles.features, depth=depth, rate=step, seed=config.SEED)
        first = len(run.trees) + 1
        inputs.grow(run, end)
        if number == 1:
            run.save(spark, saved)
        auc, loss = scored_quality(inputs.model(run, end, scratch_path(spark, "trees")), inputs.valid)
        rows.append((number, first, end, auc, loss))
    return spark.createDataFrame(rows, "run int, first_round int, last_round int, valid_auc double, valid_log_loss double")


def tune(spark: SparkSession, folder: str, model_path: str, depths: Sequence[int], steps: Sequence[float]) -> DataFrame:
    """Fit every pair of tree depth and learning rate on one split; save the best model at ``model_path``.

    All fits read the same encoded rows, which are written once.  Of equal models the one with the smaller depth, then
    the smaller rate, is best.
    """
    inputs = prepared_inputs(spark, folder)

    def fitted(pair: tuple) -> tuple:
        fit = fit_inputs(inputs, scratch_path(spark, "model"), SETTINGS["max_rounds"], SETTINGS["patience"], *pair)
        return fit, validation_quality(fit)[0]

    pairs = sorted({(int(d), float(s)) for d in depths for s in steps})
    fits = side_by_side(fitted, pairs)
    best = max(range(len(pairs)), key=lambda i: (-1.0 if fits[i][1] is None else fits[i][1], -i))
    versions.replace(spark, model_path, fits[best][0].model.save)
    rows = [(*pair, fit.best_round, auc, i == best) for i, (pair, (fit, auc)) in enumerate(zip(pairs, fits, strict=True))]
    return spark.createDataFrame(rows, "depth int, learning_rate double, best_round int, valid_auc double, is_best boolean")


def tune_model(spark: SparkSession, folder: str) -> DataFrame:
    return tune(spark, folder, scratch_path(spark, "tuned_model"), (config.GBT_DEPTH, config.GBT_DEPTH + 1), (config.GBT_STEP,))


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """The exploratory study in one table of (section, item, value): profiles, selection, fits, importance, attributions, submission.

    Each section is a small summary of a distributed job; the submission CSV is
    written as a side effect, as in the study.
    """
    from riskframe.operators import profile, selection

    apps = spark.read.parquet(f"{folder.rstrip('/')}/application_train.parquet")
    bureau = spark.read.parquet(f"{folder.rstrip('/')}/bureau.parquet")
    parts = [
        profile.missing_profile(apps).select(F.lit("application_missing_pct").alias("section"), F.col("column_name").alias("item"), F.col("na_pct").alias("value")),
        profile.missing_profile(bureau).select(F.lit("bureau_missing_pct").alias("section"), F.col("column_name").alias("item"), F.col("na_pct").alias("value")),
        selection.selection_report(apps)
        .groupBy(F.coalesce("drop_reason", F.lit("kept")).alias("item"))
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .select(F.lit("selection_columns").alias("section"), "item", "value"),
        compare_feature_sets(spark, folder).select(F.lit("valid_auc").alias("section"), F.col("name").alias("item"), F.col("valid_auc").alias("value")),
        feature_importance(spark, folder).select(F.lit("importance").alias("section"), F.col("feature").alias("item"), F.col("importance").alias("value")),
        shap_summary(spark, folder).select(F.lit("mean_abs_attribution").alias("section"), F.col("feature").alias("item"), F.col("mean_abs").alias("value")),
        score_applications_job(spark, folder)
        .agg(F.count(F.lit(1)).cast("double").alias("n"), F.avg("TARGET").alias("mean"))
        .select(F.lit("submission").alias("section"), F.inline(F.array(
            F.struct(F.lit("rows").alias("item"), F.col("n").alias("value")),
            F.struct(F.lit("mean_probability").alias("item"), F.col("mean").alias("value")),
        ))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Validation rows of the default model in ten equal-frequency score bands (see ``metrics.calibration_bands``)."""
    fit, _ = get_fit(spark, folder)
    return metrics.calibration_bands(validation_scores(fit), "proba", config.LABEL, 10)
