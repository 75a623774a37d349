"""Boosted-tree default model: split, encode, fit, pick the best round, save, load, score.

Trees come from ``plans.boosting`` and are kept as a Spark ML
``GBTClassificationModel``, so scoring runs inside the JVM.  Missing numbers go
in as a very low constant, so they sort below every real value; categoricals go
in as ordered target statistics (``plans.encode``).

Early stopping follows the validation ROC AUC after every round.  A fit starts
with just more rounds than the patience and goes on from its last tree while
the patience rule has not stopped it.  The best round is the earliest with the
highest AUC; the first k trees are the model of k rounds, so nothing is refitted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import config
from riskframe.functions.columns import nan_to_null
from riskframe.operators.metrics import auc_by_group, log_loss_expr
from riskframe.operators.split import stratified_split
from riskframe.plans.boosting import Boosting
from riskframe.plans.encode import CategoryEncoding
from riskframe.plans.trees import Ensemble, save_ensemble
from riskframe.sources import versions

MISSING_FILL = -1.0e30
FEATURES_VEC = "features"
ROWS_PER_FILE, FEWEST_ROWS = 100_000, 10_000


@dataclass
class ModelRoles:
    """Everything needed to rebuild the model input at scoring time; saved with the model."""

    key: str
    label: str
    features: list[str]
    categoricals: list[str]
    fill: float = MISSING_FILL
    rounds: int = 0
    depth: int = config.GBT_DEPTH
    step: float = config.GBT_STEP
    seed: int = config.SEED
    table_schema: list = field(default_factory=list)  # (name, type) of the training feature table
    n_labelled: int = 0

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @classmethod
    def from_json(cls, text: str) -> "ModelRoles":
        data = json.loads(text)
        data["table_schema"] = [tuple(x) for x in data.get("table_schema", [])]
        return cls(**data)


def numeric_inputs(df: DataFrame, features: Sequence[str], fill: float = MISSING_FILL) -> list:
    """Feature columns as doubles with NULL and NaN replaced by ``fill``."""
    return [F.coalesce(nan_to_null(F.col(f"`{c}`").cast("double")), F.lit(fill)).alias(c) for c in features]


@dataclass
class CreditModel:
    roles: ModelRoles
    gbt: GBTClassificationModel
    encoding: CategoryEncoding

    def model_input(self, df: DataFrame, training: bool = False, keep: Sequence[str] = ()) -> DataFrame:
        """Key (and label if present) plus the filled, encoded feature columns, in training order.

        ``training`` rows are encoded from the labels of earlier rows only.  Columns to ``keep`` pass through.
        """
        r = self.roles
        missing = [c for c in r.features if c not in df.columns]
        if missing:
            raise ValueError(f"input lacks model features: {', '.join(missing)}")
        head = [r.key] + ([r.label] if r.label in df.columns else []) + [*keep]
        own = df.select(*head, *r.features)
        enc = self.encoding.ordered(own, r.key, r.label, r.seed) if training else self.encoding.transform(own)
        return enc.select(*head, *numeric_inputs(enc, r.features, r.fill))

    def assemble(self, inputs: DataFrame) -> DataFrame:
        return VectorAssembler(inputCols=list(self.roles.features), outputCol=FEATURES_VEC).transform(inputs)

    def predict(self, df: DataFrame, prob_col: str = "p", keep: Sequence[str] = ()) -> DataFrame:
        """Key (and label if present) with the probability of class 1; one map over the rows, no shuffle."""
        r = self.roles
        scored = self.gbt.transform(self.assemble(self.model_input(df, keep=keep)))
        head = [r.key] + ([r.label] if r.label in df.columns else []) + [*keep]
        return scored.select(*head, vector_to_array("probability")[1].alias(prob_col))

    def save(self, path: str) -> str:
        spark = self.encoding.levels.sparkSession
        self.gbt.write().overwrite().save(f"{path}/gbt")
        self.encoding.save(f"{path}/encoding")
        spark.createDataFrame([(self.roles.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/roles")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CreditModel":
        """The model saved at ``path``, or the current one where several versions were published."""
        path = versions.current(spark, path) or path
        roles = ModelRoles.from_json(spark.read.text(f"{path}/roles").first()[0])
        gbt = GBTClassificationModel.load(f"{path}/gbt")
        return cls(roles, gbt, CategoryEncoding.load(spark, f"{path}/encoding", roles.categoricals))


@dataclass
class FitResult:
    model: CreditModel
    curve: DataFrame  # round, valid_auc (every round of the last fit)
    best_round: int
    rounds_fitted: int
    n_train: int
    n_valid: int
    valid: DataFrame  # validation rows of the feature table
    ensemble: Ensemble
    extra: dict = field(default_factory=dict)


def best_round(curve: list[float | None], patience: int | None) -> tuple[int, bool]:
    """The round (from 1) that training keeps, and whether it stops within the curve.

    Training stops at the first round that is ``patience`` rounds past the last gain, so a later, higher peak doesn't
    count; the first of equal rounds is kept.  Without ``patience`` the whole curve counts.
    """
    best, highest = 1, float("-inf")
    for number, value in enumerate(curve, 1):
        if value is not None and value > highest:
            best, highest = number, value
        elif patience is not None and number - best >= patience:
            return best, True
    return best, patience is None


@dataclass
class ModelInputs:
    """Encoded rows, written once, that any number of fits can share."""

    roles: ModelRoles
    encoding: CategoryEncoding
    train: DataFrame
    valid: DataFrame
    valid_rows: DataFrame  # validation rows of the feature table
    n_train: int
    n_valid: int

    def only(self, features: Sequence[str]) -> "ModelInputs":
        """The same rows for a model of some of the features."""
        cats = [c for c in self.roles.categoricals if c in features]
        return replace(self, roles=replace(self.roles, features=list(features), categoricals=cats), encoding=CategoryEncoding(tuple(cats), self.encoding.levels))

    def begin(self, depth: int, step: float) -> Boosting:
        r = self.roles
        return Boosting.begin(self.train, r.features, r.key, r.label, depth, step, r.seed)

    def grow(self, run: Boosting, rounds: int) -> None:
        run.grow(self.train, self.roles.key, self.roles.label, rounds)

    def model(self, run: Boosting, rounds: int, path: str) -> CreditModel:
        """The model of a run's first ``rounds`` trees."""
        save_ensemble(self.train.sparkSession, run.ensemble(rounds), len(self.roles.features), path)
        roles = replace(self.roles, rounds=rounds, depth=run.depth, step=run.rate)
        return CreditModel(roles, GBTClassificationModel.load(path), self.encoding)


def prepare_inputs(
    split: DataFrame,
    work_dir: str,
    features: Sequence[str] | None = None,
    categoricals: Sequence[str] = config.CATEGORICALS,
    key: str = config.KEY,
    label: str = config.LABEL,
    seed: int = config.SEED,
) -> ModelInputs:
    """Encode the rows of ``split``, whose ``is_valid`` marks those that only judge; nothing is learned from these."""
    spark, rows = split.sparkSession, split.drop("is_valid")
    feats = list(features) if features is not None else [c for c in rows.columns if c not in (key, label)]
    cats = [c for c in categoricals if c in feats]
    split.write.parquet(f"{work_dir}/split")
    split = spark.read.parquet(f"{work_dir}/split")
    train, valid = (split.where(F.col("is_valid") == side).drop("is_valid") for side in (False, True))
    counts = {r["is_valid"]: r["count"] for r in split.groupBy("is_valid").count().collect()}
    roles = ModelRoles(key, label, feats, cats, seed=seed, table_schema=[(f.name, f.dataType.simpleString()) for f in rows.schema.fields],
                       n_labelled=sum(counts.values()))
    shell = CreditModel(roles, None, CategoryEncoding.fit(train, cats, label, f"{work_dir}/levels"))

    def encoded(side: tuple[str, DataFrame, bool]) -> DataFrame:
        # Every task of a fit reads one file: as many as there are cores, unless they would hold too few rows or too many.
        name, part, training = side
        n_rows = counts.get(not training, 0)
        files = max(1 + n_rows // ROWS_PER_FILE, min(1 + n_rows // FEWEST_ROWS, spark.sparkContext.defaultParallelism))
        shell.model_input(part, training).coalesce(files).write.parquet(f"{work_dir}/{name}-inputs")
        return spark.read.parquet(f"{work_dir}/{name}-inputs")

    stored = side_by_side(encoded, (("train", train, True), ("valid", valid, False)))
    return ModelInputs(roles, shell.encoding, *stored, valid, counts.get(False, 0), counts.get(True, 0))


def fit_inputs(
    inputs: ModelInputs,
    work_dir: str,
    max_rounds: int = config.GBT_ROUNDS,
    patience: int | None = config.GBT_PATIENCE,
    depth: int = config.GBT_DEPTH,
    step: float = config.GBT_STEP,
) -> FitResult:
    """Fit and keep the best round by validation AUC; with ``patience`` None, exactly ``max_rounds`` rounds."""
    r = inputs.roles
    run = inputs.begin(depth, step)
    cap = max_rounds if patience is None else min(max_rounds, patience + 2)
    aucs: dict[int, float | None] = {}
    while True:
        inputs.grow(run, cap)
        aucs |= run.round_auc(inputs.valid, r.key, r.label, len(aucs) + 1)
        best, stopped = best_round([aucs.get(i) for i in range(1, cap + 1)], patience)
        if stopped or cap >= max_rounds:
            break
        cap = min(max_rounds, best + patience)
    keep = cap if patience is None else best
    model = inputs.model(run, keep, f"{work_dir}/trees")
    curve = inputs.train.sparkSession.createDataFrame(sorted(aucs.items()), "round int, valid_auc double")
    return FitResult(model, curve, best, cap, inputs.n_train, inputs.n_valid, inputs.valid_rows, run.ensemble(keep), {"valid_in": inputs.valid})


def side_by_side(task: Callable, items: Sequence, at_once: int = 4) -> list:
    """Results of ``task`` for every item; several run at a time, since the rounds of one fit leave most of a cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(inheritable_thread_target(SparkSession.active())(task), items))


def fit_model(
    table: DataFrame,
    work_dir: str,
    features: Sequence[str] | None = None,
    categoricals: Sequence[str] = config.CATEGORICALS,
    key: str = config.KEY,
    label: str = config.LABEL,
    max_rounds: int = config.GBT_ROUNDS,
    patience: int | None = config.GBT_PATIENCE,
    depth: int = config.GBT_DEPTH,
    step: float = config.GBT_STEP,
    seed: int = config.SEED,
    fraction: float = config.VALID_FRACTION,
) -> FitResult:
    """Split ``table`` (seeded, stratified), encode, fit and keep the best round by validation AUC."""
    split = stratified_split(table, key, label, fraction, seed)
    return fit_inputs(prepare_inputs(split, work_dir, features, categoricals, key, label, seed), work_dir, max_rounds, patience, depth, step)


def encoded_scores(model: CreditModel, inputs: DataFrame) -> DataFrame:
    """Key, label and probability of rows that are encoded already."""
    scored = model.gbt.transform(model.assemble(inputs))
    return scored.select(model.roles.key, model.roles.label, vector_to_array("probability")[1].alias("proba"))


def scored_quality(model: CreditModel, inputs: DataFrame) -> tuple[float | None, float | None]:
    """(ROC AUC, mean clipped log-loss) of a model on encoded rows."""
    scores, label = encoded_scores(model, inputs).persist(), model.roles.label  # the metrics read them several times
    auc = auc_by_group(scores.withColumn("_g", F.lit(0)), "_g", "proba", label).first()
    loss = scores.agg(F.avg(log_loss_expr(F.col("proba"), F.col(label).cast("double")))).first()[0]
    scores.unpersist()
    return (auc.auc if auc else None), loss


def validation_scores(fit: FitResult) -> DataFrame:
    """Key, label and probability of every validation row under the kept model."""
    return encoded_scores(fit.model, fit.extra["valid_in"])


def validation_quality(fit: FitResult) -> tuple[float | None, float | None]:
    """(ROC AUC, mean clipped log-loss) of the kept model on the validation rows."""
    return scored_quality(fit.model, fit.extra["valid_in"])
