"""A points scorecard: additive log-odds of default that staff can read and add up by hand."""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import config
from riskframe.functions.columns import nan_to_null
from riskframe.operators.metrics import auc_by_group
from riskframe.operators.split import stratified_split
from riskframe.plans.folder_jobs import build_train_features, write_table
from riskframe.session import checkpoint_root, scratch_path

RANGES = 10
PENALTY = 1e-3
CARD = "feature string, bin int, level string, lower double, upper double, n_rows bigint, n_defaults bigint, points double"


def _cuts(train: DataFrame, numbers: list[str]) -> dict[str, list[float]]:
    """Values above the smallest one that cut each number's training rows into at most ten ranges of similar size."""
    shares = [i / RANGES for i in range(1, RANGES)]
    value = {c: nan_to_null(F.col(c).cast("double")) for c in numbers}
    found = train.agg(*[F.struct(F.min(v), F.percentile_approx(v, shares, 1000)).alias(c) for c, v in value.items()]).first()
    return {c: sorted({x for x in found[c][1] or [] if x > found[c][0]}) for c in numbers}


def _range_of(column: str, cuts: list[float]) -> Column:
    """Index of the range that holds a number; missing numbers come last."""
    value = nan_to_null(F.col(column).cast("double"))
    passed = F.size(F.filter(F.lit(cuts).cast("array<double>"), lambda cut: cut <= value))
    return F.when(value.isNull(), len(cuts) + 1).otherwise(passed).cast("double")


def fit_scorecard(split: DataFrame, key: str = config.KEY, label: str = config.LABEL) -> tuple[DataFrame, float | None]:
    """The scorecard of the rows that ``is_valid`` leaves for training, and its ROC AUC on the others.

    Each categorical level and each range of a number has points, fitted jointly by logistic regression with a light
    penalty on all but the base.  A level that training lacks gets none.
    """
    features = [c for c in split.columns if c not in (key, label, "is_valid")]
    texts = [c for c, t in split.dtypes if t == "string" and c in features]
    numbers = [c for c in features if c not in texts]
    split = split.fillna(config.MISSING_TOKEN, texts)
    train = split.where(~F.col("is_valid"))
    cuts = _cuts(train, numbers)
    named = [f"{c} index" for c in texts]
    indexer = StringIndexer(inputCols=texts, outputCols=named, handleInvalid="keep", stringOrderType="alphabetAsc").fit(train)
    levels = dict(zip(texts, indexer.labelsArray, strict=True))
    # Adding 0 drops the level names, which may be empty, from the column's metadata.
    places = {c: (F.col(f"{c} index") + 0 if c in levels else _range_of(c, cuts[c])).alias(f"{c} place") for c in features}
    placed = indexer.transform(split).select(key, F.col(label).cast("double").alias("y"), "is_valid", *places.values())
    checkpoint_root(split.sparkSession)
    placed = placed.checkpoint()  # the learner and the counts read it again and again
    train = placed.where(~F.col("is_valid"))
    slots = [f"{c} slot" for c in features]
    encoder = OneHotEncoder(inputCols=[f"{c} place" for c in features], outputCols=slots, handleInvalid="keep").fit(train)
    assembler = VectorAssembler(inputCols=slots, outputCol="slots")
    learner = LogisticRegression(featuresCol="slots", labelCol="y", regParam=PENALTY, standardization=False, maxIter=200, tol=1e-9)
    model = learner.fit(assembler.transform(encoder.transform(train)))

    cells = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(f"{c} place").cast("int").alias("place")) for i, c in enumerate(features)])
    counts = train.select("y", F.inline(cells)).groupBy("feature", "place").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("d"))
    found = {(r["feature"], r["place"]): (r["n"], int(r["d"])) for r in counts.collect()}  # one row for each line of the card
    sizes = encoder.categorySizes
    total, defaults = (sum(v[i] for (f, _), v in found.items() if f == 0) for i in (0, 1))
    rows = [("__BASE__", 1, None, None, None, total, defaults, float(model.intercept))]
    for i, (name, start) in enumerate(zip(features, accumulate([0, *sizes[:-1]]), strict=True)):
        for number, place in enumerate(sorted(p for f, p in found if f == i), 1):
            edges, level = [None, *cuts.get(name, []), None], None
            lower = upper = None
            if name in levels:
                level = levels[name][place]
            elif place == len(edges) - 1:
                level = config.MISSING_TOKEN
            else:
                lower, upper = edges[place], edges[place + 1]
            rows.append((name, number, level, lower, upper, *found[i, place], float(model.coefficients[start + place])))
    scored = model.transform(assembler.transform(encoder.transform(placed.where("is_valid"))))
    scores = scored.select("y", vector_to_array("probability")[1].alias("proba"), F.lit(0).alias("all"))
    quality = auc_by_group(scores, "all", "proba", "y").first()
    return split.sparkSession.createDataFrame(rows, CARD), quality and quality["auc"]


def points_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard of the labelled feature table; its ROC AUC on the validation rows is written beside it."""
    table = write_table(stratified_split(build_train_features(spark, folder)), scratch_path(spark, "scorecard-rows"))
    card, auc = fit_scorecard(spark.read.parquet(table))
    path = write_table(card, scratch_path(spark, "scorecard"))
    write_table(spark.createDataFrame([(auc,)], "valid_auc double"), f"{path}-quality")
    return spark.read.parquet(path)
