"""Read a saved MLlib tree ensemble and evaluate it with NumPy inside Spark tasks.

A saved ``GBTClassificationModel`` is a folder with ``metadata`` (one JSON
line), ``data`` (one Parquet row per node: treeID and a nodeData struct with
id, prediction, impurityStats, children and split) and ``treesMetadata`` (tree
weights).  The ensemble's size is fixed by its parameters (rounds x 2^depth
nodes), not by the data, so it is collected once and shipped to the tasks that
score rows, compute per-round margins or attribute predictions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


@dataclass
class Ensemble:
    feature: np.ndarray  # [T, N] split feature, -1 at leaves
    threshold: np.ndarray  # [T, N]
    left: np.ndarray  # [T, N] child ids, -1 at leaves
    right: np.ndarray
    value: np.ndarray  # [T, N] node prediction
    cover: np.ndarray  # [T, N] training rows reaching the node
    weights: np.ndarray  # [T]
    depth: int

    @property
    def n_trees(self) -> int:
        return len(self.weights)

    def leaf_values(self, x: np.ndarray) -> np.ndarray:
        """[rows, T] prediction of every tree for every row (continuous splits: value <= threshold goes left)."""
        n = x.shape[0]
        t_idx = np.arange(self.n_trees)[None, :]
        node = np.zeros((n, self.n_trees), dtype=np.int64)
        rows = np.arange(n)[:, None]
        for _ in range(self.depth + 1):
            f = self.feature[t_idx, node]
            leaf = f < 0
            xv = x[rows, np.maximum(f, 0)]
            go_left = xv <= self.threshold[t_idx, node]
            nxt = np.where(go_left, self.left[t_idx, node], self.right[t_idx, node])
            node = np.where(leaf, node, nxt)
        return self.value[t_idx, node]

    def margins(self, x: np.ndarray) -> np.ndarray:
        """[rows, T] raw margin after each round (cumulative weighted sum of trees)."""
        return np.cumsum(self.leaf_values(x) * self.weights[None, :], axis=1)


def read_ensemble(spark: SparkSession, path: str) -> Ensemble:
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("value"),
        F.get(F.col("nodeData.impurityStats"), 0).alias("cover"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
    )
    rows = nodes.collect()  # bounded by the ensemble's parameters
    meta = spark.read.parquet(f"{path}/treesMetadata").select(F.col("_1").alias("t"), F.col("_3").alias("w")).collect()
    weights = np.zeros(len(meta))
    for r in meta:
        weights[r.t] = r.w
    t_count = len(meta)
    n_nodes = max(r.id for r in rows) + 1
    shape = (t_count, n_nodes)
    feature = np.full(shape, -1, dtype=np.int64)
    left = np.full(shape, -1, dtype=np.int64)
    right = np.full(shape, -1, dtype=np.int64)
    threshold = np.zeros(shape)
    value = np.zeros(shape)
    cover = np.zeros(shape)
    for r in rows:
        t, i = r.treeID, r.id
        value[t, i] = r.value
        cover[t, i] = r.cover if r.cover is not None else 0.0
        if r.left is not None and r.left >= 0:
            left[t, i], right[t, i] = r.left, r.right
            feature[t, i] = r.feature
            threshold[t, i] = r.threshold
    depth = _depth(left, right)
    return Ensemble(feature, threshold, left, right, value, cover, weights, depth)


def _depth(left: np.ndarray, right: np.ndarray) -> int:
    best = 0
    for t in range(left.shape[0]):
        stack = [(0, 0)]
        while stack:
            i, d = stack.pop()
            best = max(best, d)
            if left[t, i] >= 0:
                stack.append((left[t, i], d + 1))
                stack.append((right[t, i], d + 1))
    return best


def save_ensemble(spark: SparkSession, ens: Ensemble, n_features: int, path: str) -> str:
    """Write an ensemble whose nodes are complete and numbered from 0 in the form that ``GBTClassificationModel`` loads."""
    count, nodes = ens.feature.shape
    inner = ens.left >= 0
    flat = {"id": np.tile(np.arange(nodes), count), "prediction": ens.value, "impurity": np.zeros(count * nodes)}
    offsets = np.concatenate([[0], np.cumsum(inner.ravel())])
    cover = ens.cover.ravel()
    split = pa.StructArray.from_arrays(
        [
            pa.array(ens.feature.ravel().astype(np.int32)),
            pa.ListArray.from_arrays(offsets.astype(np.int32), ens.threshold[inner]),
            pa.array(np.full(count * nodes, -1, dtype=np.int32)),
        ],
        names=["featureIndex", "leftCategoriesOrThreshold", "numCategories"],
    )
    moments = np.stack([cover, cover * ens.value.ravel(), cover * ens.value.ravel() ** 2], axis=1)
    stats = pa.ListArray.from_arrays(np.arange(0, moments.size + 1, 3, dtype=np.int32), moments.ravel())
    data = pa.StructArray.from_arrays(
        [
            pa.array(flat["id"].astype(np.int32)), pa.array(flat["prediction"].ravel()), pa.array(flat["impurity"]), stats,
            pa.array(cover.astype(np.int64)), pa.array(np.where(inner, 0.0, -1.0).ravel()),
            pa.array(ens.left.ravel().astype(np.int32)), pa.array(ens.right.ravel().astype(np.int32)), split,
        ],
        names=["id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild", "split"],
    )
    trees = pa.table({"treeID": pa.array(np.repeat(np.arange(count, dtype=np.int32), nodes)), "nodeData": data})
    spark.createDataFrame(trees).coalesce(1).write.mode("overwrite").parquet(f"{path}/data")

    def described(kind: str, name: str, **more: int) -> str:
        head = {"class": f"org.apache.spark.ml.{kind}", "timestamp": 0, "sparkVersion": spark.version, "uid": name}
        return json.dumps(head | {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}} | more)

    own = [(i, described("regression.DecisionTreeRegressionModel", f"tree_{i}"), float(w)) for i, w in enumerate(ens.weights)]
    spark.createDataFrame(own, "_1 int, _2 string, _3 double").coalesce(1).write.mode("overwrite").parquet(f"{path}/treesMetadata")
    whole = described("classification.GBTClassificationModel", "boosted_trees", numFeatures=n_features, numTrees=count)
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/metadata")
    return path
