"""Text quality classifier: a linear support-vector machine on n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import documents, texts, word_hashes

GRAMS = 1 << 17
SHARES = 32


def _indicators(text: str, seen: np.ndarray) -> np.ndarray:
    """Indices of the byte trigrams that occur, and of the step of the share of words that are distinct."""
    data = text.encode()
    b = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    if len(b) > 2:
        seen[((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(15)] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    words = word_hashes(data)
    share = GRAMS + int((SHARES - 1) * len(np.unique(words)) / max(1, len(words)))
    return np.r_[found, share].astype(np.int32)


class QualityModel:
    """Weights of all indicators; a text's margin is their sum over its indicators, by unit length."""

    def __init__(self, rows: list[np.ndarray], labels: np.ndarray, epochs: int = 15, cost: float = 1.0):
        size = GRAMS + SHARES
        counts = [np.ones(size), np.ones(size)]
        for found, label in zip(rows, labels, strict=True):
            counts[label][found] += 1
        self.ratio = np.log(counts[1] / (np.count_nonzero(labels == 1) + 2)) - np.log(counts[0] / (np.count_nonzero(labels == 0) + 2))
        weights, self.bias = np.zeros(size), 0.0
        values = [self._scaled(found) for found in rows]
        sign = np.where(labels == 1, 1.0, -1.0)
        share = np.bincount(labels, minlength=2) / max(1, len(labels))
        limit = cost / np.maximum(2 * share, 1e-9)[labels]
        dual = np.zeros(len(rows))
        order = np.random.default_rng(0)
        for _ in range(epochs):
            for i in order.permutation(len(rows)):
                found, x, y = rows[i], values[i], sign[i]
                slope = y * (weights[found] @ x + self.bias) - 1
                after = min(max(dual[i] - slope / 2, 0.0), limit[i])
                if after != dual[i]:
                    step = (after - dual[i]) * y
                    weights[found] += step * x
                    self.bias += step
                    dual[i] = after
        self.weights = weights

    def _scaled(self, found: np.ndarray) -> np.ndarray:
        x = self.ratio[found]
        return x / max(1e-9, float(np.sqrt(x @ x)))

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-2 * (self.weights[found] @ self._scaled(found) + self.bias))))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> QualityModel:
    """Fit on at most ``sample`` labelled documents, picked by the hash of their ids.

    Labels without an id or a value are ignored, and an id with several labels takes the lowest.  Without any labelled
    text the model scores every text 0.5.
    """
    marked = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(GRAMS, dtype=bool)
        for batch in batches:
            found = [_indicators(t, seen) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "found": found})

    chosen = texts(docs).join(F.broadcast(picked), "doc_id").mapInPandas(run, "doc_id long, quality int, found array<int>")
    rows = chosen.toPandas().drop_duplicates("doc_id").sort_values("doc_id")
    return QualityModel([np.asarray(x) for x in rows["found"]], rows["quality"].to_numpy(dtype=np.int64))


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """Score from 0 to 1 of the column ``text``; a missing text scores as the empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = np.zeros(GRAMS, dtype=bool)
        for batch in batches:
            yield pd.Series([shared.value.score(_indicators(t or "", seen)) for t in batch], dtype="float64")

    return score(F.col("text"))


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the held-out part; a missing id counts as the empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == part


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = documents(spark, folder)
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(3, 1)))
    scored = docs.select("doc_id", held_out(3, 1).alias("held_out"), quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
