"""Approximate nearest neighbours: inverted lists whose candidates are dropped after a few of their dimensions."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import stored

LISTS, SAMPLE = 4096, 262_144
#: Vectors of one list, and queries to one list, that are held in memory together.
BLOCK = 2048
FOUND = "query_id long, vec_id long, score double, list int"


def usable(vectors: DataFrame, size: int) -> DataFrame:
    """One row for each id whose vector has ``size`` finite components, not all zero; of repeated ids the smallest vector."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    kept = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") == size) & finite & F.exists("embedding", lambda x: x != 0))
    return kept.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


class Space:
    """Vectors turned so that every block of dimensions says about equally much of a distance.

    One more dimension brings all candidates to length 1; the nearest candidate is then the one with the largest inner
    product with the query.
    """

    def __init__(self, size: int, longest: float):
        self.longest = longest
        self.turn = np.linalg.qr(np.random.default_rng(0).normal(size=(size + 1, size + 1)))[0]

    def candidates(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.c_[scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))] @ self.turn

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=1)[:, None] @ self.turn[:-1]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each query, ties to smaller ids."""
    order = np.lexsort((ids, -score, query))
    first = np.flatnonzero(np.diff(query[order], prepend=-1))
    return order[np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order))) < k]


def scan(space: Space, turned: np.ndarray, vectors: np.ndarray, ids: np.ndarray, asked: np.ndarray, queries: np.ndarray,
         least: np.ndarray, k: int, step: int = 16, slack: float = 2.1) -> tuple[np.ndarray, ...]:
    """Places of queries and candidates, and scores, of each query's ``k`` best candidates that may beat ``least``.

    Distances are summed up one block of ``step`` dimensions after the other.  A candidate is dropped once its partial
    distance, scaled to all dimensions, is farther beyond the distance to beat than chance explains (a test at ``slack``
    standard errors).  Scores are inner products of the original vectors in double precision.
    """
    trial = vectors[: 4 * k]
    if len(trial) > k:  # k others, even if one of them is the query itself
        least = np.maximum(least, np.partition(queries @ trial.T, -k - 1, axis=1)[:, -k - 1])
    limit = 2 - 2 * least / (np.linalg.norm(queries, axis=1) * space.longest) + 1e-6
    seen, size = space.queries(queries), turned.shape[1]
    query = candidate = partial = None
    for start in range(0, size, step):
        end = min(start + step, size)
        allowed = limit * end / size * (1 + slack / math.sqrt(end) * (end < size)) ** 2
        if query is None:
            near = _squares(seen[:, :end], turned[:, :end])
            query, candidate = np.nonzero((near <= allowed[:, None]) & (asked[:, None] != ids))
            partial = near[query, candidate]
            continue
        partial += ((seen[query, start:end] - turned[candidate, start:end]) ** 2).sum(axis=1)
        stay = partial <= allowed[query]
        query, candidate, partial = query[stay], candidate[stay], partial[stay]
    score = (vectors[candidate] * queries[query]).sum(axis=1)
    top = _best(query, ids[candidate], score, k)
    return query[top], candidate[top], score[top]


class VectorIndex:
    """Inverted lists over all vectors, stored in blocks of bounded size, so that no list is too long for a task.

    The lists' centres are learned from about ``SAMPLE`` vectors at most; every vector is in one list.
    """

    def __init__(self, vectors: DataFrame, size: int):
        self.size = size
        square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
        rows, longest = vectors.agg(F.count(F.lit(1)), F.max(square)).first()
        self.space = space = Space(size, math.sqrt(longest))
        lists = min(LISTS, math.isqrt(rows))

        def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = space.candidates(_matrix(batch.column("embedding"), size))
                yield pa.RecordBatch.from_arrays([pa.array(list(points), type=pa.list_(pa.float64()))], names=["point"])

        share = int(2**30 * min(1.0, min(SAMPLE, 64 * lists) / rows))
        drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(2**30)) < share).mapInArrow(turned, "point array<double>")
        learner = KMeans(k=max(2, lists), maxIter=8, seed=1, initMode="random")
        self.centres = centres = np.array(learner.fit(drawn.select(array_to_vector("point").alias("features"))).clusterCenters())

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                near = _squares(space.candidates(_matrix(batch.column("embedding"), size)), centres).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32))], names=["vec_id", "embedding", "list"])

        placed = stored(vectors.mapInArrow(place, "vec_id long, embedding array<float>, list int"), "placed")
        self.cuts, cut = _cut(placed, "vec_id", "piece")
        blocks = cut.groupBy("list", "piece").agg(F.collect_list("vec_id").alias("ids"), F.flatten(F.collect_list("embedding")).alias("vectors"))
        self.blocks = stored(blocks, "blocks")

    def _scanned(self, rows: DataFrame, k: int) -> DataFrame:
        """The best candidates of each query in each of its lists; ``rows``: query_id, query, least, list."""
        lanes, cut = _cut(rows, "query_id", "lane")
        asked = cut.groupBy("list", "lane").agg(
            F.collect_list("query_id").alias("asked"), F.flatten(F.collect_list("query")).alias("queries"), F.collect_list("least").alias("least")
        )
        # Every piece of a list meets every lane of its queries in a unit of its own, so a hot list spreads over many tasks.
        asked = asked.join(F.broadcast(self.cuts), "list").withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        blocks = self.blocks.join(F.broadcast(lanes), "list").withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        units = blocks.drop("parts").join(asked.drop("parts"), ["list", "piece", "lane"])
        space, size = self.space, self.size

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    own = {name: batch.column(name)[i].values.to_numpy() for name in ("ids", "vectors", "asked", "queries", "least")}
                    vectors, queries = own["vectors"].astype(float).reshape(-1, size), own["queries"].astype(float).reshape(-1, size)
                    turned = space.candidates(vectors)
                    for at in range(0, len(queries), 128):
                        part = slice(at, at + 128)
                        asked_for = own["asked"][part]
                        query, found, score = scan(space, turned, vectors, own["ids"], asked_for, queries[part], own["least"][part], k)
                        lists = np.full(len(query), batch.column("list")[i].as_py(), dtype=np.int32)
                        columns = [asked_for[query], own["ids"][found], score, lists]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score", "list"])

        return units.mapInArrow(run, FOUND)

    def _probed(self, queries: DataFrame, first: int, last: int) -> DataFrame:
        """Each query with its ``first`` to ``last`` nearest lists, from 0, the last excluded."""
        space, size, centres = self.space, self.size, self.centres

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                    order = np.argsort(_squares(space.queries(_matrix(part.column("query"), size)), centres), axis=1)[:, first:last]
                    rows = part.take(pa.array(np.repeat(np.arange(part.num_rows), order.shape[1])))
                    lists = pa.array(order.ravel().astype(np.int32))
                    yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=["query_id", "query", "least", "list"])

        return queries.select("query_id", "query", "least").mapInArrow(run, "query_id long, query array<float>, least double, list int")

    def lists_to_probe(self, queries: DataFrame, k: int, recall: float, sample: int = 128) -> int:
        """How many of its nearest lists a query needs to find ``recall`` of its true neighbours.

        Measured by comparing about ``sample`` of the queries with every vector.
        """
        drawn = queries.orderBy(F.xxhash64("query_id")).limit(sample).collect()
        asked, vectors, size = np.array([r["query_id"] for r in drawn]), np.array([r["query"] for r in drawn], dtype=float), self.size

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(0, dtype=np.int32)]
            for batch in batches:
                for i in range(batch.num_rows):
                    ids = batch.column("ids")[i].values.to_numpy()
                    score = vectors @ batch.column("vectors")[i].values.to_numpy().astype(float).reshape(-1, size).T
                    score[asked[:, None] == ids] = -np.inf
                    query, found = np.indices(score.shape).reshape(2, -1)
                    lists = np.full(len(query), batch.column("list")[i].as_py(), dtype=np.int32)
                    best = [np.concatenate(c) for c in zip(best, (query, ids[found], score.ravel(), lists), strict=True)]
                    top = _best(*best[:3], k)
                    best = [c[top] for c in best]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], names=["query_id", "vec_id", "score", "list"])

        true = _ranked(self.blocks.select("list", "ids", "vectors").mapInArrow(run, FOUND), k).select("query_id", "list").collect()
        order = np.argsort(np.argsort(_squares(self.space.queries(vectors), self.centres), axis=1), axis=1)
        needed = np.sort([order[r["query_id"], r["list"]] for r in true])
        return int(needed[math.ceil(recall * len(needed)) - 1]) + 1 if len(needed) else 1

    def search(self, queries: DataFrame, k: int, recall: float) -> DataFrame:
        """The ``k`` best vectors for each query (``query_id``, ``query``); the nearest list sets the score to beat in the others."""
        fresh = queries.withColumn("least", F.lit(float("-inf")))
        lists = self.lists_to_probe(queries, k, recall)
        near = stored(_ranked(self._scanned(self._probed(fresh, 0, 1), k), k), "nearest-list")
        beaten = near.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
        rest = queries.join(beaten, "query_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
        return _ranked(near.drop("rank").union(self._scanned(self._probed(rest, 1, lists), k)), k)


def _cut(rows: DataFrame, key: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Into how many ``parts`` each list is cut (one row for each of the ``LISTS`` lists at most), and rows with their part."""
    parts = rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    return parts, rows.join(F.broadcast(parts), "list").withColumn(name, F.pmod(F.xxhash64(key), F.col("parts")).cast("int")).drop("parts")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, size: int = 64, recall: float = 0.97) -> DataFrame:
    """For each vector that ``is_query`` picks, the ``k`` others with the largest inner product, best first.

    An index of inverted lists is searched as deep as a sample of queries needs for ``recall``.

    Vectors that are missing, zero, of another length than ``size``, or with missing or non-finite components take no
    part, nor do rows without an id.  Rows that repeat an id count as one, with the smallest vector.  An empty table
    gives an empty result.
    """
    rows = stored(usable(vectors, size), "vectors")
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    queries = stored(rows.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")), "queries")
    return VectorIndex(rows, size).search(queries, k, recall).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
