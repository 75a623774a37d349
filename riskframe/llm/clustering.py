"""Exact k-means in integer arithmetic, with heaps of bounds that tell which vectors may have changed cluster."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import stored

#: Larger components would let a squared distance outgrow 64 bits.
LARGEST = 1 << 27
STATE = "ids array<long>, points binary, cluster binary, keys binary, places binary, sizes array<long>, change array<long>"


def whole_points(vectors: DataFrame, size: int = 64, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``point``: floor(scale * x) of every component, for vectors of ``size`` finite components.

    Vectors with a component beyond 2**27 after scaling are left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / scale, F.lit(False)))
    return vectors.where((F.size("embedding") == size) & fits).select("vec_id", scaled.cast("array<int>").alias("point"))


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(axis=1)


def _nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, the first of equal ones, and by how much the second nearest is farther away."""
    found = _distances(points, centroids)
    best = found.argmin(axis=1)
    rows = np.arange(len(points))
    upper = np.sqrt(found[rows, best])
    found[rows, best] = np.iinfo(np.int64).max
    lower = np.sqrt(found.min(axis=1)) if len(centroids) > 1 else np.full(len(points), np.inf)
    # Slightly too small a gap only costs a scan; it covers the rounding of roots and sums.
    return best, lower - upper - 1e-6 - 1e-12 * (lower + upper)


def _pack(size: int):
    """One row for each batch of vectors, with empty heaps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = batch.column(1).flatten().to_numpy().astype(np.int32)
                none = np.full(batch.num_rows, -1, dtype=np.int32)
                yield _row(batch.column(0).to_pylist(), points.tobytes(), none, [], np.zeros(0, dtype=np.int64))

    return run


def _row(ids: list, points: bytes, cluster: np.ndarray, heaps: list[list], change: np.ndarray) -> pa.RecordBatch:
    flat = [entry for heap in heaps for entry in heap]
    keys, places = np.array([k for k, _ in flat]), np.array([p for _, p in flat], dtype=np.int32)
    values = [ids, points, cluster.tobytes(), keys.tobytes(), places.tobytes(), [len(h) for h in heaps], change.ravel().tolist()]
    long_list = pa.list_(pa.int64())
    types = [long_list, pa.binary(), pa.binary(), pa.binary(), pa.binary(), long_list, long_list]
    names = ["ids", "points", "cluster", "keys", "places", "sizes", "change"]
    return pa.RecordBatch.from_arrays([pa.array([v], type=t) for v, t in zip(values, types, strict=True)], names=names)


def _assign(centroids: np.ndarray, drift: np.ndarray):
    """Move vectors to their nearest centroids; ``change`` is what that adds to each cluster's count and sums.

    A cluster's heap is ordered by the gap between each vector's two nearest centroids plus the drift that the cluster
    had gathered when the vector was scanned.  The gap is used up once the present drift reaches that key, so only the
    top of each heap is looked at and the other vectors provably stay.  Heaps are stored in heap order.
    """
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                points = np.frombuffer(row["points"], dtype=np.int32).reshape(-1, size)
                cluster = np.frombuffer(row["cluster"], dtype=np.int32).copy()
                entries = list(zip(np.frombuffer(row["keys"]).tolist(), np.frombuffer(row["places"], dtype=np.int32).tolist(), strict=True))
                ends = np.cumsum(row["sizes"] or [0] * k)
                heaps = [entries[end - n : end] for end, n in zip(ends, row["sizes"] or [0] * k, strict=True)]
                expired = [] if entries else list(range(len(points)))
                for heap, used in zip(heaps, drift, strict=True):
                    while heap and heap[0][0] <= used:
                        expired.append(heappop(heap)[1])
                change = np.zeros((k, size + 1), dtype=np.int64)
                if expired:
                    scanned = points[expired].astype(np.int64)
                    best, gap = _nearest(scanned, centroids)
                    before, counted = cluster[expired], np.c_[np.ones(len(expired), dtype=np.int64), scanned]
                    moved = before != best
                    np.add.at(change, best[moved], counted[moved])
                    left = moved & (before >= 0)
                    np.subtract.at(change, before[left], counted[left])
                    cluster[expired] = best
                    for place, own, key in zip(expired, best.tolist(), (gap + drift[best]).tolist(), strict=True):
                        heappush(heaps[own], (key, place))
                yield _row(row["ids"], row["points"], cluster, heaps, change)

    return run


def _members(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                points = np.frombuffer(row["points"], dtype=np.int32).reshape(-1, centroids.shape[1])
                cluster = np.frombuffer(row["cluster"], dtype=np.int32)
                distance = ((points - centroids[cluster]) ** 2).sum(axis=1)
                columns = [pa.array(row["ids"], type=pa.int64()), pa.array(cluster), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    return run


def cluster_points(points: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Exact Lloyd rounds from ``k`` vectors drawn by the hash of ``seed`` and their id; one row per vector.

    Each round replaces every centroid by the floor of its vectors' mean; empty ones stay.  Only counts, sums and
    centroids pass through Spark's driver.  State is written after each round, so a lost executor repeats one round.

    Vectors without an id take part but start no cluster while others can; repeated rows count each.  Fewer than ``k``
    vectors give as many clusters, an empty table an empty result.
    """
    spark = points.sparkSession
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = [r["point"] for r in points.orderBy(drawn.asc_nulls_last(), "point").limit(k).collect()]
    out = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], out)
    centroids = np.array(first, dtype=np.int64)
    k, size = centroids.shape
    totals, drift = np.zeros((k, size + 1), dtype=np.int64), np.zeros(k)
    state = points.mapInArrow(_pack(size), STATE)
    for step in range(rounds + 1):
        state = stored(state.mapInArrow(_assign(centroids, drift), STATE), f"clusters-{step}")
        if step == rounds:
            break
        # k * (size + 1) sums, whatever the number of vectors.
        for row in state.select(F.posexplode("change").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).collect():
            totals.ravel()[row["at"]] += row["value"]
        full = totals[:, 0] > 0
        after = centroids.copy()
        after[full] = totals[full, 1:] // totals[full, :1]
        moved = np.sqrt(((after - centroids) ** 2).sum(axis=1))
        others = np.array([np.delete(moved, i).max(initial=0.0) for i in range(k)])
        centroids, drift = after, drift + moved + others
    members = state.mapInArrow(_members(centroids), "vec_id long, cluster int, distance long")
    members = stored(members, "members")
    inertia = {r["cluster"]: r["total"] for r in members.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, total, sum(inertia.values()), digest[c]) for c, total in inertia.items()]
    table = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all embedding vectors."""
    return cluster_points(whole_points(spark.read.parquet(f"{folder}/embeddings.parquet")))
