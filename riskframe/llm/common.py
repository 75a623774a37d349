"""Shared pieces of the corpus operators: rolling hashes of bytes and words, and tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import scratch_path

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """Id and text alone, a missing text as the empty one; other columns never reach the Python workers."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def by_document(rows: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``mapInPandas`` with ``doc_id`` as text on the way: next to a missing id, pandas would turn large ids into other numbers."""
    named = rows.withColumn("doc_id", F.col("doc_id").cast("string"))
    out = named.mapInPandas(run, schema.replace("doc_id long", "doc_id string"))
    return out.withColumn("doc_id", F.col("doc_id").cast("long"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the shared folder and read back, so that lost executors cost no recomputation."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return series(_BASE), series(_BASE_INVERSE)


class RollingHash:
    """Polynomial hashes, modulo 2**64, of any byte range of one text."""

    def __init__(self, data: bytes):
        self.bytes = np.frombuffer(data, dtype=np.uint8)
        n = len(self.bytes)
        powers, self._inverse = _powers(1 << max(17, n.bit_length()))
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((self.bytes.astype(np.uint64) + np.uint64(1)) * powers[:n], out=self._sums[1:])

    def windows(self, width: int) -> np.ndarray:
        n = len(self.bytes) - width + 1
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


def word_hashes(data: bytes) -> np.ndarray:
    """One hash for each word, in order; words are runs of bytes other than ASCII white space."""
    if not data:
        return np.zeros(0, dtype=np.uint64)
    rolling = RollingHash(data)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~SPACES[rolling.bytes]
    steps = np.diff(inside)
    return rolling.ranges(np.flatnonzero(steps == 1), np.flatnonzero(steps == -1))


def join_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """Order-sensitive hash of values side by side, such as the words of a shingle."""
    out = parts[0]
    for part in parts[1:]:
        out = mix(out * np.uint64(_BASE) + part)
    return out


def shingles(data: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of every ``width`` words in a row; shorter texts count as one shingle, empty ones have none."""
    words = word_hashes(data)
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    return np.unique(join_hashes([words[i : i + n] for i in range(width)]))
