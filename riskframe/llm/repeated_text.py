"""Removal of long repeated strings with a logarithmic family of suffix indexes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import RollingHash, documents, stored, texts
from riskframe.session import scratch_path

STRINGS = 100_000  # hashes of single strings that a task hands over at a time


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, neutral: int) -> np.ndarray:
    """Extreme value of every ``width`` neighbours, in a constant number of passes."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, neutral, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = pick.accumulate(blocks, axis=1).ravel()
    return pick(ahead[:n], behind[width - 1 : width - 1 + n])


def _runs(text: bytes, length: int) -> tuple[np.ndarray, ...] | None:
    """Runs of neighbouring strings of ``length`` bytes that are indexed under the same suffix.

    Each string is indexed under the suffix that starts with the lowest-hashed half-length string inside it, so equal
    strings are always indexed alike, and about one suffix in a quarter ``length`` is kept instead of every one.
    Gives start, number of strings, key of the suffix, hash of the whole run, and whether the key occurs again here.
    """
    if len(text) < length:
        return None
    rolling = RollingHash(text)
    lead = length // 2
    around = length - lead + 1
    heads = rolling.windows(lead)
    keys = _sliding(heads, around, np.minimum, 2**64 - 1)
    start = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    size = np.diff(start, append=len(keys))
    highest = _sliding(np.pad(keys, around - 1), around, np.maximum, 0)
    chosen, times = np.unique(heads[highest == heads], return_counts=True)
    key = keys[start]
    again = times[np.searchsorted(chosen, key)] > 1
    return start, size, key.view(np.int64), rolling.ranges(start, start + size + length - 1).view(np.int64), again


def _joined(parts: list[tuple], names: list[str]) -> Iterator[pd.DataFrame]:
    if parts:
        yield pd.DataFrame({name: np.concatenate(column) for name, column in zip(names, zip(*parts, strict=True), strict=True)})


def _suffixes(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                if found := _runs(text.encode(), length):
                    parts.append((np.full(len(found[0]), doc_id), *found))
            yield from _joined(parts, ["doc_id", "start", "size", "key", "run", "again"])

    return run


def _merged(index: DataFrame) -> DataFrame:
    """One entry for each distinct run, whichever batches it came from."""
    return index.groupBy("key", "run", "size").agg(
        F.sum("n").alias("n"), F.min("place").alias("place"), F.max("again").alias("again")
    )


class SuffixIndexFamily:
    """Indexes of 1, 2, 4, ... batches; adding a batch merges it with every level of its own size, smallest first.

    An entry is written again only when its level merges, which happens a logarithmic number of times.  The family removes
    its own folder of a level once the merged one is written.
    """

    def __init__(self) -> None:
        self.levels: list[DataFrame | None] = []
        self._folders: list[str] = []  # written by this family, one for each level

    def add(self, suffixes: DataFrame) -> None:
        place = F.struct("doc_id", "start").alias("place")
        index = suffixes.select("key", "run", "size", F.lit(1).cast("long").alias("n"), place, "again")
        spark, level = suffixes.sparkSession, 0
        while level < len(self.levels) and self.levels[level] is not None:
            index = index.union(self.levels[level])
            self.levels[level] = None
            level += 1
        if level == len(self.levels):
            self.levels.append(None)
            self._folders.append("")
        merged, self._folders[:level] = self._folders[:level], [""] * level
        self._folders[level] = scratch_path(spark, f"suffixes-{level}")
        _merged(index).write.parquet(self._folders[level])
        self.levels[level] = spark.read.parquet(self._folders[level])
        for own in merged:
            folder = spark._jvm.org.apache.hadoop.fs.Path(own)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    def scan(self) -> DataFrame:
        """Merge scan over all levels: every distinct run with its number of occurrences."""
        live = [x for x in self.levels if x is not None]
        if len(live) == 1:
            return live[0]
        both = live[0]
        for other in live[1:]:
            both = both.union(other)
        return _merged(both)


def _with_runs(batch: pa.RecordBatch, name: str) -> Iterator[tuple[int, pa.Buffer, list[np.ndarray]]]:
    """Each document's place in the batch, its text in UTF-8, and the fields of its runs as arrays."""
    runs = batch.column(name)
    ends, fields = runs.offsets.to_numpy(), [field.to_numpy() for field in runs.values.flatten()]
    for i, text in enumerate(batch.column("text")):
        yield i, text.as_buffer(), [field[ends[i] : ends[i + 1]] for field in fields]


def _strings(length: int):
    """Hashes of all single strings in runs that share a suffix with another run but aren't equal to it."""

    def joined(parts: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)], names=["n", "doc_id", "string", "start"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts, rows = batch.column("doc_id"), [], 0
            for i, text, runs in _with_runs(batch, "runs"):
                if len(text) < length or not len(runs[0]):
                    continue
                hashes, doc_id = RollingHash(text).windows(length).view(np.int64), ids[i].as_py()
                for first in range(0, len(runs[0]), 500):
                    start, size, n = (field[first : first + 500] for field in runs)
                    place = np.arange(size.sum(), dtype=np.int32) + np.repeat(start - np.cumsum(size, dtype=np.int32) + size, size)
                    there = place < len(hashes)  # another text with the same id may be longer
                    place = place[there]
                    parts.append((np.repeat(n, size)[there], np.full(len(place), doc_id), hashes[place], place))
                    rows += len(place)
                    if rows > STRINGS:
                        yield joined(parts)
                        parts, rows = [], 0
            if parts:
                yield joined(parts)

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, text, (start, size) in _with_runs(batch, "found"):
                if not len(start) or not len(text):
                    rows.append((len(text), 0, 0, hashlib.sha256(text).hexdigest()))
                    continue
                change = np.zeros(len(text) + 1, dtype=np.int64)
                # Another text with the same id may be longer.
                np.add.at(change, np.minimum(start, len(text)), 1)
                np.add.at(change, np.minimum(start + size + length - 1, len(text)), -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                rest = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
                rows.append((len(text), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest()))
            if rows:
                own = [pa.array(column) for column in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *own], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return run


def remove_repeats(docs: DataFrame, length: int = 400, batches: int = 4) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts anywhere else in the corpus.

    Batches of documents get sparse suffix indexes, held in a logarithmic family.  Its merge scan shows runs that occur
    again as a whole, and suffixes that several different runs share; only one copy of each of the latter is taken apart
    into single strings, which are counted one by one.  Runs are counted within tasks first, so copies of a text don't
    meet in one task.

    Missing and short texts lose nothing.  Ids must be unique: rows that repeat an id lose what any of them repeats.
    Rows without an id are returned untouched.  An empty table gives an empty result.
    """
    # Columns that stay the same from row to row stand apart from those that change, so that shuffled rows take less room.
    schema = "doc_id long, key long, run long, start int, size int, again boolean"
    rows = texts(docs)
    suffixes = stored(rows.where("doc_id is not null").mapInPandas(_suffixes(length), schema), "suffixes")
    family = SuffixIndexFamily()
    for batch in range(batches):
        family.add(suffixes.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    index = family.scan()
    shared = index.groupBy("key").agg(F.sum("n").alias("times"), F.count(F.lit(1)).alias("runs"), F.max("again").alias("again"))
    shared = shared.where("times > 1 or again")
    index = stored(index.join(shared.select("key", "runs", F.col("again").alias("within")), "key"), "shared")
    repeated = index.where("n > 1").select("key", "run", "size")  # the hash of a run tells its size
    whole = suffixes.select("doc_id", "key", "run", "start").join(repeated, ["key", "run"]).select("doc_id", "start", "size")
    mixed = index.where("runs > 1 or within").select("place.doc_id", F.struct("place.start", "size", "n").alias("run"))
    mixed = mixed.groupBy("doc_id").agg(F.collect_list("run").alias("runs"))
    # A left join like the last one, so that both read one shuffle of the texts; single strings are shuffled once and never stored.
    joined = rows.join(mixed, "doc_id", "left").withColumn("doc_id", F.col("doc_id").cast("long"))
    strings = joined.mapInArrow(_strings(length), "n long, doc_id long, string long, start int")
    times = F.sum("n").over(Window.partitionBy("string"))
    single = strings.withColumn("times", times).where("n = 1 and times > 1").select("doc_id", "start", F.lit(1).alias("size"))
    found = whole.union(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("found"))
    joined = rows.join(found, "doc_id", "left").withColumn("doc_id", F.col("doc_id").cast("long"))
    return joined.mapInArrow(_cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when strings of 400 bytes that occur again are removed."""
    return remove_repeats(documents(spark, folder))
