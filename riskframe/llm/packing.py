"""Packing of tokenised documents into training sequences."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import by_document, documents, stored, texts
from riskframe.llm.tokens import ByteTokenizer


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Bins for pieces of which only the number of each length is known: (number of such bins, [(length, copies)]).

    Pieces above a third of the capacity are matched first, longest first, each with the longest other one that still
    fits, so a bin holds at most two.  Smaller pieces then go, longest first, where they leave the least room.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    large = sorted(n for n in left if 3 * n > capacity)
    open_bins: dict[int, list[tuple[int, list]]] = {}
    gaps: list[int] = []
    done = []

    def put(room: int, number: int, content: list) -> None:
        if not number:
            return
        if not room:
            done.append((number, content))
            return
        if room not in open_bins:
            insort(gaps, room)
        open_bins.setdefault(room, []).append((number, content))

    while large:
        a = large[-1]
        at = bisect_left(large, capacity - a + 1) - 1
        b = large[at] if at >= 0 else None
        if b == a and left[a] == 1:
            b = large[at - 1] if at else None
        n = left[a] if b is None else left[a] // 2 if a == b else min(left[a], left[b])
        put(capacity - a - (b or 0), n, [(a, 1)] if b is None else [(a, 2)] if a == b else [(a, 1), (b, 1)])
        for x in {a, b} - {None}:
            left[x] -= n * (2 if a == b else 1)
            if not left[x]:
                large.remove(x)
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        number = left[length]
        while number:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                put(capacity, -(-number // (capacity // length)), [])
                continue
            room = gaps[at]
            bins, content = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], gaps[at]
            each = min(room // length, number)
            full = min(bins, number // each)
            put(room - each * length, full, [*content, (length, each)])
            put(room, bins - full, content)
            number -= full * each
    return done + [x for group in open_bins.values() for x in group]


def _places(plan: list) -> dict[int, np.ndarray]:
    """For each length, rows of (first rank, first sequence, copies in each sequence, offset of the first copy)."""
    used: dict[int, int] = {}
    out: dict[int, list] = {}
    sequence = 0
    for number, content in plan:
        offset = 0
        for length, copies in content:
            out.setdefault(length, []).append((used.get(length, 0), sequence, copies, offset))
            used[length] = used.get(length, 0) + number * copies
            offset += length * copies
        sequence += number
    return {length: np.array(rows, dtype=np.int64) for length, rows in out.items()}


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Pack every document, closed by ``end_id``, into as few sequences of ``capacity`` tokens as best fit finds.

    Longer documents are cut into full pieces behind a first piece with the rest.  The plan needs only how many pieces
    have each length (at most ``capacity`` numbers), so it covers the whole corpus at once whatever its size; pieces find
    their places by their rank among pieces of equal length, counted task by task.  A missing or empty text is one piece
    that holds the end alone.  Every row is packed, repeated ones too; a missing id is kept as it is.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = ByteTokenizer(tokenizer).encode
        seen = np.zeros(capacity + 1, dtype=np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encode(text), end_id], dtype="<u4")
                start, end = 0, len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), task, seen[end - start]))
                    seen[end - start] += 1
                    piece, start, end = piece + 1, end, end + capacity
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = stored(by_document(texts(docs), cut, f"{schema}, task int, nth long"), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_bins(counts, capacity))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence = np.zeros(len(batch), dtype=np.int64)
            offset = np.zeros(len(batch), dtype=np.int64)
            ranks = batch.pop("rank").to_numpy()
            for length, rows in batch.groupby("length").indices.items():
                own = places[length]
                at = own[np.searchsorted(own[:, 0], ranks[rows], side="right") - 1]
                past = ranks[rows] - at[:, 0]
                sequence[rows] = at[:, 1] + past // at[:, 2]
                offset[rows] = at[:, 3] + past % at[:, 2] * length
            yield batch.assign(sequence_id=sequence, offset=offset)

    ranked = pieces.join(firsts, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth")).alias("rank")
    )
    return by_document(ranked, place, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1024 tokens of the byte-level vocabulary."""
    return pack(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
