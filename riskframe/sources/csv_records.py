"""Reading of quoted CSV files by many tasks each, although quoted fields may span lines.

A line break ends a record only where the number of quotes before it in the
file is even.  Quotes are counted per file block first; their running parity
tells every task whether its block starts inside a quoted field.  Tasks then
join their own lines to records, and only the pieces of records that reach
across blocks, at most two per block, are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WHOLE, HEAD, MIDDLE, TAIL = range(4)
PIECES = "file string, block long, kind int, heading boolean, record string"


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records and pieces of records of each block, in the order of its lines.

    A block that starts inside a record gives the rest of it as HEAD, or as MIDDLE if it doesn't end there; a record that
    starts here and ends elsewhere is a TAIL.
    """
    place, held, kind, first = None, [], WHOLE, False

    def row(kind: int, lines: list[str], heading: bool) -> pd.DataFrame:
        return pd.DataFrame({"file": [place[0]], "block": [place[1]], "kind": [kind], "heading": [heading], "record": ["\n".join(lines)]})

    for batch in batches:
        for (file, block), part in batch.groupby(["file", "block"], sort=False):
            if (file, block) != place:
                if held:
                    yield row(MIDDLE if kind == HEAD else TAIL, held, first)
                place, held, first = (file, block), [], block == 0
                inside = bool(part["inside"].iloc[0])
                kind = HEAD if inside else WHOLE
            lines = part["value"].tolist()
            odd = part["value"].str.count('"').to_numpy(dtype=np.int64) % 2
            is_open = (np.cumsum(odd) + inside) % 2 == 1
            inside, start, out = bool(is_open[-1]), 0, []
            for end in np.flatnonzero(~is_open).tolist():
                out.append((kind, "\n".join([*held, *lines[start : end + 1]]), first))
                held, kind, first, start = [], WHOLE, False, end + 1
            held = held + lines[start:]
            if out:
                kinds, records, heading = zip(*out, strict=True)
                yield pd.DataFrame({"file": file, "block": block, "kind": kinds, "heading": heading, "record": records})
    if held:
        yield row(MIDDLE if kind == HEAD else TAIL, held, first)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """One row, ``record``, for each CSV record of the files at ``path``, without their headings and empty lines.

    Quotes inside quoted fields must be doubled.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"
    )
    quotes = F.sum(F.length("value") - F.length(F.translate("value", '"', "")))
    blocks = lines.groupBy("file", "block").agg(quotes.alias("quotes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    state = blocks.select("file", "block", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    # One row per file block; a broadcast keeps the lines in order.
    pieces = lines.join(F.broadcast(state), ["file", "block"]).select("file", "block", "value", "inside").mapInPandas(_records, PIECES)
    whole = pieces.where((F.col("kind") == WHOLE) & ~F.col("heading")).select("record")
    so_far = Window.partitionBy("file").orderBy("block", "order").rowsBetween(Window.unboundedPreceding, 0)
    parts = pieces.where(F.col("kind") != WHOLE).withColumn("order", (F.col("kind") == TAIL).cast("int"))
    numbered = parts.withColumn("number", F.sum("order").over(so_far))
    joined = numbered.groupBy("file", "number").agg(
        F.max("heading").alias("heading"), F.array_sort(F.collect_list(F.struct("block", "order", "record"))).alias("parts")
    )
    across = joined.where(~F.col("heading")).select(F.concat_ws("\n", "parts.record").alias("record"))
    ended = F.regexp_replace(whole.union(across)["record"], "\r$", "")
    return whole.union(across).select(ended.alias("record")).where("record <> ''")
