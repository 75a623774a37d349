"""History rollups maintained by Structured Streaming.

The stream is aggregated by key with the same expressions as the batch
rollups; Spark keeps the partial aggregates per key in its state store and
checkpoints them, so a restart resumes from the last committed micro-batch
without skipping or double-counting rows.  No watermark is set: the features
use the full history, so late rows must always count.

Each micro-batch emits only the keys it changed (update mode).  The sink writes
them to ``<out>/batch=<id>``, replacing that folder, so a replayed batch
rewrites the same rows; the current table is the newest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe import config
from riskframe.operators import rollup

ROLLUPS = {
    "bureau": lambda df: rollup.bureau_aggregate_exprs(df) + rollup.bureau_status_exprs(),
    "previous_application": lambda df: rollup.prev_aggregate_exprs(df) + rollup.prev_rate_exprs(),
}


def rollup_stream(stream: DataFrame, table: str, key: str = config.KEY) -> DataFrame:
    """The streaming aggregate of one history table (``table`` is 'bureau' or 'previous_application')."""
    exprs = ROLLUPS[table](stream)
    return stream.where(F.col(key).isNotNull()).groupBy(key).agg(*exprs)


def _versioned_sink(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return write


def start_rollup_stream(
    stream: DataFrame,
    table: str,
    out_path: str,
    checkpoint: str,
    key: str = config.KEY,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the rollup of ``stream`` into ``out_path``, checkpointing to ``checkpoint``."""
    agg = rollup_stream(stream, table, key)
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_versioned_sink(out_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_latest(spark: SparkSession, out_path: str, key: str = config.KEY) -> DataFrame:
    """The current rollup: for each key, the row of the newest micro-batch that changed it."""
    versions = spark.read.parquet(out_path)
    cols = [c for c in versions.columns if c not in (key, "batch")]
    latest = versions.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])
