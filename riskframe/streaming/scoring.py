"""Score applications as they arrive, with a saved model and history rollups read once.

The history rollups are built from the full history tables and stored before
the stream starts, so each micro-batch joins only its own applications to them.
The model is loaded once.  Each micro-batch's scores go to
``<out>/batch=<id>``, replacing that folder, so a batch replayed after a
restart rewrites its rows instead of appending them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe import config
from riskframe.operators.clean import clean_applications, fill_categoricals
from riskframe.operators.rollup import bureau_features, prev_features
from riskframe.plans.features import HISTORY_COLUMNS
from riskframe.plans.model import CreditModel


def store_history_rollups(bureau: DataFrame, prev: DataFrame, path: str) -> str:
    """Write the joined per-key history features once; the stream joins to this table."""
    hist = bureau_features(bureau).join(prev_features(prev), config.KEY, "full_outer")
    hist.select(config.KEY, *HISTORY_COLUMNS).write.mode("overwrite").parquet(path)
    return path


def start_scoring_stream(
    spark: SparkSession,
    applications: DataFrame,
    model_path: str,
    history_path: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    model = CreditModel.load(spark, model_path)
    history = spark.read.parquet(history_path)

    def score(batch: DataFrame, batch_id: int) -> None:
        apps = batch.drop(config.LABEL) if config.LABEL in batch.columns else batch
        cleaned = fill_categoricals(clean_applications(apps))
        table = cleaned.join(history, config.KEY, "left")
        scored = model.predict(table, "TARGET").select(config.KEY, "TARGET")
        scored.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    writer = applications.writeStream.option("checkpointLocation", checkpoint).foreachBatch(score)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scores(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select(config.KEY, F.col("TARGET").cast("double").alias("TARGET"))
