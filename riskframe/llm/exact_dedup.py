"""Exact deduplication by content hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import documents, texts


def exact_duplicates(docs: DataFrame, keep: str = "max") -> DataFrame:
    """Groups of documents with identical texts, one row per input row.

    Rows are grouped by a 128-bit content hash; a second, 256-bit digest and the byte length are compared inside each
    group, so texts that merely collide stay apart.  Only digests are shuffled and counts combine within tasks first, so
    a text that fills a third of the table is no hot spot.  The row with the largest (or, with ``keep="min"``, smallest)
    ``doc_id`` of a group stays.  A missing text equals the empty text; rows that repeat an id are counted each and share
    one verdict; a missing id stays only if its whole group lacks ids.  An empty table gives an empty result.
    """
    rows = texts(docs).select(
        "doc_id",
        F.unhex(F.md5("text")).alias("content_hash"),
        F.octet_length("text").alias("n_bytes"),
        F.sha2("text", 256).alias("text_sha256"),
    )
    same = ["content_hash", "n_bytes", "text_sha256"]
    best = (F.max if keep == "max" else F.min)("doc_id").alias("keep_id")
    groups = rows.groupBy(*same).agg(best, F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, same).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of identical texts."""
    return exact_duplicates(documents(spark, folder))
