"""Search for benchmark items inside documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import documents

BROADCAST_BYTES = 256 << 20


def _shingles(text: Column, width: int) -> Column:
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(
        F.array(words),
        lambda w: F.when(
            F.size(w) >= width,
            F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)])),
        ).otherwise(F.array().cast("array<long>")),
    )[0]


def benchmark_matches(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of a document and a benchmark item of whose word shingles it holds at least ``percent`` %.

    Each item is searched by its MinHash sketch: its shingles with the smallest hashes, as many as its size class needs
    for one of them to be in every document that holds enough of the item (one more than such a document can miss).  So
    the search has no false negatives however long the document is.  Hits are verified by exact shingle containment.

    Letter case and punctuation don't count.  Missing texts and items of fewer than ``width`` words match nothing.
    Repeated rows of a document or item give one pair; rows without an id are left out.
    """
    item = items.where("item_id is not null").select("item_id", F.array_distinct(_shingles(F.col("text"), width)).alias("all"))
    item = item.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("all"))).alias("all")).where(F.size("all") > 0)
    sizes = item.select("item_id", F.size("all").alias("n_item"), F.posexplode(F.array_sort("all")).alias("place", "shingle"))
    missed = F.floor(F.col("n_item") * (100 - percent) / 100)
    search = sizes.select("item_id", "n_item", "shingle", (F.col("place") <= missed).alias("sketched"))
    if search.count() * 64 <= BROADCAST_BYTES:
        search = F.broadcast(search)
    held = docs.where("doc_id is not null").select("doc_id", F.explode(_shingles(F.col("text"), width)).alias("shingle"))
    return (
        held.join(search, "shingle")
        .groupBy("doc_id", "item_id", "n_item", "shingle").agg(F.max("sketched").alias("sketched"))
        .groupBy("doc_id", "item_id", "n_item").agg(F.count(F.lit(1)).alias("n_shared"), F.max("sketched").alias("found"))
        .where(F.col("found") & (100 * F.col("n_shared") >= percent * F.col("n_item")))
        .select("doc_id", "item_id", "n_item", "n_shared", (F.col("n_shared") / F.col("n_item")).alias("containment"))
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return benchmark_matches(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
