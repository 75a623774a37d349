"""Corpus pipeline: drop poor, repeated and benchmark-tainted documents, then pack the rest into training sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import documents, stored
from riskframe.llm.decontaminate import benchmark_matches
from riskframe.llm.exact_dedup import exact_duplicates
from riskframe.llm.near_dedup import near_duplicates
from riskframe.llm.packing import pack
from riskframe.llm.quality import learn_quality, quality_score


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; rows without an id can't be followed and leave here too."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    named = docs.where("doc_id is not null")
    return named.where(quality_score(named, model) >= 0.5)


def first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts, and one row of each id."""
    kept = exact_duplicates(docs, keep="min").where("kept").select("doc_id")
    again = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return docs.join(kept, "doc_id", "left_semi").withColumn("row of id", again).where("`row of id` = 1").select(*docs.columns)


def first_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of 1024 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", first_copies),
    ("near dedup", first_of_similar),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's rows are written before the next one reads them."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
