"""Near-duplicate groups by fast similarity sketches, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import by_document, documents, join_hashes, mix, shingles, stored, texts

BANDS = 32
ROWS = 5


def similarity_sketch(items: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates; two sets agree in each with a probability equal to their Jaccard similarity.

    Every round throws all items into the bins by a fresh hash, and earlier rounds win, so large sets fill all bins in a
    round or two.  Bins still empty after ``size`` rounds are filled one by one from all items.
    """
    out = np.full(size, np.iinfo(np.uint64).max, dtype=np.uint64)
    for step in range(2 * size):
        hashed = mix(items + np.uint64((step + 1) * 0xA24BAED4963EE407 % 2**64))
        value = (hashed >> np.uint64(16)) | np.uint64(step << 48)
        if step < size:
            np.minimum.at(out, (hashed % np.uint64(size)).astype(np.int64), value)
        else:
            out[step - size] = min(out[step - size], value.min())
        if out.max() >> np.uint64(48) != 0xFFFF:
            break
    return out


def _features(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingles(text.encode().lower(), width)
                bands = np.zeros(0, dtype=np.uint64)
                if len(found):
                    grid = similarity_sketch(found, BANDS * ROWS).reshape(BANDS, ROWS)
                    bands = join_hashes([np.arange(BANDS, dtype=np.uint64), *grid.T])
                whole = int(mix(found).sum(dtype=np.uint64).view(np.int64)) if len(found) else 0
                rows.append((doc_id, len(found), whole, bands.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_hash", "bands"])

    return run


def _sets(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(text.encode().lower(), width).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "items": found})

    return run


def connected(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for every node of the links ``a``, ``b``."""
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels.node == near.a).select("node", "component", F.least("component", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("far"))
        after = stored(step.join(jump, "low").select("node", "component", F.least("low", "far").alias("next")), "labels")
        labels = after.select("node", F.col("next").alias("component"))
        if after.where("next < component").isEmpty():
            return labels


def _thinned(links: DataFrame) -> DataFrame:
    """Fewer links with the same components: each ``a`` keeps the smallest ``b`` it is linked to.

    The others are linked to that one, once for all documents that share them.  ``b`` is the centre of a band, and a
    document has one centre per band at most, so the lists are short.
    """
    own = links.groupBy("a").agg(F.array_sort(F.collect_set("b")).alias("centres"))
    first = own.select("a", F.element_at("centres", 1).alias("b"))
    between = own.select(F.element_at("centres", 1).alias("a"), F.explode(F.slice("centres", 2, BANDS)).alias("b")).distinct()
    return first.union(between)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("items").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("items").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    close = 100 * both >= percent * (F.size("x") + F.size("y") - both)
    return pairs.join(left, "a").join(right, "b").where(close).select("a", "b")


def _linkable(split: DataFrame, sets: DataFrame, rare: int = 16) -> DataFrame:
    """For each document its bands, its set size ``n`` and the shingles that can count towards a link with another component.

    Those that at most ``rare`` documents hold are listed (``few``), the others only counted (``common``).
    """
    own = split.select("doc_id", "component").distinct().join(sets, "doc_id")
    items = own.select("doc_id", "component", F.explode("items").alias("item"))
    held = items.groupBy("item").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    held = held.where("low < high").select("item", (F.col("n") <= rare).alias("is_rare"))
    counts = items.join(held, "item").groupBy("doc_id").agg(
        F.count_if(~F.col("is_rare")).alias("common"), F.collect_list(F.when(F.col("is_rare"), F.col("item"))).alias("few")
    )
    bands = split.groupBy("doc_id").agg(F.collect_set("band").alias("bands"))
    return counts.join(sets.select("doc_id", F.size("items").alias("n")), "doc_id").join(bands, "doc_id")


def _possible(percent: int) -> Column:
    """Whether ``x`` and ``y`` could be similar enough if they had all common shingles of the smaller one in common."""
    def enough(both: Column) -> Column:
        return 100 * both >= percent * (F.col("x.n") + F.col("y.n") - both)

    least = F.least("x.common", "y.common")
    return enough(F.least(F.col("x.common") + F.size("x.few"), F.col("y.common") + F.size("y.few"))) & (
        enough(least) | enough(least + F.size(F.array_intersect("x.few", "y.few")))
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to.

    Texts with equal shingle sets are one class from the start, so copies never form pairs.  Classes that share a band
    are linked through one centre per band first; then only documents of a band that are still in different groups are
    compared with each other, and of those only pairs whose rare shingles leave a link possible.  This rule loses no
    link, and documents that merely quote the same passage or carry edits of their own form no pairs.  All links are confirmed on full shingle sets.  At the default similarity a
    link escapes all 32 bands with a probability of about 3 in a million.

    Missing and empty texts and texts of white space have no shingles and stay alone.  Rows that repeat an id share one
    result; rows without an id are left out of the groups (no component).
    """
    features = stored(
        by_document(texts(docs), _features(width), "doc_id long, n_shingles long, set_hash long, bands array<long>"), "sketches"
    )
    known = features.where("doc_id is not null and n_shingles > 0")
    classes = known.groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("a"))
    heads = known.join(classes.select("a"), known.doc_id == F.col("a"), "left_semi").dropDuplicates(["doc_id"])
    members = heads.select("doc_id", F.explode("bands").alias("band"))
    centre = F.min(F.struct(F.xxhash64("doc_id", "band"), "doc_id")).getField("doc_id").alias("centre")
    bands = members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), centre).where("n > 1")
    members = stored(members.join(bands, "band").select("band", "doc_id", "centre"), "bands")
    spokes = members.where("doc_id <> centre")
    pairs = stored(spokes.select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct(), "pairs")
    wanted = members.select("doc_id").distinct()
    sets = stored(
        texts(docs).join(wanted, "doc_id", "left_semi").mapInPandas(_sets(width), "doc_id long, items array<long>").dropDuplicates(["doc_id"]),
        "sets",
    )
    links = stored(_thinned(_confirmed(pairs, sets, percent)), "confirmed")
    groups = connected(links)
    grouped = members.join(groups, members.doc_id == groups.node, "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    main = (
        grouped.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("band").agg(F.count(F.lit(1)).alias("parts"), F.max(F.struct("n", "component")).getField("component").alias("main"))
        .where("parts > 1")
    )
    split = stored(grouped.join(main, "band").select("band", "doc_id", "component", "main"), "split")
    split = stored(split.join(_linkable(split, sets), "doc_id"), "linkable")
    apart = split.where("component <> main").alias("x")
    other = (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component"))
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id"))
    first = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band")
    rest = (
        apart.join(split.alias("y"), other & once & _possible(percent) & first)
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()
        .join(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    )
    more = stored(_confirmed(rest, sets, percent), "confirmed")
    if not more.isEmpty():
        groups = connected(links.union(more))
    component = F.coalesce("component", "a", "doc_id")
    same = ["n_shingles", "set_hash"]
    return (
        features.join(classes, same, "left")
        .join(groups, F.col("a") == groups.node, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % alike."""
    return near_duplicates(documents(spark, folder), width=3, percent=85)
