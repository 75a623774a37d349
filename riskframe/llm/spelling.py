"""Groups of spelling variants, found through pairs of trie nodes."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import RollingHash, documents, stored, texts

LETTER = "[a-zÀ-ÿ]"
HELD_WORDS = 1_000_000
# Bits of a place in a word: its letter is left out, and leaving it out counts as a deletion.
SKIPS, DELETES = 1, 2


def word_counts(docs: DataFrame, slip: int = 199, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Columns ``word`` and ``n``: runs of letters, with A-Z in lower case, and how often each occurs in all texts.

    One run in ``slip``, chosen by its document and letters, loses one letter first, which makes typing errors to find.
    Counts combine within tasks before the shuffle, so a frequent word is no hot spot.
    """
    long_run = re.compile(f"{LETTER}{{{least_length},}}")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for name, text in zip(batch["name"], batch["text"], strict=True):
                drawn = crc32(f"{name}:".encode())
                for word in long_run.findall(text.encode().lower().decode()):
                    value = crc32(word.encode(), drawn)
                    if value % slip == 0:
                        place = value % len(word)
                        word = word[:place] + word[place + 1 :]
                    counts[word] += 1
                if len(counts) > HELD_WORDS:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        if counts:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    named = texts(docs).select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("name"), "text")
    counts = named.mapInPandas(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least_count) & (F.length("word") >= least_length))


def _node_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every place of a word, the trie nodes on both sides of it, with its letter left out and with none left out.

    A node of the forward trie stands for a prefix, one of the reversed trie for a suffix.  Its number is the hash of
    that path, so tasks agree on the numbers without building the tries.
    """
    for batch in batches:
        sizes = batch["word"].str.len().to_numpy(dtype=np.int64)
        letters = RollingHash("".join(batch["word"]).encode("latin-1"))
        owner = np.repeat(np.arange(len(sizes)), sizes + 1)
        end = np.cumsum(sizes)[owner]
        start = end - sizes[owner]
        place = np.arange(len(owner)) - owner
        before, after = letters.ranges(start, place), letters.ranges(place, end)
        inside = np.flatnonzero(place < end)
        # Leaving out any letter of a repeated one gives the same word, so only the first counts as a deletion.
        at = place[inside]
        again = (at > start[inside]) & (letters.bytes[at] == letters.bytes[at - 1])
        ids = batch["id"].to_numpy(dtype=np.int64)[owner] << 2
        yield pd.DataFrame({
            "prefix": np.r_[before[inside], before].view(np.int64),
            "suffix": np.r_[after[inside + 1], after].view(np.int64),
            "member": np.r_[ids[inside] | SKIPS | np.where(again, 0, DELETES), ids | DELETES],
        })


def near_words(words: DataFrame) -> DataFrame:
    """For each ``id`` of ``words`` (``id``, ``word``) that has near words: how many, and the smallest of their ids.

    Two words that differ in one letter skip it between the same two nodes; a word that lacks a letter of another has
    these nodes side by side.  At most one word for each letter of the alphabet, and one without, meet at a pair of
    nodes, so groups stay small however large the dictionary is.
    """
    pairs = words.select("id", "word").mapInPandas(_node_pairs, "prefix long, suffix long, member long")
    met = pairs.groupBy("prefix", "suffix").agg(F.collect_list("member").alias("all")).where(F.size("all") > 1)

    def near(own):
        return F.filter("all", lambda x: (x != own) & (x.bitwiseAND(own).bitwiseAND(SKIPS | DELETES) != 0))

    found = F.transform("all", lambda own: F.struct(F.shiftright(own, 2).alias("id"), near(own).alias("near")))
    return (
        met.select(F.inline(found)).where(F.size("near") > 0)
        .groupBy("id").agg(F.sum(F.size("near")).alias("n_near"), F.shiftright(F.min(F.array_min("near")), 2).alias("near_id"))
    )


def spelling_variants(docs: DataFrame, ratio: int = 5, least_count: int = 5, **counting: int) -> DataFrame:
    """Every word of the corpus with the more frequent word that it is probably a variant of.

    ``form`` is the most frequent word at one inserted, deleted or replaced letter, if it occurs at least ``ratio``
    times as often; ``root`` is where the chain of forms ends.  Ties go to the smaller word in code-point order.

    Missing and empty texts have no words, repeated rows count each, a missing id counts as an empty one, and an empty
    table gives an empty result.
    """
    counts = word_counts(docs, least_count=least_count, **counting)
    # The more frequent a word, the smaller its id; written, ids never change.
    ordered = counts.orderBy(F.desc("n"), "word").select(F.monotonically_increasing_id().alias("id"), "word", "n")
    words = stored(ordered, "words")
    near = stored(near_words(words), "near-words")
    other = words.select(F.col("id").alias("near_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    forms = near.join(words, "id").join(other, "near_id").where(F.col("form_n") >= ratio * F.col("n"))
    forms = stored(forms.select("id", "near_id", "form", "form_n"), "forms")
    roots = forms.select("id", F.col("near_id").alias("root"))
    # Each form is ``ratio`` times as frequent, which bounds the length of a chain; every pass doubles the steps made.
    highest = words.agg(F.max("n")).first()[0] or 1
    steps = int(math.log(max(highest / least_count, 1), ratio)) + 1
    for _ in range((steps - 1).bit_length()):
        ahead = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "roots")
    roots = roots.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").drop("root")
    return (
        words.join(near.drop("near_id"), "id", "left").join(forms, "id", "left").join(roots, "id", "left")
        .select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )


def corpus_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents with the words that they are variants of."""
    return spelling_variants(documents(spark, folder))
