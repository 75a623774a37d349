"""Language-model scores from a backoff automaton of smoothed n-grams."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import documents, join_hashes, stored, texts, word_hashes
from riskframe.llm.quality import held_out

END, START = np.uint64(2), np.uint64(4)
PAIR = np.uint64(1)
CHUNK_BYTES = 4 << 20


def tokens(text: str) -> np.ndarray:
    """Hashes of the lower-cased words, then of the end; all are even, those of word pairs are odd."""
    return np.r_[word_hashes(text.encode().lower()) & ~PAIR, END]


def _flat(values: np.ndarray) -> bytes:
    """Bytes of 64-bit values, equally significant ones side by side, which Spark's compression shrinks well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unflat(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(kind).ravel()


class Steps:
    """The steps that an automaton takes from left to right through some texts, each from the word before to the next."""

    def __init__(self, values: pd.Series):
        found = [tokens(t) for t in values]
        self.sizes = np.array([len(f) for f in found])
        self.starts = np.cumsum(self.sizes) - self.sizes
        words = np.concatenate(found)
        before = np.roll(words, 1)
        before[self.starts] = START
        pairs = join_hashes([before, words]) | PAIR
        self.items, places = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        self.words, self.pairs = places[: len(words)], places[len(words) :]

    def slices(self, buckets: int) -> np.ndarray:
        """Where each bucket's items start; buckets are equal ranges of hashes."""
        edges = np.array([(b << 64) // buckets for b in range(buckets)], dtype=np.uint64)
        return np.r_[np.searchsorted(self.items, edges), len(self.items)]


class BackoffAutomaton:
    """States for all words and arcs for all word pairs that some texts reach, weighted by counts of the whole corpus.

    From a word seen ``c`` times, the arc to the next one has the smoothed probability (pairs + prior * p) / (c + prior),
    where ``p`` is the next word's own probability.  Without an arc, the automaton fails to the empty history at the cost
    prior / (c + prior) and takes ``p`` there.
    """

    def __init__(self, counts: np.ndarray, total: int, distinct: int, prior: float):
        self.counts, self.mass, self.prior = counts, total + 0.1 * (distinct + 1), prior

    def traverse(self, steps: Steps, texts_seen: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: known tokens, log10 probability of its words alone, and along its path."""
        n = self.counts[steps.words]
        state = np.roll(n, 1)
        state[steps.starts] = texts_seen
        word = (n + 0.1) / self.mass
        base = np.log10(word)
        fail = np.log10(self.prior / (state + self.prior))
        arc = np.log10(1 + self.counts[steps.pairs] / (self.prior * word))
        return tuple(np.add.reduceat(x, steps.starts) for x in ((n > 0).astype(np.int64), base, base + fail + arc))


def _requests(buckets: int):
    """For each bucket, the chunk's different words and pairs with their counts in its training texts."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        steps = Steps(rows["text"])
        learn = np.repeat(rows["learn"].to_numpy(dtype=bool), steps.sizes)
        seen = np.concatenate([steps.words[learn], steps.pairs[learn]])
        counts = np.bincount(seen, minlength=len(steps.items)).astype(np.int64)
        at = steps.slices(buckets)
        found = [
            (rows["chunk"].iloc[0], b, _flat(np.diff(steps.items[i:j], prepend=np.uint64(0))), _flat(counts[i:j]))
            for b, (i, j) in enumerate(zip(at[:-1], at[1:], strict=True)) if j > i
        ]
        return pd.DataFrame(found, columns=["chunk", "bucket", "items", "counts"])

    return run


def _answers(rows: pd.DataFrame) -> pd.DataFrame:
    """Counts over all chunks, sent back to each chunk in the order of its request; one more row sums up the words."""
    asked = [np.cumsum(_unflat(x, np.uint64), dtype=np.uint64) for x in rows["items"]]
    items, places = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.concatenate([_unflat(x, np.int64) for x in rows["counts"]])
    totals = np.bincount(places, weights=counts).astype(np.int64)
    words = totals[(items & PAIR) == 0]
    ends = np.cumsum([len(x) for x in asked])[:-1]
    out = pd.DataFrame({"chunk": rows["chunk"], "bucket": rows["bucket"], "counts": [_flat(x) for x in np.split(totals[places], ends)]})
    out["total"], out["words"] = 0, 0
    out.loc[len(out)] = [-1, rows["bucket"].iloc[0], b"", int(words.sum()), int(np.count_nonzero(words))]
    return out


def score_texts(docs: DataFrame, learn: Column, prior: float = 100.0) -> DataFrame:
    """Log10 probability of each text under single words (``base_score``) and under word pairs (``score``).

    The model learns from the rows where ``learn`` holds; ``prior`` is the weight, in words, of a word's own probability
    against what followed the word before.  Texts are dealt into chunks of about 4 MB.  Each chunk asks for the counts of
    its different words and pairs, which are summed over all chunks by ranges of hashes, and scores its texts with the
    automaton built from the answers.  Every word and pair counts, however rare; one that fills the corpus still gives one
    entry a chunk.

    Missing and empty texts consist of the end alone; every row gives one row, repeated ones too.  Without training texts
    all words are unknown.  An empty table gives an empty result.
    """
    marked = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    size = marked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) + F.count(F.lit(1))).first()[0]
    chunks = int(size) // CHUNK_BYTES + 1
    rows = texts(marked, "learn", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"))
    rows = rows.withColumn("doc_id", F.col("doc_id").cast("string"))  # pandas would round large ids beside a missing one
    requests = rows.groupBy("chunk").applyInPandas(_requests(chunks), "chunk long, bucket long, items binary, counts binary")
    answers = requests.groupBy("bucket").applyInPandas(_answers, "chunk long, bucket long, counts binary, total long, words long")
    answers = stored(answers, "counts")
    total, distinct = answers.where("chunk = -1").agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    def score(part: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        columns = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
        if not len(part):
            return pd.DataFrame(columns=columns)
        steps = Steps(part["text"])
        counts = np.concatenate([_unflat(x, np.int64) for x in found.sort_values("bucket")["counts"]])
        texts_seen = counts[np.searchsorted(steps.items, END)]
        known, base, path = BackoffAutomaton(counts, total, distinct, prior).traverse(steps, texts_seen)
        return pd.DataFrame(dict(zip(columns, (part["doc_id"], steps.sizes, known, base, path), strict=True)))

    answered = answers.where("chunk >= 0").select("chunk", "bucket", "counts")
    scored = rows.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInPandas(
        score, "doc_id string, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        F.col("doc_id").cast("long"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document by a model of nine tenths of them."""
    scores = score_texts(documents(spark, folder), ~held_out(10, 0))
    return scores.select("doc_id", held_out(10, 0).alias("held_out"), *scores.columns[1:])
