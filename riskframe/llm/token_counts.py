"""Exact token counts with a shortcut for words that are one token."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import by_document, documents, texts

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


class TokenCounter:
    """Counts tokens as the tokenizer of ``path`` does.

    Vocabulary strings that the tokenizer itself encodes as exactly one token are found once, up front; pre-tokens among
    them count as one without any merging.  Every other pre-token goes through the tokenizer and is remembered.  Texts
    that hold a special token's string, which the library recognises before it normalises, go to the library whole.
    """

    def __init__(self, path: str, remembered: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            self.special = [t["content"] for t in json.load(file)["added_tokens"]]
        words = [w.removesuffix("</w>") for w in self.tokenizer.get_vocab() if w.endswith("</w>") and w.isascii()]
        words = [w for w in words if SPLIT.fullmatch(w) and w == w.lower()]
        encoded = self.tokenizer.encode_batch(words, add_special_tokens=False)
        self.single = {w: 1 for w, e in zip(words, encoded, strict=True) if len(e.ids) == 1}
        self.known = dict(self.single)
        self.limit = len(self.single) + remembered

    def _merge(self, word: str) -> int:
        n = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self.known) >= self.limit:
            self.known = dict(self.single)
        self.known[word] = n
        return n

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        words = SPLIT.findall(self.tokenizer.normalizer.normalize_str(text))
        counts = list(map(self.known.get, words))
        if None not in counts:
            return sum(counts)
        return sum(n if n is not None else self.known.get(w) or self._merge(w) for w, n in zip(words, counts, strict=True))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text; missing and empty texts have none, and every row gives one row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(tokenizer)
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_bytes": [len(t.encode()) for t in batch["text"]],
                "n_tokens": [counter.count(t) for t in batch["text"]],
            })

    counts = by_document(texts(docs), run, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document under the lower-casing word vocabulary."""
    return count_tokens(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
