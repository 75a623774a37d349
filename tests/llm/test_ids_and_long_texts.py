"""Missing, very large and repeated ids in one batch, a text of millions of spaces, and encoded layers that are not clean UTF-8."""

from __future__ import annotations

import base64
import gzip
import os

import pytest
from pyspark.sql import functions as F

from riskframe.llm import language_model, near_dedup, packing, repeated_text, secrets, token_counts

LARGE = 2**53 + 1
VOCABULARY = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not VOCABULARY, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None, "some words of a text"), (LARGE, "some other words"), (3, "x" * 900), (3, "short"), (4, "x" * 900)]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)


def ids(df) -> list:
    return sorted((r["doc_id"] for r in df.collect()), key=str)


def test_ids_come_back_as_they_are(docs):
    want = sorted([None, LARGE, 3, 3, 4], key=str)
    assert ids(secrets.scan_secrets(docs)) == want
    assert ids(near_dedup.near_duplicates(docs)) == want
    assert ids(language_model.score_texts(docs, F.lit(True))) == want
    assert ids(repeated_text.remove_repeats(docs)) == want


@needs_vocabulary
def test_ids_with_tokens(docs):
    want = sorted([None, LARGE, 3, 3, 4], key=str)
    assert ids(packing.pack(docs, f"{VOCABULARY}/byte_bpe_50k.json")) == want
    assert ids(token_counts.count_tokens(docs, f"{VOCABULARY}/word_bpe_49k.json")) == want


@needs_vocabulary
def test_millions_of_spaces_are_packed(spark):
    from tokenizers import Tokenizer

    text = "a" + " " * 3_000_000 + "b"
    path = f"{VOCABULARY}/byte_bpe_50k.json"
    pieces = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).collect()
    assert sum(r["length"] for r in pieces) == len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids) + 1


# The credential is made up for this test.
@pytest.mark.parametrize("layer", [
    "cafe \u00e9 and so on, password=abcdefghijklmnop".encode("latin-1"), "password=abcdefghijklmnop".encode("utf-16"),
    gzip.compress("\u00e9 password=abcdefghijklmnop".encode("latin-1")),
])
def test_secrets_in_layers_of_other_encodings(spark, layer):
    text = "see " + base64.b64encode(layer).decode() + " there"
    got = secrets.scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert got["n_assign"] == 0 and "assign:" in got["spans"]
