"""Spelling variants, vector search and clustering against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from riskframe.llm import clustering, spelling, vector_search

DOCS = "doc_id long, text string, word string, n long, id long, run string"
VECTORS = "vec_id long, embedding array<float>, label int, list int, point string, query_id long"


def variants_by_hand(rows: list[tuple], slip: int, least: int) -> dict:
    counts: Counter = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            drawn = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if drawn % slip == 0:
                word = word[: drawn % len(word)] + word[drawn % len(word) + 1 :]
            counts[word] += 1
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= least}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    around = {w: [v for v in known if v != w and near(w, v)] for w in known}
    best = {w: min(vs, key=lambda v: (-known[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if known[v] >= 5 * known[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(around[w]), known.get(form.get(w))) for w, n in known.items()}


def test_spelling_variants(spark):
    draw = random.Random(3)
    words = ["letter", "lettér", "leter", "lettter", "Öffnung", "öffnung", "committee", "comittee", "aaaaaaa", "aaaaaa", "aaaaaaaa", "x" * 50_000]
    weights = [900, 30, 40, 6, 40, 200, 300, 50, 60, 400, 9, 5]
    rows = [(i, " ".join(draw.choices(words[:-1], weights[:-1], k=60)) + "-" + words[-1] * (i % 9 == 0)) for i in range(60)]
    rows += [(2**53 + 1, "Letter letter2letter"), (None, "letter committee"), (7, None), (8, ""), (9, "a b"), (9, "a b")]
    docs = spark.createDataFrame([(i, t, "w", 1, 2, "r") for i, t in rows], DOCS).repartition(4)
    got = spelling.spelling_variants(docs, slip=7).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in got} == variants_by_hand(rows, 7, 5)
    assert len({r["word"] for r in got}) == len(got)


def test_chain_of_forms_ends_at_its_root(spark):
    text = " ".join(["abcdef"] * 5 + ["abcdeg"] * 25 + ["abcdhg"] * 125 + ["abckhg"] * 625 + ["ablkhg"] * 3125)
    docs = spark.createDataFrame([(1, text, "w", 1, 2, "r")], DOCS)
    got = spelling.spelling_variants(docs, slip=10**9).collect()
    assert {r["word"]: r["root"] for r in got} == dict.fromkeys(["abcdef", "abcdeg", "abcdhg", "abckhg", "ablkhg"], "ablkhg")


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], DOCS)).count() == 0


def made_vectors(size: int, n: int) -> list[tuple]:
    """Made-up vectors around a few centres: copies, different lengths, and rows that can take no part."""
    rng = np.random.default_rng(5)
    points = (rng.normal(size=(6, size))[rng.integers(6, size=n)] + rng.normal(size=(n, size))).astype(np.float32)
    points[n // 2 : n // 2 + n // 5] = points[0]
    points[3] *= 40
    rows = [(i * 3, p.tolist()) for i, p in enumerate(points)]
    ones = [1.0] * size
    odd = [None, [], ones[1:], [0.0] * size, [None, *ones[1:]], [float("nan"), *ones[1:]], [float("inf"), *ones[1:]]]
    return rows + [(1_000_000 + i, v) for i, v in enumerate(odd)]


def vector_frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2, "p", 3) for i, v in rows], VECTORS).repartition(3)


def test_nearest_vectors(spark):
    rows = made_vectors(8, 900)
    data = vector_frame(spark, [*rows, *rows[:20], (None, [1.0] * 8)])
    got = vector_search.nearest_vectors(data, vector_search.F.col("vec_id") % 20 == 0, k=5, size=8).collect()
    ids, points = np.array([i for i, _ in rows[:900]]), np.array([v for _, v in rows[:900]], dtype=float)
    found: dict = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert found.keys() == {int(i) for i in ids if i % 20 == 0}
    place, hits = {int(i): p for p, i in enumerate(ids)}, 0
    for query, listed in found.items():
        score = points @ points[place[query]]
        order = [int(i) for i in ids[np.lexsort((ids, -score))] if i != query][:5]
        assert len({v for v, _ in listed}) == 5 and query not in dict(listed)
        assert listed == sorted(listed, key=lambda x: (-x[1], x[0]))
        assert all(s == pytest.approx(score[place[v]], rel=1e-12) for v, s in listed)
        hits += len({v for v, _ in listed} & set(order))
    assert hits >= 0.9 * 5 * len(found)


def test_few_vectors_all_come_back(spark):
    data = vector_frame(spark, [(0, [1.0, 0.0]), (20, [0.0, 2.0]), (21, [1.0, 1.0])])
    got = vector_search.nearest_vectors(data, vector_search.F.col("vec_id") % 20 == 0, k=20, size=2).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got} == {
        (0, 1, 21, 1.0), (0, 2, 20, 0.0), (20, 1, 21, 2.0), (20, 2, 0, 0.0)
    }
    nothing = vector_frame(spark, [(0, None)])
    assert vector_search.nearest_vectors(nothing, vector_search.F.lit(True)).count() == 0


@pytest.mark.parametrize("n,k", [(900, 7), (3, 7)])
def test_clusters(spark, n, k):
    rows = made_vectors(8, n) if n > 3 else [(1, [0.5] * 8), (2, [0.5] * 8), (3, [-1.0] * 8)]
    rows = [r for r in rows if r[0] < 1_000_000 or r[1] != [0.0] * 8]
    data = clustering.whole_points(vector_frame(spark, rows), size=8, scale=16)
    got = {r["vec_id"]: r for r in clustering.cluster_points(data, k=k, rounds=6).collect()}
    points = np.floor(16 * np.array([v for _, v in rows[:n]], dtype=float)).astype(int)
    ids = [i for i, _ in rows[:n]]
    first = sorted(range(n), key=lambda p: hashlib.sha256(f"2:{ids[p]}".encode()).hexdigest())[:k]
    centroids = points[first]
    for step in range(7):
        distance = ((points[:, None] - centroids) ** 2).sum(axis=2)
        best = distance.argmin(axis=1)
        if step < 6:
            for c in set(best.tolist()):
                own = points[best == c]
                centroids[c] = own.sum(axis=0) // len(own)
    nearest = distance.min(axis=1)
    assert got.keys() == set(ids)
    for p, i in enumerate(ids):
        digest = hashlib.sha256(",".join(map(str, centroids[best[p]])).encode()).hexdigest()
        want = (best[p], nearest[p], nearest[best == best[p]].sum(), nearest.sum(), digest)
        assert tuple(got[i][1:]) == want


def test_no_vectors_no_clusters(spark):
    assert clustering.cluster_points(clustering.whole_points(vector_frame(spark, [(1, None), (2, [1.0])]))).count() == 0
