"""Ranked search, against scores worked out one by one."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from basketlens.llm import lexical_search
from basketlens.llm.lexical_search import search_documents

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return Counter(_TERM.findall((text or "").translate(_LOWER)))


def _expected(docs, queries, top):
    counted = [(key, _terms(text)) for key, text in docs]
    n_docs = sum(1 for _, t in counted if t)
    length = sum(sum(t.values()) for _, t in counted)
    holding = Counter(term for _, t in counted for term in t)
    texts = {}
    for key, text in queries:
        if key is not None:
            texts[key] = f"{texts.get(key, '')} {text or ''}"
    out = []
    for query, text in texts.items():
        scores = []
        for key, t in counted:
            usual = 50 + 50 * sum(t.values()) * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 20 * usual))
                for w in _terms(text)
                if w in t
            )
            if score > 0:
                scores.append((-score, key is None, key or 0))
        out += [(query, rank, None if no else key, -score) for rank, (score, no, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("small_tiles", [False, True])
def test_same_as_one_by_one(spark, monkeypatch, small_tiles):
    if small_tiles:
        monkeypatch.setattr(lexical_search, "_TERMS", 2)
        monkeypatch.setattr(lexical_search, "_QUERIES", 2)
    words = "The quick brown fox jumps over lazy dogs ÉTÉ été 42 naïve".split()
    docs = [(i, " ".join(words[(i * k + k) % 12] for k in range(i % 9))) for i in range(200)]
    # Many equal texts tie for the last places.
    docs += [(1000 - i, "brown fox") for i in range(30)] + [(5, "brown fox"), (None, "brown fox"), (7, None), (8, ""), (9, "fox " * 50_000)]
    queries = [(1, "A brown FOX, a brown fox"), (2, "été naïve"), (3, "unknown"), (4, None), (None, "fox"), (5, "dogs"), (5, "42"), (6, " ".join(words))]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as score", "2 as item_id").repartition(5)
    asked = spark.createDataFrame(queries, "item_id int, text string")
    for blocks in (1 << 20, 40):
        found = search_documents(frame, asked, top=20, block_bytes=blocks).collect()
        assert sorted((tuple(r) for r in found), key=lambda r: r[:2]) == _expected(docs, queries, 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
