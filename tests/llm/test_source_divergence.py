"""Divergence of sources, against a plain count over all documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from basketlens.llm.source_divergence import audit_sources

_TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, top):
    per_source, total, holding = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = Counter(_TERM.findall((text or "").translate(_LOWER)))
        per_source[lang or "", source or ""].update(words)
        total[lang or ""].update(words)
        holding[lang or ""].update(words.keys())

    def shares(counts, terms):
        size = sum(counts[t] for t in terms)
        return {t: 1 + 10**9 * (counts[t] + 1) // (size + len(terms)) for t in terms}

    out = set()
    for lang, counts in total.items():
        terms = [t for t, n in holding[lang].items() if n >= 3]
        q = shares(counts, terms)
        sources = {s: shares(c, terms) for (name, s), c in per_source.items() if name == lang}
        for source, p in sources.items():
            far = [(-sum((p[t] - o[t]) ** 2 // o[t] for t in terms), s) for s, o in sources.items() if s != source]
            own = [(-((p[t] - q[t]) ** 2 // q[t]), t) for t in terms if per_source[lang, source][t] and p[t] > q[t]]
            for part, found in (("pair", far), ("term", own)):
                found.sort(key=lambda f: (f[0], f[1].encode()))
                kept = found if part == "pair" else found[:top]
                out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(kept, 1)}
    return out


@pytest.mark.parametrize("blocks", [(64, 8192), (2, 3)])
def test_same_as_plain_count(spark, blocks):
    words = ["Red", "blue", "Grün", "ÄPFEL", "x1y", "don't", "日本 語", "a", "zebra", "\x7fok\x00ok"]
    rows = [(" ".join(words[(i * k) % 10] for k in range(i % 7)), "en" if i % 3 else "de", f"s{i % 5}") for i in range(90)]
    rows += [("red " * 3000, "en", "hot")] * 40 + [(None, "en", "silent"), ("", None, None), ("blue red", None, "s1"), ("1 2", "xx", "alone")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as term", "2 as share")
    found = audit_sources(docs, top_terms=4, block_sources=blocks[0], block_terms=blocks[1]).collect()
    assert len(found) == len(_expected(rows, 4))
    assert {tuple(r) for r in found} == _expected(rows, 4)


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
