"""Benchmark passages in documents, found by Wu-Manber multi-pattern search.

Every run of ``window`` consecutive words of a benchmark item is a pattern; an
item with fewer words is one pattern.  The search looks at two words at a time:
a shift table tells how far the next possible match can be, so most words are
never looked at.  Where the shift is zero, the last words select a bucket of
patterns, and these are compared with the text word by word.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import map_texts, runs_of_words, words_of
from basketlens.sources.workspace import materialize

_RESULT = "_n_words bigint, _hits array<struct<first: bigint, last: bigint>>, _items array<bigint>"
#: Words that one search cursor covers; cursors move side by side.
_STRETCH = 256


class Patterns:
    """Patterns of one length with their shift table and suffix buckets."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int):
        """``codes``: words of all items; ``starts``: where a pattern begins in them; ``items``: the item of each."""
        self.length, self.codes = length, codes
        block, suffix = min(2, length), min(4, length)
        keys = runs_of_words(codes, suffix)[starts + length - suffix]
        order = np.lexsort((items, keys))
        self.starts, self.items, self.keys = starts[order], items[order], keys[order]
        # Neighbouring patterns share all but one of their word pairs.
        bits = min(26, max(12, int(np.ceil(np.log2(16 * (len(starts) + length))))))
        self.right = np.uint64(64 - bits)
        self.shift = np.full(1 << bits, min(255, length - block + 1), np.uint8)
        for last in range(block - 1, length):
            at = self._slot(codes[starts + last - block + 1], codes[starts + last])
            np.minimum.at(self.shift, at, np.uint8(min(255, length - 1 - last)))

    def _slot(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xD6E8FEB86659FD93) >> self.right

    @staticmethod
    def _key(suffix: np.ndarray) -> np.ndarray:
        n = suffix.shape[1]
        return runs_of_words(suffix.ravel(), n)[::n]

    def search(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last words of all occurrences, and the pattern of each."""
        start, stop = first[:-1] + self.length - 1, first[1:]
        pieces = np.maximum(0, -((start - stop) // _STRETCH))
        at = np.repeat(start - np.concatenate([[0], np.cumsum(pieces)[:-1]]) * _STRETCH, pieces)
        at = at + np.arange(len(at)) * _STRETCH
        end = np.minimum(at + _STRETCH, np.repeat(stop, pieces))
        possible = []
        while len(at):
            shift = self.shift[self._slot(codes[at - min(1, self.length - 1)], codes[at])]
            possible.append(at[shift == 0])
            at = at + np.maximum(1, shift)
            going = at < end
            at, end = at[going], end[going]
        at = np.concatenate([*possible, np.zeros(0, np.int64)]).astype(np.int64)
        n = min(4, self.length)
        keys = self._key(codes[at[:, None] + np.arange(1 - n, 1)]) if len(at) else np.zeros(0, np.uint64)
        low, high = (np.searchsorted(self.keys, keys, side=side) for side in ("left", "right"))
        at, low, many = (x[high > low] for x in (at, low, high - low))
        which = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        at = np.repeat(at, many)
        same = np.ones(len(at), bool)
        for k in range(self.length):
            same[same] = codes[at[same] - k] == self.codes[self.starts[which[same]] + self.length - 1 - k]
        return at[same], which[same]


def patterns_of(texts: Sequence[str | None], items: Sequence[int], window: int) -> list[Patterns]:
    """The patterns of all items, grouped by length."""
    words = words_of(pa.array(texts, pa.string()))
    groups: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for item, a, b in zip(items, words.first.tolist(), words.first[1:].tolist(), strict=False):
        size = min(window, b - a)
        if size:
            starts = np.arange(a, b - size + 1)
            groups.setdefault(size, []).append((starts, np.full(len(starts), item)))
    return [Patterns(words.codes, *map(np.concatenate, zip(*g, strict=True)), size) for size, g in groups.items()]


def _scan(docs: DataFrame, groups: list[Patterns], keep: Sequence[str], text: str) -> DataFrame:
    def measure(texts: pa.Array):
        words = words_of(texts)
        edges = np.zeros(len(words.codes) + 1, np.int64)
        pairs = []
        for group in groups:
            last, which = group.search(words.codes, words.first)
            np.add.at(edges, last - group.length + 1, 1)
            np.add.at(edges, last + 1, -1)
            pairs.append(np.stack([np.searchsorted(words.first, last, side="right") - 1, group.items[which]], 1))
        hit = np.concatenate([[False], np.cumsum(edges[:-1]) > 0])
        begins = np.zeros(len(edges), bool)
        begins[words.first] = True
        opens = hit[1:] & (~hit[:-1] | begins[:-1])
        first = np.flatnonzero(opens)
        size = np.add.reduceat(hit[1:].astype(np.int64), first) if len(first) else first
        doc = np.searchsorted(words.first, first, side="right") - 1
        hits: list[list] = [[] for _ in range(len(texts))]
        for d, a, n in zip(doc.tolist(), (first - words.first[doc]).tolist(), size.tolist(), strict=True):
            hits[d].append({"first": a, "last": a + n - 1})
        items: list[list] = [[] for _ in range(len(texts))]
        for d, item in np.unique(np.concatenate([*pairs, np.zeros((0, 2), np.int64)]), axis=0).tolist():
            items[int(d)].append(int(item))
        return words.counts(), hits, items

    return map_texts(docs, measure, _RESULT, keep, text)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: Sequence[str],
    window: int = 13,
    item: str = "item_id",
    text: str = "text",
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Which words of every document stand in a passage of ``benchmark``.

    Returns the ``keep`` columns, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``items`` (sorted keys of the items that occur; the key is an
    integer) and ``contaminated``: at least one word in twenty is hit.  Null and
    empty texts have no words and match nothing; an item without a key is left
    out; items that repeat count once.  Documents are never dropped or merged.

    Tasks get the benchmark in blocks of at most ``block_bytes`` of text, one
    more only for a single longer item.  Each block is one search over all
    documents; with more than one, results are stored between searches.
    """
    known = benchmark.where(F.col(item).isNotNull() & F.col(text).isNotNull()).select(item, text)
    size = F.octet_length(text)
    total = known.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    blocks = max(1, -(-total * 2 // block_bytes)) if total > block_bytes else 1
    kept = [c for c in keep if c.lower() not in {"n_words", "n_hit", "items", "contaminated"}]
    found = docs
    for block in range(blocks):
        part = known if blocks == 1 else known.where(F.pmod(F.xxhash64(item, text), F.lit(blocks)) == block)
        rows = part.distinct().collect()
        groups = patterns_of([r[1] for r in rows], [r[0] for r in rows], window)
        before = ["_all_hits", "_all_items"] if block else []
        carried = list(dict.fromkeys([*kept, *([text] if block < blocks - 1 else [])]))
        found = _scan(found, groups, [*carried, *before], text)
        if block:
            found = found.withColumns(
                {"_hits": F.concat("_all_hits", "_hits"), "_items": F.array_union("_all_items", "_items")}
            )
        if block < blocks - 1:
            found = materialize(
                found.select(*carried, F.col("_hits").alias("_all_hits"), F.col("_items").alias("_all_items"))
            )
    n_hit = _covered(F.array_sort("_hits"))
    return found.select(
        *kept,
        F.col("_n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.array_sort("_items").alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("_n_words"))).alias("contaminated"),
    )


def _covered(spans):
    """Words inside any of the sorted ``spans``."""
    start = F.struct(F.lit(-1).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
    step = lambda total, s: F.struct(
        F.greatest(total["last"], s["last"]).alias("last"),
        (total["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(total["last"], s["first"] - 1))).alias("n"),
    )
    return F.aggregate(spans, start, step, lambda total: total["n"])
