"""Licence notices in documents, found with a suffix automaton of licence words.

All notices and licence names go into one generalised suffix automaton.  Each
text is streamed through it, which gives, at every word, the longest piece of
any notice that ends there.  Long pieces that follow each other in the text as
in a notice are chained, and a chain that covers enough of the notice is a span.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.licence_texts import NOTICES, PHRASES
from basketlens.llm.words import map_texts, runs_of_words, words_of

RESULT = (
    "n_words bigint, names array<struct<word: bigint, label: string>>,"
    " notices array<struct<label: string, first: bigint, last: bigint, coverage: double>>"
)


class LicenceAutomaton:
    """Generalised suffix automaton over word codes.

    ``names[state]`` lists the licence names that end in it (words, label), and
    ``places[state]`` where its words end in notices (notice, past-the-end word).
    """

    def __init__(self, phrases: Mapping[str, str], notices: Sequence[tuple[str, str]]):
        texts = [*phrases, *(text for _, text in notices)]
        words = words_of(pa.array(texts, pa.string()))
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        self.sizes = words.counts().tolist()
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: dict[int, list[tuple[int, int]]] = defaultdict(list)
        codes = [words.codes[a:b] for a, b in zip(words.first, words.first[1:], strict=False)]
        self.texts = [text.tolist() for text in codes]
        for which, text in enumerate(codes):
            state = 0
            for at, code in enumerate(text.tolist(), 1):
                state = self._extend(state, code)
                if which >= len(phrases):
                    ends[state].append((which, at))
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        own = {self.walk(text.tolist()): (len(text), self.labels[i]) for i, text in enumerate(codes[: len(phrases)])}
        self.names: list[tuple[tuple[int, str], ...]] = [()] * len(self.link)
        for state in order:
            self.names[state] = self.names[self.link[state]] + ((own[state],) if state in own else ())
        for state in reversed(order):
            if self.link[state] > 0:
                ends[self.link[state]] += ends[state]
        self.places = {state: sorted(set(found)) for state, found in ends.items()}
        self.vocabulary = np.unique(words.codes)
        self.pairs = np.unique(np.concatenate([runs_of_words(text, 2) for text in codes]))

    def _extend(self, last: int, code: int) -> int:
        following = self.next[last].get(code)
        if following is not None and self.length[following] == self.length[last] + 1:
            return following
        if following is not None:
            return self._split(last, code, following)
        state = self._new({}, self.length[last] + 1, 0)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = state
            last = self.link[last]
        if last >= 0:
            other = self.next[last][code]
            self.link[state] = other if self.length[other] == self.length[last] + 1 else self._split(last, code, other)
        return state

    def _split(self, last: int, code: int, other: int) -> int:
        clone = self._new(dict(self.next[other]), self.length[last] + 1, self.link[other])
        self.link[other] = clone
        while last >= 0 and self.next[last].get(code) == other:
            self.next[last][code] = clone
            last = self.link[last]
        return clone

    def _new(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def walk(self, codes: Sequence[int]) -> int:
        state = 0
        for code in codes:
            state = self.next[state][code]
        return state

    def stream(self, codes: Sequence[int], least: int):
        """Matching statistics of a run of words: licence names by first word,
        and pieces of notices of at least ``least`` words that can't be longer,
        as (past-the-end word, words, notice, past-the-end word there)."""
        names, pieces = [], []
        state = size = 0
        for at, code in enumerate([*codes, None]):
            # Shorter endings of the match can stand in other notices.
            ending, words, seen = state, size, set()
            while words >= least:
                for which, until in self.places.get(ending, ()):
                    if (which, until) not in seen and self.texts[which][until : until + 1] != [code]:
                        pieces.append((at, words, which, until))
                    seen.add((which, until))
                ending = self.link[ending]
                words = self.length[ending]
            following = self.next[state].get(code)
            while following is None and state:
                state = self.link[state]
                size = self.length[state]
                following = self.next[state].get(code)
            if following is None:
                continue
            state, size = following, size + 1
            names += [(at - words + 1, label) for words, label in self.names[state] if words <= size]
        return names, pieces


def _chains(pieces: list[tuple[int, int, int, int]], gap: int) -> list[tuple[int, int, int]]:
    """Chains of one notice's pieces (first, past-the-end, and the same in the
    notice), best first: first word, last word, words covered."""
    pieces = sorted(set(pieces), key=lambda p: (p[1], p[0], p[3]))
    best: list[tuple[int, int]] = []  # words covered so far, piece before
    oldest = 0
    for i, (first, end, at, until) in enumerate(pieces):
        covered, before = end - first, -1
        while pieces[oldest][1] < first - gap:
            oldest += 1
        for j in range(oldest, i):
            _, e, _, u = pieces[j]
            fresh = min(end - max(first, e), until - max(at, u))
            if 0 < fresh and u < until and best[j][0] + fresh > covered and at >= pieces[j][2]:
                covered, before = best[j][0] + fresh, j
        best.append((covered, before))
    found, used = [], set()
    for i in sorted(range(len(pieces)), key=lambda i: (-best[i][0], i)):
        j = first = i
        while j >= 0 and j not in used:
            used.add(j)
            first, j = j, best[j][1]
        if j < 0 and first in used:
            found.append((pieces[first][0], pieces[i][1] - 1, best[i][0]))
    return found


def scan_licences(
    docs: DataFrame,
    keep: Sequence[str],
    phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[tuple[str, str]] = tuple(NOTICES),
    least_words: int = 4,
    gap: int = 30,
    coverage: float = 0.75,
    text: str = "text",
) -> DataFrame:
    """Licence names and notices in the whole ``text`` of every row.

    Returns the ``keep`` columns, ``n_words``, ``names`` (first word and label
    of every place where a phrase stands) and ``notices``: label, first and last
    word, and covered share of a notice whose pieces of ``least_words`` or more,
    at most ``gap`` words apart, cover at least ``coverage`` of it.  Of the
    notices of one label that overlap, the best covered one is given.  Null and
    empty texts have no words; rows are neither dropped nor merged.
    """
    automaton = LicenceAutomaton(phrases, notices)
    known = np.zeros(1 << 16, bool)
    known[automaton.vocabulary >> np.uint64(48)] = True

    def measure(texts: pa.Array):
        words = words_of(texts)
        names: list[list] = [[] for _ in range(len(texts))]
        found: list[list] = [[] for _ in range(len(texts))]
        # Only where two words in a row stand so in a notice can a piece be longer than a word.
        near = known[words.codes >> np.uint64(48)]
        near = np.flatnonzero(near[:-1] & near[1:]) if len(near) else np.zeros(0, int)
        if len(near):
            pair = runs_of_words(np.stack([words.codes[near], words.codes[near + 1]]).T.ravel(), 2)[::2]
            near = near[np.isin(pair, automaton.pairs)]
        row = np.searchsorted(words.first, near, side="right") - 1
        inside = near + 1 < words.first[row + 1]
        near, row = near[inside], row[inside]
        starts = np.flatnonzero(np.diff(near, prepend=-9) > 1)
        pieces: dict[tuple[int, int], list] = defaultdict(list)
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(near)], strict=False):
            doc, first = int(row[a]), int(near[a])
            base = first - int(words.first[doc])
            named, longest = automaton.stream(words.codes[first : int(near[b - 1]) + 2].tolist(), least_words)
            names[doc] += [{"word": base + at, "label": label} for at, label in named]
            for end, size, which, until in longest:
                pieces[doc, which].append((base + end - size, base + end, until - size, until))
        for (doc, which), own in pieces.items():
            for first, last, covered in _chains(own, gap):
                share = min(1.0, covered / automaton.sizes[which])
                if share >= coverage:
                    found[doc].append((automaton.labels[which], first, last, share))
        return words.counts(), names, [_best(spans) for spans in found]

    return map_texts(docs, measure, RESULT, keep, text)


def _best(spans: list[tuple[str, int, int, float]]) -> list[dict]:
    """Of overlapping spans of one label the best covered, then longest, in text order."""
    kept: list[tuple[str, int, int, float]] = []
    for span in sorted(spans, key=lambda s: (s[0], -s[3], s[1] - s[2], s[1])):
        if not any(k[0] == span[0] and k[1] <= span[2] and span[1] <= k[2] for k in kept):
            kept.append(span)
    return [
        {"label": a, "first": b, "last": c, "coverage": d} for a, b, c, d in sorted(kept, key=lambda s: s[1:3])
    ]


def licence_report(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document of ``scan_licences``: how often licences are named,
    where first and last, which labels, and a score: the best covered share of
    a notice, at least a half where a licence is named."""
    named, noticed = F.col("names"), F.col("notices")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.coalesce(F.array_max(F.transform(noticed, lambda n: n["coverage"])), F.lit(0.0))
    return found.select(
        key,
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(named["word"]).alias("first_word"),
        F.array_max(named["word"]).alias("last_word"),
        joined(named["label"]).alias("base_labels"),
        joined(F.concat(named["label"], noticed["label"])).alias("labels"),
        F.greatest(best, F.when(F.size(named) > 0, 0.5).otherwise(0.0)).alias("score"),
        "notices",
    )
