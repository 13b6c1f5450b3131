"""Personal data in text: strict patterns, and a skip-chain random field for the rest.

Strict patterns find mail addresses, IP addresses, card numbers and phone numbers
in their full form.  Shortened or broken forms of the same data escape them, for
example a phone number repeated without its country code.  A conditional random
field labels every token with a digit or an at sign.  Neighbouring tokens share a
potential, and so do equal or similar tokens anywhere in the document; messages
passed along these links make the labels agree.  Its weights are counted from
what the strict patterns find in the corpus itself.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import map_texts, slices

KINDS = ("email", "ip", "card", "phone")
RESULT = "found array<struct<kind: string, start: bigint, end: bigint, strict: boolean>>"

# A run of digits is tried once, from its first digit, so long runs cost no more than their length.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_CLUE = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and not _LOCAL_END.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def strict_matches(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Full forms as (kind, start, end) by kind and start, and places that look
    like one but fail its check."""
    found, failed = [], []
    if "@" in text:
        found += [(0, *span) for span in _emails(text)]
    if not _DIGIT.search(text):
        return found, failed
    for m in _IP.finditer(text):
        good = all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups())
        found.append((1, *m.span())) if good else failed.append(m.span())
    for m in _CARD.finditer(text):
        if m.end() - m.start() < 16:
            continue
        digits = _NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19:
            found.append((2, *m.span())) if _luhn(digits) else failed.append(m.span())
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((3, *m.span()))
    return found, failed


#: Cards and phone numbers are often written in groups.
_MOST_DIGITS = {KINDS.index("card"): 19, KINDS.index("phone"): 15}
_SHAPES = 1 << 12
_LABELS = len(KINDS) + 1  # the last one is "nothing personal"
#: Links worked through at once.
_LINKS = 1 << 16


class Tokens(NamedTuple):
    """Tokens with a digit or an at sign of several texts."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray  # slots of shape, digits and the word before
    strict: np.ndarray  # kind of the strict match that covers it, or "nothing"
    near: np.ndarray  # links (a, b) between neighbours
    alike: np.ndarray  # links (a, b) between equal or similar tokens


def _slot(value: str) -> int:
    slot = 0
    for char in value[:24]:
        slot = (slot * 31 + ord(char)) % 1_000_003
    return slot % _SHAPES


def _shape(token: str) -> str:
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", token))


def tokens_of(texts: Sequence[str | None], matches: Sequence[tuple[list, list]]) -> Tokens:
    """All clue tokens of ``texts``, with links within each text."""
    rows, near, alike = array("q"), array("q"), array("q")
    for row, (text, (found, failed)) in enumerate(zip(texts, matches, strict=True)):
        if not text:
            continue
        taken = sorted([(a, b, k) for k, a, b in found] + [(a, b, _LABELS - 1) for a, b in failed])
        seen: dict[str, int] = {}
        end, at = 0, 0
        clue = _CLUE.search(text)
        while clue:
            start = clue.start()
            while start > end and not text[start - 1].isspace():
                start -= 1
            before, (space, end) = end, (_SPACE.search(text, clue.end()), len(text))
            end = space.start() if space else end
            clue = _CLUE.search(text, end)
            while start < end and not (text[start].isalnum() or text[start] in "+("):
                start += 1
            stop = end
            while stop > start and not text[stop - 1].isalnum():
                stop -= 1
            if start == stop:
                continue
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            covered, other = [], at
            while other < len(taken) and taken[other][0] < stop:
                if taken[other][1] > start:
                    covered.append(taken[other][2])
                other += 1
            token = text[start:stop]
            digits = _NOT_DIGIT.sub("", token)
            me, word = len(rows) // 8, text[max(0, start - 24) : start].split()[-1:]
            features = (_shape(token), f"{len(digits)}", "".join(word).lower())
            kind = min(covered) if covered else _LABELS - 1
            checked = bool(covered) and kind == _LABELS - 1
            if me and rows[-8] == row and start - before <= 2:
                near.extend((me - 1, me))
            rows.extend((row, start, stop, *map(_slot, features), kind, checked))
            # Similar: the same seven last digits, or the same token where there are fewer.
            name = digits[-7:] if len(digits) >= 7 else token.lower()
            if name in seen:
                alike.extend((seen[name], me))
            seen[name] = me
    table = np.array(rows, np.int64).reshape(-1, 8)
    features = table[:, 3:6] + np.arange(3) * _SHAPES
    features[table[:, 7] == 1] = 3 * _SHAPES  # looks like personal data but fails its check
    link = lambda pairs: np.array(pairs, np.int64).reshape(-1, 2)
    return Tokens(table[:, 0], table[:, 1], table[:, 2], features, table[:, 6], link(near), link(alike))


class Field(NamedTuple):
    """Log-potentials of the random field."""

    features: np.ndarray
    prior: np.ndarray
    near: np.ndarray
    alike: np.ndarray


def train_field(docs: DataFrame, text: str = "text") -> Field:
    """Weights counted over all of ``docs``, each potential on its own.

    The table that reaches the driver has a fixed number of cells at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((3 * _SHAPES + 1 + 2 * _LABELS) * _LABELS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").to_pylist()
                t = tokens_of(texts, [strict_matches(x or "") for x in texts])
                np.add.at(cells, (t.features * _LABELS + t.strict[:, None]).ravel(), 1)
                for k, links in enumerate((t.near, t.alike)):
                    first = 3 * _SHAPES + 1 + k * _LABELS + t.strict[links[:, 0]]
                    np.add.at(cells, first * _LABELS + t.strict[links[:, 1]], 1)
        full = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(cells[full])], ["cell", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "cell bigint, n bigint")
    cells = np.zeros((3 * _SHAPES + 1 + 2 * _LABELS) * _LABELS)
    for r in counted.groupBy("cell").agg(F.sum("n").alias("n")).collect():
        cells[r.cell] = r.n
    cells = cells.reshape(-1, _LABELS)
    shapes = cells[: _SHAPES].sum(0) + 1
    prior = np.log(shapes / shapes.sum())
    # A rarely seen feature says little: its shares are drawn towards those of all tokens.
    own = cells[: 3 * _SHAPES + 1] + 2 * shapes / shapes.sum()
    features = np.log(own / own.sum(1, keepdims=True)) - prior
    links = []
    for k in range(2):
        pairs = cells[3 * _SHAPES + 1 + k * _LABELS :][:_LABELS]
        # Equal tokens agree unless the corpus says otherwise.
        pairs = pairs + pairs.T + 1 + (10 * np.eye(_LABELS) if k else 0)
        share = pairs / pairs.sum()
        links.append(np.log(share) - np.log(np.outer(share.sum(1), share.sum(0))))
    return Field(features, prior, *links)


def beliefs(tokens: Tokens, field: Field, rounds: int = 10) -> np.ndarray:
    """Chance of each label for each token, by loopy message passing."""
    # The three features overlap, so they count together as one and a half.
    local = field.prior + field.features[tokens.features].mean(1) * 1.5
    known = tokens.strict < _LABELS - 1
    local[known] = np.where(np.arange(_LABELS) == tokens.strict[known][:, None], 0.0, -20.0)
    links = np.concatenate([tokens.near, tokens.alike])
    # Messages go both ways along each link; row k of one way answers row k of the other.
    messages = np.zeros((2, len(links), _LABELS), np.float32)
    blocks = [
        (slice(at, min(at + _LINKS, end)), np.exp(weight))
        for first, end, weight in ((0, len(tokens.near), field.near), (len(tokens.near), len(links), field.alike))
        for at in range(first, end, _LINKS)
    ]
    total = local
    for _ in range(rounds if len(links) else 0):
        before, after = total, local.copy()
        for block, weight in blocks:
            sent = messages[:, block].copy()
            for way in range(2):
                source, target = links[block, way], links[block, 1 - way]
                out = before[source] - sent[1 - way]
                new = np.log(np.exp(out - out.max(1, keepdims=True)) @ (weight.T if way else weight))
                messages[way, block] = 0.5 * sent[way] + 0.5 * (new - new.max(1, keepdims=True))
                np.add.at(after, target, messages[way, block])
        total = after
    chance = np.exp(total - total.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


def find_personal_data(
    docs: DataFrame, field: Field, keep: Sequence[str], least: float = 0.9, text: str = "text"
) -> DataFrame:
    """``keep`` columns of every row and the personal data ``found`` in its whole text.

    Strict matches are always reported.  Other tokens are reported where the
    field gives one kind a chance of at least ``least``.  Places are code points,
    end exclusive, sorted by kind and start.  A null or empty text has none.
    """

    def measure(column: pa.Array):
        texts = column.to_pylist()
        matches = [strict_matches(x or "") for x in texts]
        found = [[(*m, True) for m in own] for own, _ in matches]
        tokens = tokens_of(texts, matches)
        if len(tokens.row):
            chance = beliefs(tokens, field)
            best = chance.argmax(1)
            new = (best < _LABELS - 1) & (chance.max(1) >= least) & (tokens.strict == _LABELS - 1)
            for i in np.flatnonzero(new).tolist():
                own, kind, start, end = found[tokens.row[i]], int(best[i]), int(tokens.start[i]), int(tokens.end[i])
                if own and _continues(texts[tokens.row[i]], own[-1], kind, start, end):
                    start = own.pop()[1]
                own.append((kind, start, end, False))
        return ([[{"kind": KINDS[k], "start": a, "end": b, "strict": s} for k, a, b, s in sorted(x)] for x in found],)

    return map_texts(docs, measure, RESULT, keep, text)


def _continues(text: str, last: tuple[int, int, int, bool], kind: int, start: int, end: int) -> bool:
    """Whether a token is the next group of digits of the number found ``last``."""
    if last[3] or last[0] != kind or kind not in _MOST_DIGITS or start - last[2] > 2:
        return False
    return len(_NOT_DIGIT.sub("", text[last[1] : end])) <= _MOST_DIGITS[kind]


def personal_data_report(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document of ``find_personal_data``: strict matches by kind, a digest of
    their places, and all places as text (``kind:start:end``, comma-joined)."""
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    strict = F.filter("found", lambda s: s["strict"])
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        key,
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(strict), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        (F.size("found") - F.size(strict)).cast("long").alias("n_inferred"),
    )
