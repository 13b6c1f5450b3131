"""Documents joined and cut into training sequences of a fixed number of tokens.

Documents keep their order, so the cheapest way to cut a stretch of them follows
from the cheapest ways to cut its beginnings.  A sequence may end after a
document, after a sentence or, where no sentence ends for long, between two
tokens; each kind of end has its price in tokens of padding.  A sequence shorter
than the window is padded, unless its length is a power of two, which batches by
length take as it is.  Among all beginnings that lie within a window, a monotone
queue holds the cheapest ready, so the work is in proportion to possible ends.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

#: How byte-level BPE splits text before it merges bytes.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SENTENCE_ENDS = (".", "!", "?", "。", "！", "？", "…", "\n")
#: Tokens without the end of a sentence after which a cut within it is considered.
_STRIDE = 64
_CLOSERS = "\"')]»”’ "
_RESULT = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class Prices(NamedTuple):
    """What ending a sequence costs, in tokens of padding."""

    document: int = 16
    sentence: int = 20
    elsewhere: int = 48


class Encoder:
    """Token ids of texts by a byte-level BPE vocabulary whose ids follow the order of its merges."""

    def __init__(self, vocabulary: str):
        self._vocabulary = vocabulary
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        letter = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {bytes(map(letter.get, token)): i for token, i in json.loads(vocabulary)["model"]["vocab"].items()}
        self._fast = tiktoken.Encoding("bytes", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})
        self._exact = None
        size = max(ranks.values()) + 1
        self.closes, self.opens = np.zeros(size, bool), np.zeros(size, bool)
        for token, i in ranks.items():
            text = token.decode("utf-8", "replace")
            self.closes[i] = (text.rstrip(_CLOSERS) or text).endswith(_SENTENCE_ENDS)
            self.opens[i] = text[0].isspace()

    def __call__(self, text: str | None) -> np.ndarray:
        """Ids of the whole text; names of special tokens in it are ordinary text."""
        try:
            return self._fast.encode_to_numpy(text or "", disallowed_special=())
        except ValueError:
            # Its expression engine gives up on a million blanks in a row.
            if self._exact is None:
                self._exact = Tokenizer.from_str(self._vocabulary)
                self._exact.encode_special_tokens = True
            return np.array(self._exact.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)


@lru_cache(maxsize=2)
def encoder_for(vocabulary: str) -> Encoder:
    """The encoder of a vocabulary, built once in each Python worker."""
    return Encoder(vocabulary)


def possible_ends(ids: np.ndarray, first: np.ndarray, encoder: Encoder, window: int, prices: Prices):
    """Where sequences may end, in order, and the price of each place.

    ``first`` holds where documents begin, and the number of ids at the end.  A place
    within a sentence is added after every ``_STRIDE`` tokens without one, and the last
    window may be cut anywhere, so that little of it needs padding."""
    known = np.minimum(ids, len(encoder.closes) - 1)
    ends = np.flatnonzero(encoder.closes[known[:-1]] & encoder.opens[known[1:]]) + 1
    marks = np.zeros(len(ids) + 1, np.int64)
    marks[ends], marks[first] = ends, first
    since = np.arange(len(marks)) - np.maximum.accumulate(marks)
    price = np.where(since % _STRIDE == 0, prices.elsewhere, -1)
    price[max(0, len(ids) - window) :] = prices.elsewhere
    price[ends], price[first] = prices.sentence, prices.document
    places = np.flatnonzero(price >= 0)
    return places, price[places]


def cheapest_cuts(places: np.ndarray, price: np.ndarray, window: int) -> np.ndarray:
    """The places, from 0 to the last, that cost least in padding and prices.

    ``places`` begin with 0 and lie at most a window apart."""
    # Earlier places from which a sequence would need no padding, for each place.
    exact: list[list[int]] = [[] for _ in places]
    for length in (1 << k for k in range(window.bit_length()) if 1 << k < window):
        at = np.searchsorted(places, places - length)
        found = np.flatnonzero(places[at] == places - length)
        for k, begin in zip(found.tolist(), at[found].tolist(), strict=True):
            exact[k].append(begin)
    cost, back = [0], [0]
    # Beginnings within the window by cost and place; the cheapest comes first.
    queue = deque([(0, 0, 0)])
    steps = zip(places[1:].tolist(), price[1:].tolist(), exact[1:], strict=True)
    for k, (place, own, unpadded) in enumerate(steps, 1):
        while queue[0][1] < place - window:
            queue.popleft()
        least, _, begin = queue[0]
        least += window - place
        for other in unpadded:
            if cost[other] < least:
                least, begin = cost[other], other
        least += own
        cost.append(least)
        back.append(begin)
        while queue and queue[-1][0] >= least + place:
            queue.pop()
        queue.append((least + place, place, k))
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return places[cuts[::-1]]


def _stretches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, enough: int
) -> Iterator[tuple[pa.Table, list[np.ndarray]]]:
    """Consecutive documents with about ``enough`` tokens: their rows without the text, and the ids of each."""
    rows, tokens, size = [], [], 0
    for batch in batches:
        own, taken = batch.select(batch.schema.names[:-1]), 0
        for row, value in enumerate(batch.column(batch.num_columns - 1)):
            tokens.append(np.append(encoder(value.as_py()), np.uint32(end_id)))
            size += len(tokens[-1])
            if size >= enough:
                yield pa.Table.from_batches([*rows, own.slice(taken, row + 1 - taken)]), tokens
                rows, tokens, size, taken = [], [], 0, row + 1
        rows.append(own.slice(taken))
    if tokens:
        yield pa.Table.from_batches(rows), tokens


def pack_documents(
    docs: DataFrame,
    keep: Sequence[str],
    vocabulary_path: str,
    window: int = 2048,
    end_id: int = 1,
    prices: Prices = Prices(),
    text: str = "text",
    stretch_tokens: int = 1 << 20,
) -> DataFrame:
    """Every document's tokens, cut into pieces that fill sequences of at most ``window`` tokens.

    Returns a row for each piece: the ``keep`` columns of its document, ``start``
    (the document's tokens before it), ``length``, ``ids`` (its tokens as
    little-endian unsigned 32-bit numbers), ``doc_tokens`` (all of the
    document, with the ``end_id`` that closes it), ``sequence_id`` and ``offset``
    in the sequence.  Pieces of a sequence follow each other without gaps, and
    every token lies in one piece.  A null or empty text is its ``end_id`` alone;
    equal rows are packed each for itself; a kept column with the name of a result gives way to it.

    Documents stay in the order of the input and are read as they are stored,
    without a shuffle: a task packs its own rows, about ``stretch_tokens`` at a
    time, and a longer document whole.  ``vocabulary_path`` is read once, where the job starts.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    fields = T.StructType.fromDDL(_RESULT)
    taken = {f.name for f in fields}
    kept = [c for c in keep if c.lower() not in taken]
    schema = T.StructType([*(docs.schema[c] for c in kept), *fields])
    types = [to_arrow_type(f.dataType) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary)
        sequence = TaskContext.get().partitionId() << 33
        for rows, tokens in _stretches(batches, encoder, end_id, stretch_tokens):
            ids = np.concatenate(tokens).astype("<u4")
            first = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
            places, price = possible_ends(ids, first, encoder, window, prices)
            cuts = cheapest_cuts(places, price, window)
            begin = np.union1d(cuts, first)
            begin, end = begin[:-1], begin[1:]
            doc = np.searchsorted(first, begin, side="right") - 1
            of = np.searchsorted(cuts, begin, side="right") - 1
            data = ids.tobytes()
            columns = [
                begin - first[doc],
                end - begin,
                [data[4 * a : 4 * b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)],
                np.diff(first)[doc],
                sequence + of,
                begin - cuts[of],
            ]
            sequence += len(cuts) - 1
            arrays = rows.take(pa.array(doc)).columns
            arrays += [pa.array(c, t) for c, t in zip(columns, types[len(kept) :], strict=True)]
            yield from pa.Table.from_arrays(arrays, schema.names).to_batches(max_chunksize=10_000)

    return docs.select(*kept, docs[text].alias("_text")).mapInArrow(run, schema)
