"""Whole columns of text as arrays of hashed words, in NumPy, inside Spark tasks.

A word is a maximal run of digits, letters and characters beyond ASCII, after
``A-Z`` are lower-cased.  Words become 64-bit codes: equal words have equal
codes, and two different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Text handled at once in a task; a longer text is handled alone and whole.
SLICE_BYTES = 1 << 19

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = (
    ((_BYTES >= 48) & (_BYTES <= 57)) | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
)
_VALUE = np.random.default_rng(20_251).integers(1, 2**63, 256, dtype=np.uint64)
_VALUE[_UPPER] = _VALUE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SHIFT = np.uint64(32)
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for the next call."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[int(base)] = np.multiply.accumulate(steps)
    return have[:n]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly over their range."""
    codes = (codes ^ (codes >> _SHIFT)) * _MIX
    return codes ^ (codes >> _SHIFT)


class Words(NamedTuple):
    """Words of consecutive texts: their codes, their first and past-the-last
    byte, and where each text's words begin (one more entry than texts)."""

    codes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text begins."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def words_of(texts: pa.Array) -> Words:
    """The words of every text; null has none."""
    data, at = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(at), np.int64))
    inside = _LETTER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:]
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * powers(_BASE, len(data)), out=total[1:])
    codes = mix((total[end] - total[start]) * powers(_INVERSE, len(data))[start])
    return Words(codes, start, end, np.searchsorted(start, at))


def runs_of_words(codes: np.ndarray, length: int) -> np.ndarray:
    """A code for every ``length`` consecutive words, in order, by first word."""
    n = max(0, len(codes) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * _BASE + codes[k : k + n]
    return mix(total)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with at most ``SLICE_BYTES`` of text, or a single row."""
    _, at = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, side="right")) - 1)
        yield batch.slice(row, stop - row)
        row = stop


def map_texts(
    docs: DataFrame,
    measure: Callable[[pa.Array], Sequence],
    result: str,
    keep: Sequence[str],
    text: str = "text",
) -> DataFrame:
    """``keep`` columns of ``docs`` plus the ``result`` columns of ``measure``.

    ``measure`` gets a slice of the text column and returns one array or list
    for each field of ``result``, a schema as in SQL.  A kept column with the name of a result field, in
    either case, gives way to it.
    """
    fields = T.StructType.fromDDL(result)
    taken = {f.name.lower() for f in fields}
    kept = [c for c in keep if c.lower() not in taken]
    types = [to_arrow_type(f.dataType) for f in fields]
    names = kept + fields.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = measure(part.column(text))
                columns = [part.column(c) for c in kept]
                columns += [
                    v if isinstance(v, pa.Array) and v.type == t else pa.array(v, t)
                    for v, t in zip(found, types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    wanted = list(dict.fromkeys([*kept, text]))
    schema = T.StructType([*(docs.schema[c] for c in kept), *fields])
    return docs.select(*wanted).mapInArrow(run, schema)

