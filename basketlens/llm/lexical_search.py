"""Documents ranked for many queries at once, by the terms they share.

Queries are scored a tile at a time: the impacts of a slice of documents on the
terms of a group of queries form one dense matrix, the weights of these terms in
the queries another, and their product holds all scores.  Weights and impacts
are whole numbers, and a product covers so few terms that every sum stays
below 2**53, where doubles are exact.  Each task keeps the best documents it
saw for every query, with all that tie for the last place until ties are resolved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from basketlens.llm.words import slices, words_of

#: Terms in one product.  An impact is at most 10**6 and a weight below 10**5, so sums stay below 2**49.
_TERMS = 4096
#: Queries in one product.
_QUERIES = 256
#: Tasks' best documents are first brought together in this many groups for each query.
_GROUPS = 256


class QueryBlock:
    """The terms of a block of queries: ``query[i]`` holds the term ``terms[term[i]]``."""

    def __init__(self, rows: list[tuple[object, str]]):
        """``rows``: a query's key and text; the terms of equal keys are taken together."""
        words = words_of(pa.array([text for _, text in rows], pa.string()))
        self.keys = list(dict.fromkeys(key for key, _ in rows))
        number = {key: k for k, key in enumerate(self.keys)}
        owner = np.repeat(np.array([number[key] for key, _ in rows], np.int64), words.counts())
        self.terms, term = np.unique(words.codes, return_inverse=True)
        pairs = np.unique(np.stack([owner, term.astype(np.int64)], 1), axis=0)
        self.query, self.term = pairs[:, 0], pairs[:, 1]


class Counts(NamedTuple):
    """Documents with terms, all their terms with repeats, and the documents that hold each term."""

    documents: int
    length: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        """How much each term counts: the rarer, the more."""
        top = 2 * self.documents + 2
        return np.array([math.floor(1000 * math.log(top / (2 * n + 1))) for n in self.holding.tolist()], np.int64)


def _occurrences(texts: pa.Array, terms: np.ndarray):
    """Terms of each text, then row, term and number of every distinct one of ``terms`` in it."""
    words = words_of(texts)
    sizes = words.counts()
    place = np.searchsorted(terms, words.codes)
    place[place == len(terms)] = 0
    known = np.flatnonzero(terms[place] == words.codes) if len(terms) else np.zeros(0, np.int64)
    row = np.searchsorted(words.first, known, side="right") - 1
    pairs, many = np.unique(row * max(1, len(terms)) + place[known], return_counts=True)
    return sizes, *np.divmod(pairs, max(1, len(terms))), many


def count_terms(docs: DataFrame, terms: np.ndarray, text: str = "text") -> Counts:
    """Statistics of the whole corpus for ``terms``, given by their codes in ascending order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                sizes, _, term, _ = _occurrences(part.column(text), terms)
                holding[:-2] += np.bincount(term, minlength=len(terms))
                holding[-2:] += np.count_nonzero(sizes), sizes.sum()
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(holding[found])], ["place", "n"])

    # One row for each term of the block and two more.
    rows = docs.select(text).mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).collect()
    holding = np.zeros(len(terms) + 2, np.int64)
    for place, n in rows:
        holding[place] = n
    return Counts(int(holding[-2]), int(holding[-1]), holding[:-2])


class _Best:
    """The ``top`` best documents of each query so far."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.least = np.ones(queries, np.int64)
        self.kept = np.zeros((4, 0), np.int64)
        self.waiting: list[np.ndarray] = []
        self.size = 0

    def add(self, first: int, scores: np.ndarray, keys: np.ndarray, keyless: np.ndarray) -> None:
        """``scores`` of documents (rows) for the queries from ``first`` on (columns)."""
        row, query = np.nonzero(scores >= self.least[first : first + scores.shape[1]])
        self.waiting.append(np.stack([query + first, -scores[row, query], keyless[row], keys[row]]))
        self.size += len(row)
        if self.size > 4 * self.top * len(self.least):
            self.settle()

    def settle(self) -> np.ndarray:
        """Rows of query, negative score, whether the key is null, and key, best first."""
        found = np.concatenate([self.kept, *self.waiting], axis=1)
        found = found[:, np.lexsort(found[::-1])]
        begin = np.searchsorted(found[0], np.arange(len(self.least) + 1))
        turn = np.arange(found.shape[1]) - begin[found[0]]
        last = begin[:-1] + self.top - 1
        full = last < begin[1:]
        self.least[full] = -found[1, last[full]]
        self.kept, self.waiting, self.size = found[:, turn < self.top], [], 0
        return self.kept


def _scored(docs: DataFrame, block: QueryBlock, counts: Counts, top: int, key: str, text: str, query_type: T.DataType):
    """The ``top`` best documents of each task for each query."""
    terms, queries = block.terms, len(block.keys)
    weight = counts.weights()[block.term]
    corpus, length = counts.documents, max(1, counts.length)
    query, term = block.query, block.term
    names = pa.array(block.keys, to_arrow_type(query_type))
    schema = T.StructType(
        [T.StructField("query", query_type), docs.schema[key], *T.StructType.fromDDL("score bigint, task int")]
    )
    key_type = to_arrow_type(docs.schema[key].dataType)

    def impacts(sizes, row, many):
        usual = np.array([50 + 50 * n * corpus // length for n in sizes.tolist()], np.int64)
        return 1_000_000_000 * many // (1000 * many + 20 * usual[row])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(queries, top)
        for batch in batches:
            for part in slices(batch, text):
                sizes, row, found, many = _occurrences(part.column(text), terms)
                impact = impacts(sizes, row, many)
                keys = part.column(key)
                keyless = np.asarray(keys.is_null()).astype(np.int64)
                keys = np.asarray(keys.cast(pa.int64()).fill_null(0))
                present = np.zeros(len(terms), bool)
                present[found] = True
                for first in range(0, queries, _QUERIES):
                    a, b = np.searchsorted(query, [first, first + _QUERIES])
                    own = a + np.flatnonzero(present[term[a:b]])
                    columns = np.unique(term[own])
                    scores = np.zeros((len(sizes), min(_QUERIES, queries - first)), np.int64)
                    for c in range(0, len(columns), _TERMS):
                        chosen = columns[c : c + _TERMS]
                        place = np.full(len(terms), -1)
                        place[chosen] = np.arange(len(chosen))
                        left, right = np.zeros((len(sizes), len(chosen))), np.zeros((len(chosen), scores.shape[1]))
                        inside, mine = place[found] >= 0, own[place[term[own]] >= 0]
                        left[row[inside], place[found[inside]]] = impact[inside]
                        right[place[term[mine]], query[mine] - first] = weight[mine]
                        scores += (left @ right).astype(np.int64)
                    best.add(first, scores, keys, keyless)
        of, score, keyless, keys = best.settle()
        yield pa.RecordBatch.from_arrays(
            [
                names.take(pa.array(of)),
                pa.array(keys, mask=keyless.astype(bool)).cast(key_type),
                pa.array(-score),
                pa.array(np.full(len(of), TaskContext.get().partitionId() % _GROUPS, np.int32)),
            ],
            schema.names,
        )

    return docs.select(key, text).mapInArrow(run, schema)


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 50,
    key: str = "doc_id",
    text: str = "text",
    query_key: str = "item_id",
    query_text: str = "text",
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """For each query, the ``top`` documents with the highest scores above 0.

    Returns ``query_key``, ``rank`` (from 1), ``key`` and ``score``.  A term is a run
    of digits, letters and characters beyond ASCII in lower case.  A document
    scores the more, the rarer the shared terms are in the corpus, the more often it
    holds them, and the shorter it is.  Equal scores are ordered by the
    document's integer key, null last; equal rows are ranked each for itself.  Null and
    empty texts have no terms.  Queries without a key are left out, and the texts of
    equal keys form one query; a query whose terms occur nowhere has no rows.

    Tasks get the queries in blocks of about ``block_bytes`` of text, and each block reads the documents twice.
    """
    known = queries.where(F.col(query_key).isNotNull()).select(query_key, F.coalesce(query_text, F.lit("")))
    total = known.agg(F.coalesce(F.sum(F.octet_length(known.columns[1])), F.lit(0))).first()[0]
    blocks = -(-total // block_bytes)
    parts = []
    for block in range(max(1, blocks)):
        rows = known.where(F.pmod(F.xxhash64(query_key), F.lit(max(1, blocks))) == block).collect()
        terms = QueryBlock([tuple(r) for r in rows])
        counts = count_terms(docs, terms.terms, text)
        parts.append(_scored(docs, terms, counts, top, key, text, queries.schema[query_key].dataType))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = [F.desc("score"), F.asc_nulls_last(key)]
    for group in (["query", "task"], ["query"]):
        turn = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        found = found.withColumn("rank", turn).where(F.col("rank") <= top)
    return found.select(F.col("query").alias(query_key), "rank", key, "score")
