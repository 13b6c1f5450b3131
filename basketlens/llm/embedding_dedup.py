"""Near-duplicate embeddings, found by counting collisions of projections.

Two vectors that nearly agree fall close together on almost any line, two that
don't only on some.  Vectors are projected on many random lines.  A few lines at
a time are cut into short pieces, and vectors that share the pieces of all of
them share a cell.  This is done in several runs with other lines.  Inside a cell
vectors are sorted along further lines, a window is laid around each of them,
and pairs that share enough windows are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.components import group_edges, linked_classes, local_roots, sorted_groups
from basketlens.sources.workspace import materialize

#: Lines that cut space into cells in each run, and lines on which collisions are counted.
CELL_LINES, LINES = 8, 32
#: Length of a piece, and half a window, in standard deviations of what two vectors at the threshold are apart on a line.
PIECE, REACH = 4.0, 1.5
#: Chance that a pair at the threshold shares a cell in some run, and that it has the collisions asked for.
RECALL = 0.997
#: Vectors of one cell compared with as many others at once, and pairs looked at together.
BLOCK, PAIRS = 1024, 1 << 18


def runs_needed() -> int:
    """Runs after which a pair at the threshold has shared a cell with chance ``RECALL``."""
    # What two vectors are apart on a line is normally distributed; a cut falls between them in proportion to it.
    together = (1 - math.sqrt(2 / math.pi) / PIECE) ** CELL_LINES
    return math.ceil(math.log(1 - RECALL) / math.log(1 - together))


def collisions_needed() -> int:
    """The most collisions that a pair at the threshold reaches with chance ``RECALL``."""
    hit = math.erf(REACH / math.sqrt(2))
    missed = 0.0
    for n in range(LINES + 1):
        missed += math.comb(LINES, n) * hit**n * (1 - hit) ** (LINES - n)
        if missed > 1 - RECALL:
            return n
    return LINES


@lru_cache(maxsize=8)
def _lines(size: int, count: int) -> np.ndarray:
    lines = np.random.default_rng([size, count]).standard_normal((size, count))
    return lines / np.linalg.norm(lines, axis=0)


def _units(column: pa.Array, size: int) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    # Scaling first keeps very large and very small vectors from overflowing.
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _with_cells(vectors: DataFrame, apart: float) -> DataFrame:
    """Adds ``cells``, the name of a vector's cell in each run."""
    runs = runs_needed()
    random = np.random.default_rng(runs)
    shift = random.random(runs * CELL_LINES)
    names = random.integers(1 << 62, size=CELL_LINES) * 2 + 1
    columns = vectors.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            cells = np.empty((len(size), runs), np.int64)
            for own in np.unique(size).tolist():
                rows = np.flatnonzero(size == own)
                at = _units(batch.column("embedding").take(pa.array(rows)), own) @ _lines(own, runs * CELL_LINES)
                piece = np.floor(at * math.sqrt(own) / (PIECE * apart) + shift).astype(np.int64)
                cells[rows] = piece.reshape(-1, runs, CELL_LINES) @ names
            lists = pa.ListArray.from_arrays(np.arange(len(size) + 1, dtype=np.int32) * runs, cells.ravel())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), lists], [*columns, "cells"])

    schema = T.StructType([*vectors.schema.fields, T.StructField("cells", T.ArrayType(T.LongType()))])
    return vectors.mapInArrow(place, schema)


def _in_blocks(vectors: DataFrame) -> DataFrame:
    """The vectors of every cell that holds several, in blocks.

    A large cell is dealt into parts, and every two parts meet in one block.
    ``within`` marks blocks of one part, whose vectors meet each other."""
    cell = ["label", "size", "run", "cell"]
    placed = vectors.select("id", "label", "size", F.posexplode("cells").alias("run", "cell"))
    shared = placed.groupBy(*cell).agg(F.count("*").alias("n")).where("n > 1")
    parts = shared.select(*cell, F.ceil(F.col("n") / BLOCK).alias("parts"))
    part, other = F.col("part"), F.col("other")
    return (
        placed.join(parts, cell)
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("block", F.least(part, other) * F.col("parts") + F.greatest(part, other))
        .select("id", *cell, "block", "part", (part == other).alias("within"))
        .join(vectors.select("id", "copies", "embedding", "cells"), "id")
    )


def _pairs(group: np.ndarray, at: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of one group at most ``reach`` apart, from a sort along a line (``at`` lies in -1 to 1)."""
    spot = group * 4.0 + at
    order = np.argsort(spot, kind="stable")
    spot = spot[order]
    many = np.searchsorted(spot, spot + reach, side="right") - np.arange(1, len(spot) + 1)
    before = np.concatenate([[0], np.cumsum(many)])
    start = 0
    while start < len(many):
        end = max(start + 1, int(np.searchsorted(before, before[start] + PAIRS, side="right")) - 1)
        first = np.repeat(np.arange(start, end), many[start:end])
        second = first + 1 + np.arange(len(first)) - np.repeat(before[start:end] - before[start], many[start:end])
        yield order[first], order[second]
        start = end


def _links(members: DataFrame, cosine: float, apart: float) -> DataFrame:
    """``id``, its ``links`` found in a block, and a class ``to`` which it is connected."""
    least, runs = collisions_needed(), runs_needed()
    keys = ("label", "size", "run", "cell", "block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, keys):
            edges = group_edges(table, keys)
            group = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            table = table.combine_chunks()
            ids, copies, size, run, part = (table.column(c).to_numpy() for c in ("id", "copies", "size", "run", "part"))
            within = table.column("within").to_numpy()
            cells = table.column("cells").chunk(0).flatten().to_numpy().reshape(-1, runs)
            links, found = np.zeros(len(ids), np.int64), [np.zeros((2, 0), np.int64)]
            for own in np.unique(size).tolist():
                rows = np.flatnonzero(size == own)
                unit = _units(table.column("embedding").chunk(0).take(pa.array(rows)), own)
                at = unit @ _lines(own, LINES)
                window = REACH * apart / math.sqrt(own)
                # No two vectors that link are further apart than ``apart`` on any line.
                for a, b in _pairs(group[rows], at[:, 0], 1.001 * apart):
                    meet = within[rows[a]] | (part[rows[a]] != part[rows[b]])
                    a, b = a[meet], b[meet]
                    near = (np.abs(at[a] - at[b]) <= window).sum(1) >= least
                    a, b = a[near], b[near]
                    # A pair counts in the first run that brings it together.
                    new = (cells[rows[a]] == cells[rows[b]]).argmax(1) == run[rows[a]]
                    a, b = a[new], b[new]
                    alike = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
                    i, j = rows[a[alike]], rows[b[alike]]
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    found.append(np.stack([i, j]))
            root = local_roots(len(ids), *np.concatenate(found, 1))
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[root[linked]])], ["id", "links", "to"]
            )

    rows = members.repartition(*keys).sortWithinPartitions(*keys, "id")
    return rows.mapInArrow(compare, "id bigint, links bigint, to bigint")


def near_duplicate_embeddings(
    vectors: DataFrame, cosine: float = 0.98, key: str = "vec_id", label: str = "label", embedding: str = "embedding"
) -> DataFrame:
    """One row for every vector: its links, component, and whether it is kept.

    Two vectors are linked if their ``label`` is equal and not null and their
    cosine, in double precision, is at least ``cosine``.  ``n_links`` counts the
    other vectors linked with one, ``component_id`` is the smallest ``key`` that
    links lead to, and ``kept`` marks the vector that has it.

    A vector that is null, empty or zero or holds null or non-finite components,
    or whose label is null, links with nothing.  Vectors of different lengths
    don't link.  Equal vectors are compared once.  Links found are exact; a pair
    at the threshold is missed with a chance of less than one in a hundred.
    """
    value = F.col(embedding)
    usable = (
        F.col(label).isNotNull()
        & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0)
    )
    rows = vectors.select(
        F.col(key).alias("key"),
        F.xxhash64(label).alias("label"),
        F.size(value).alias("size"),
        value.alias("embedding"),
        F.when(usable, F.xxhash64(label, value)).alias("id"),
    )
    classes = (
        rows.where("id is not null")
        .groupBy("id", "label", "size")
        .agg(F.min("key").alias("key"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )
    # At a cosine of 1 only rounding keeps two vectors apart.
    apart = max(math.sqrt(max(0.0, 2 - 2 * cosine)), 1e-6)
    classes = materialize(_with_cells(classes, apart), "vectors")
    found = materialize(_links(_in_blocks(classes), cosine, apart), "links")
    per_class = linked_classes(classes.select("id", "key", "copies"), found)
    component = F.coalesce("component_id", "key")
    return rows.select("key", "id").join(per_class, "id", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("key") == component).alias("kept"),
    )
