"""Links between rows: groups compared inside tasks, and connected components."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.sources.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (a, b).

    Alternates two rewrites until nothing changes: every node passes its
    smallest neighbour to its larger neighbours, then to its smaller ones.  Links
    stay as many or become fewer, and a component ends as a star around its
    smallest node after a number of rounds that grows with the logarithm of its
    size.  A node's smallest neighbour is a grouped minimum, so a node with very
    many links is summed up before the shuffle.
    """
    stars = materialize(_sorted_links(links.select("a", "b")), "links")
    before = _fingerprint(stars)
    while True:
        wide = stars.unionByName(stars.select(F.col("a").alias("b"), F.col("b").alias("a")))
        least = wide.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = wide.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Links now go from a node to a smaller one.
        down = _sorted_links(larger)
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        smaller = down.join(least, "a")
        stars = materialize(
            _sorted_links(
                smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                    least.select("a", F.col("m").alias("b"))
                )
            ),
            "links",
        )
        now = _fingerprint(stars)
        if now == before:
            break
        before = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _sorted_links(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node; links to itself go."""
    return (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node connected to each of ``n`` nodes by links ``a``-``b``.

    Used inside a task, so that it passes on at most one link for each node."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def linked_classes(classes: DataFrame, found: DataFrame) -> DataFrame:
    """What the rows of each class have in common: ``id``, ``component``, ``class_id``, ``n_links``, ``component_id``.

    ``classes`` has ``id``, the smallest ``key`` and the number of ``copies``;
    ``found`` has rows (id, links, to): so many links to other classes, and a
    class that it is connected to.  Copies are linked with each other."""
    linked = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    per_class = (
        classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(linked.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    smallest = per_class.groupBy("component").agg(F.min("key").alias("component_id"))
    return per_class.join(smallest, "component").select(
        "id",
        "component",
        F.col("key").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        "component_id",
    )


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``keys``, several small groups at once."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = [batch.column(k).to_numpy() for k in keys]
        new = np.flatnonzero(np.logical_or.reduce([i[1:] != i[:-1] for i in ids])) + 1
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        if len(new):
            last = int(new[-1])
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def group_edges(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Where groups begin in a sorted table, and its end."""
    ids = [table.column(k).to_numpy() for k in keys]
    new = np.flatnonzero(np.logical_or.reduce([i[1:] != i[:-1] for i in ids])) + 1
    return np.concatenate([[0], new, [table.num_rows]])
