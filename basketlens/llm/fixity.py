"""Fixity audit of web archives: hash trees show where two replicas differ.

Every record is hashed, then every range of offsets from its records in order,
and every sixteen ranges again, up to one root for each archive file.  Replicas
are compared from the roots down, and only branches that differ are followed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.sources.workspace import materialize

#: Bytes of an archive file in one lowest range; a WARC record has over 100, so few records share one.
RANGE_BYTES = 1 << 18
#: Ranges under one node, and levels up to the root: enough for files of 2**58 bytes.
CHILDREN_BITS, LEVELS = 4, 10


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive``, ``offset``, the SHA-256 of ``content``, and how often the row occurs.

    Null content has a null digest, which differs from every other one."""
    return records.groupBy("archive", "offset", F.sha2("content", 256).alias("digest")).agg(F.count("*").alias("times"))


def hash_tree(hashes: DataFrame) -> list[DataFrame]:
    """Levels of the tree, lowest first: ``archive``, ``node`` and ``digest``.

    A node covers a range of offsets, so a record that is missing or added
    changes only the nodes above its own place."""
    entry = F.concat_ws(":", "offset", F.coalesce("digest", F.lit("null")), "times")
    child = lambda place, digest: F.struct(F.col(place).alias("place"), digest.alias("digest")).alias("child")
    ranges = F.floor(F.col("offset") / RANGE_BYTES).alias("node")
    lowest = hashes.select("archive", ranges, child("offset", entry))
    levels = [_hashed(lowest)]
    for _ in range(LEVELS):
        below = levels[-1].select(
            "archive", F.shiftright("node", CHILDREN_BITS).alias("node"), child("node", F.col("digest"))
        )
        levels.append(_hashed(below))
        if levels[-1].where("node <> 0").isEmpty():
            break
    return levels


def _hashed(children: DataFrame) -> DataFrame:
    in_order = F.transform(F.array_sort(F.collect_list("child")), lambda c: F.concat_ws("=", c["place"], c["digest"]))
    return materialize(
        children.groupBy("archive", "node").agg(F.sha2(F.array_join(in_order, "\n"), 256).alias("digest")), "hash-tree"
    )


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Every place where ``replica`` differs from ``original``.

    Both have ``archive``, ``offset`` and ``content``.  Returns archive, offset,
    ``damage`` (changed, missing, added) and both digests.  A record that occurs
    several times at one offset is compared with its number of occurrences.
    Rows with a null archive or offset belong to no place and are compared as
    one archive or one place.  Equal replicas, and empty ones, give no rows.
    """
    sides = [materialize(record_hashes(_placed(r)), "record-hashes") for r in (original, replica)]
    trees = [hash_tree(s) for s in sides]
    # A replica that lacks the end of a file can have a lower root; its own root stands for the missing levels.
    height = max(map(len, trees))
    trees = [t + [t[-1]] * (height - len(t)) for t in trees]
    differing = None
    for ours, theirs in reversed(list(zip(*trees, strict=True))):
        if differing is not None:
            ours, theirs = (
                t.withColumn("_above", F.shiftright("node", CHILDREN_BITS))
                .join(differing.withColumnRenamed("node", "_above"), ["archive", "_above"], "left_semi")
                .drop("_above")
                for t in (ours, theirs)
            )
        differing = materialize(
            ours.withColumnRenamed("digest", "a")
            .join(theirs.withColumnRenamed("digest", "b"), ["archive", "node"], "full")
            .where("not a <=> b")
            .select("archive", "node"),
            "differing-ranges",
        )
    ours, theirs = (
        s.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(differing, ["archive", "node"], "left_semi")
        for s in sides
    )
    at = ["archive", "offset"]
    one = lambda side, name: side.groupBy(*at).agg(F.array_sort(F.collect_list(F.struct("digest", "times"))).alias(name))
    damage = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "added").otherwise("changed")
    digests = lambda side: F.array_join(F.transform(side, lambda d: F.coalesce(d["digest"], F.lit("null"))), ",")
    return (
        one(ours, "a")
        .join(one(theirs, "b"), at, "full")
        .where("not a <=> b")
        .select(
            F.nullif("archive", F.lit("")).alias("archive"),
            F.when(F.col("offset") >= 0, F.col("offset")).alias("offset"),
            damage.alias("damage"),
            digests(F.col("a")).alias("original_digest"),
            digests(F.col("b")).alias("replica_digest"),
        )
    )


def _placed(records: DataFrame) -> DataFrame:
    return records.select(
        F.coalesce(F.col("archive").cast("string"), F.lit("")).alias("archive"),
        F.coalesce(F.col("offset").cast("long"), F.lit(-1)).alias("offset"),
        "content",
    )
