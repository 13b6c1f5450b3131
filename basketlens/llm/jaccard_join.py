"""Near-duplicate documents: an exact Jaccard join with candidates by chosen paths.

Documents are compared as sets of word shingles.  The join works in four steps.

1. Documents with the same words in the same order form a class; one of each
   class goes on, with a sketch (the smallest hash of its shingles under each of
   many hash functions).
2. In every run each sketch chooses a few of its own tokens at random, alike for
   all documents, and goes to the bucket of each.  Buckets that stay large are
   split again by further tokens of the path so far.  Similar sketches share a
   path with a known chance, so the number of runs follows from the wanted recall.
3. Sketches within a bucket are compared, and the likely links give loose groups.
4. Within a group the whole shingle sets are compared, which settles every link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components, group_edges, linked_classes, local_roots, sorted_groups
from basketlens.llm.words import map_texts, mix, powers, runs_of_words, words_of
from basketlens.sources.workspace import materialize

#: Tokens of a sketch.
TOKENS = 64
#: Sketches compared with each other at once; larger buckets and groups are compared block by block.
BLOCK = 512
#: Bits of the bitmap that tells which texts to read again: 8 MB.
BITS = 1 << 26
_RANDOM = np.random.default_rng(64)
_ODD = _RANDOM.integers(0, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDER = np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_codes(codes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of every text, and where each text's begin.  A text with fewer
    words than ``length``, but not none, is one shingle."""
    sizes = np.diff(first)
    many = np.where(sizes >= length, sizes - length + 1, np.minimum(sizes, 1))
    at = np.concatenate([[0], np.cumsum(many)])
    where = np.repeat(first[:-1] - at[:-1], many) + np.arange(at[-1])
    whole = runs_of_words(codes, length)
    shingles = whole[np.minimum(where, len(whole) - 1)] if len(whole) else np.zeros(at[-1], np.uint64)
    for row in np.flatnonzero((sizes > 0) & (sizes < length)):
        shingles[at[row]] = runs_of_words(codes[first[row] : first[row + 1]], int(sizes[row]))[0]
    return shingles, at


def _sketch(words, length: int) -> tuple[np.ndarray, list[bytes | None]]:
    """A code of each text's whole word sequence, and the sketch of its shingles."""
    sizes, first = words.counts(), words.first
    full = np.flatnonzero(sizes)
    whole = np.zeros(len(sizes), np.uint64)
    sketches: list[bytes | None] = [None] * len(sizes)
    if len(full):
        place = np.arange(len(words.codes)) - np.repeat(first[:-1], sizes)
        whole[full] = mix(np.add.reduceat(words.codes * powers(_ORDER, len(words.codes) + 1)[place], first[full]))
        shingles, at = shingle_codes(words.codes, first, length)
        tokens = np.empty((len(full), TOKENS), np.uint32)
        for k in range(TOKENS):
            tokens[:, k] = np.minimum.reduceat((shingles * _ODD[k]) >> np.uint64(32), at[full])
        for row, own in zip(full.tolist(), tokens, strict=True):
            sketches[row] = own.tobytes()
    return whole.view(np.int64), sketches


def runs_for(recall: float, similarity: float, levels: int = 3) -> int:
    """Runs in which a pair at ``similarity`` shares a path of ``levels`` tokens with chance ``recall``.

    A document takes each token with chance 1 / (similarity * tokens), so a pair
    has one shared child on average at every level; the chance that it still has
    any follows the recursion of that branching process."""
    shared = 1.0
    for _ in range(levels):
        shared = 1 - (1 - shared / TOKENS) ** TOKENS
    return math.ceil(math.log(1 - recall) / math.log(1 - shared))


def _choose(tokens: np.ndarray, paths: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and longer path of every token that a row's path chooses."""
    limit = np.uint64(int(2**64 / (similarity * TOKENS)))
    rows, longer = [], []
    for k in range(TOKENS):
        step = mix((paths ^ (tokens[:, k].astype(np.uint64) + np.uint64(k << 32))) * _ODD[k] + _ORDER)
        chosen = np.flatnonzero(mix(step + _ORDER) < limit)
        rows.append(chosen)
        longer.append(step[chosen])
    return np.concatenate(rows), np.concatenate(longer)


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, TOKENS)


def _split(members: DataFrame, similarity: float, runs: range = range(0)) -> DataFrame:
    """``path`` and ``id`` one token further for all rows (path, id, members,
    sketch); with ``runs``, for the first token of each run.  ``above`` is the
    size of the bucket that was split."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            tokens = _tokens(batch.column("sketch"))
            for run in runs or [None]:
                paths = (
                    np.full(len(ids), mix(np.array([run + 1], np.uint64))[0])
                    if runs
                    else batch.column("path").to_numpy().view(np.uint64)
                )
                rows, longer = _choose(tokens, paths, similarity)
                above = batch.column("members").to_numpy()[rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(longer.view(np.int64)), pa.array(ids[rows]), pa.array(above)], ["path", "id", "above"]
                )

    return members.mapInArrow(extend, "path bigint, id bigint, above bigint")


def _parts(sizes: DataFrame, key: str) -> DataFrame:
    """Into how many ``parts`` of up to ``BLOCK`` each ``key`` is dealt."""
    return sizes.select(key, F.ceil(F.col("members") / BLOCK).cast("long").alias("parts"))


def _in_blocks(members: DataFrame) -> DataFrame:
    """Adds ``block`` to ``members`` (id, parts): every two members of one key meet
    in a block, and no block has many more than twice ``BLOCK`` members.

    Members are dealt into parts by id; each part is a block by itself
    (``alone``) and goes to another one with every other part."""
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    block = lambda other: F.struct(
        (F.least("part", other) * F.col("parts") + F.greatest("part", other)).alias("block"),
        (F.col("part") == other).alias("alone"),
    )
    blocks = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), block)
    return members.withColumn("part", part).select("*", F.inline(blocks)).drop("parts")


def _likely_links(members: DataFrame, least: int) -> DataFrame:
    """Links (a, b) that connect all sketches of a block with ``least`` or more equal tokens."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ("path", "block")):
            ids, edges = table.column("id").to_numpy(), group_edges(table, ("path", "block"))
            tokens = _tokens(table.column("sketch"))
            group = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            left, right = [], []
            # Each row with the next one of its group, then with the one after that, and so on.
            for step in range(1, int(np.diff(edges).max())):
                a = np.flatnonzero(group[step:] == group[:-step])
                alike = (tokens[a] == tokens[a + step]).sum(1) >= least
                left.append(a[alike])
                right.append(a[alike] + step)
            if left:
                root = local_roots(len(ids), np.concatenate(left), np.concatenate(right))
                linked = np.flatnonzero(root != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    rows = members.repartition("path", "block").sortWithinPartitions("path", "block")
    return rows.mapInArrow(compare, "a bigint, b bigint")


def _exact_links(members: DataFrame, similarity: float) -> DataFrame:
    """Compares the whole shingle sets of each block of a group.

    Returns ``id``, the ``links`` of its class to others found in this block
    (copies count) and the smallest class ``to`` which it is connected here."""
    keys = ("group", "block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, keys):
            columns = [table.column(c).to_numpy() for c in ("id", "copies", "part", "alone")]
            sets = table.column("shingles")
            edges = group_edges(table, keys).tolist()
            found = []
            for a, b in zip(edges, edges[1:], strict=False):
                # A repeated row gives its class twice.
                ids, rows = np.unique(columns[0][a:b], return_index=True)
                copies, part, alone = (c[a:b][rows] for c in columns[1:])
                shingles = sets.slice(a, b - a).take(pa.array(rows)).to_pylist()
                linked = _similar([np.frombuffer(s, np.uint64) for s in shingles], similarity)
                root = local_roots(len(ids), *np.nonzero(np.triu(linked, 1)))
                # Two of the same part meet in several blocks, and count where the part is alone.
                counts = linked & (np.not_equal.outer(part, part) | alone[:, None])
                np.fill_diagonal(counts, False)
                found.append((ids, counts @ copies, ids[root]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["id", "links", "to"])

    rows = members.repartition(*keys).sortWithinPartitions(*keys, "id")
    return rows.mapInArrow(compare, "id bigint, links bigint, to bigint")


def _similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of the sets have at least ``similarity`` shared of all their elements."""
    sizes = np.array([len(s) for s in sets])
    _, column, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = df[column] > 1
    row, column = row[shared], (np.cumsum(df > 1) - 1)[column[shared]]
    common = np.zeros((len(sets), len(sets)))
    width = 4096
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        table = np.zeros((len(sets), width), np.float32)
        table[row[a:b], column[a:b] - start] = 1
        common += table @ table.T
    either = sizes[:, None] + sizes[None, :] - common
    return common >= similarity * either - 1e-9


def near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle: int = 5,
    recall: float = 0.99,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row for every row of ``docs``: its class, links and component.

    ``class_id`` is the smallest ``key`` among documents with the same words in
    the same order, ``n_links`` the number of other documents whose shingle sets
    are at least ``similarity`` alike, and ``component_id`` the smallest key that
    links lead to.  Links found are exact; a pair at the threshold is found with
    a chance of about ``recall``, closer ones more surely.

    A text without words has no links and is a class of its own.  A text with
    fewer words than a shingle is one shingle.  Rows without a key take part, and
    get the ids of rows that have one if there are any.  Rows with equal keys
    count as separate documents.
    """
    rows = _linked_rows(docs, similarity, shingle, recall, key, text)
    alone = F.col("component").isNull()
    return rows.select(
        F.col("key").alias(key),
        F.when(alone, F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(alone, F.col("key")).otherwise(F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle: int = 5,
    recall: float = 0.99,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` with one row of every component of ``near_duplicates``.

    It is the one with the smallest key, null last; of equal rows one stays.
    Texts without words all stay."""
    rows = _linked_rows(docs, similarity, shingle, recall, key, text)
    place = F.struct(F.col("key").isNull().alias("no_key"), "key", "text_code")
    stay = rows.where("component is not null").groupBy("component").agg(F.min(place).alias("of"))
    stay = materialize(
        stay.select("of.key", "of.text_code", F.lit(True).alias("_one")).unionByName(
            rows.where("component is null").select("key", "text_code", F.lit(False).alias("_one")).distinct()
        ),
        "kept-documents",
    ).select(F.col("key").alias("_key"), F.col("text_code").alias("_code"), "_one")
    coded = docs.withColumn("_text_code", F.xxhash64(text))
    same = (F.col("_text_code") == F.col("_code")) & F.col(key).cast("bigint").eqNullSafe(F.col("_key"))
    repeats = Window.partitionBy("_code", "_key").orderBy(F.lit(0))
    return (
        coded.join(stay, same)
        .withColumn("_turn", F.row_number().over(repeats))
        .where((F.col("_turn") == 1) | ~F.col("_one"))
        .select(*docs.columns)
    )


def _linked_rows(docs: DataFrame, similarity: float, shingle: int, recall: float, key: str, text: str) -> DataFrame:
    """Every row's ``key``, ``text_code`` and what ``linked_classes`` says of its class, null without words."""
    texts = docs.select(
        F.col(key).cast("bigint").alias("key"), F.xxhash64(text).alias("text_code"), F.col(text).alias("text")
    )
    sketched = materialize(
        map_texts(
            texts,
            lambda column: _sketch(words_of(column), shingle),
            "id bigint, sketch binary",
            ["key", "text_code"],
        ),
        "sketches",
    )
    # The document that stands for a class: the smallest key, null last.
    stands = F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "text_code"))
    classes = materialize(
        sketched.where("sketch is not null")
        .groupBy("id")
        .agg(stands.alias("of"), F.count("*").alias("copies"), F.first("sketch").alias("sketch"))
        .select("id", "of.key", "of.text_code", "copies", "sketch"),
        "classes",
    )
    groups = connected_components(_candidates(classes.select("id", "sketch"), similarity, recall))
    members = materialize(
        classes.drop("sketch").join(groups.select(F.col("node").alias("id"), F.col("component").alias("group")), "id"),
        "groups",
    )
    found = materialize(_exact_links(_shingle_sets(texts, members, shingle), similarity), "links")
    per_class = linked_classes(classes.select("id", "key", "copies"), found)
    rows = sketched.select("key", "text_code", F.when(F.col("sketch").isNotNull(), F.col("id")).alias("id"))
    return rows.join(per_class, "id", "left")


def _candidates(sketches: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Likely links (a, b) between classes, from all runs of the chosen-path recursion.

    A bucket of more than ``BLOCK`` is split again, unless it has over half of
    the bucket above it: then its members are too alike to be told apart by
    tokens, and it is compared in blocks.  The deeper the splits go, the more
    runs a pair needs to meet with chance ``recall``; they are added until the
    depth that was reached has enough."""
    # Three standard errors below the threshold, so that the sketch loses hardly any pair.
    least = math.floor(TOKENS * similarity - 3 * math.sqrt(TOKENS * similarity * (1 - similarity)))
    found = sketches.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    whole = sketches.withColumns({"path": F.lit(0).cast("long"), "members": F.lit(2**62).cast("long")})
    done, depth = 0, 3
    while (runs := runs_for(recall, similarity, depth)) > done:
        members, level = _split(whole, similarity, range(done, runs)), 1
        while True:
            members = materialize(members, "paths")
            sizes = members.groupBy("path").agg(F.count("*").alias("members"), F.max("above").alias("above"))
            sizes = materialize(sizes.where("members > 1"), "path-sizes")
            splits = (F.col("members") > BLOCK) & (2 * F.col("members") <= F.col("above"))
            blocks = _in_blocks(members.select("path", "id").join(_parts(sizes.where(~splits), "path"), "path"))
            found = found.unionByName(materialize(_likely_links(blocks.join(sketches, "id"), least), "likely-links"))
            again = sizes.where(splits).select("path", "members")
            if again.isEmpty():
                break
            members = _split(members.select("path", "id").join(again, "path").join(sketches, "id"), similarity)
            level += 1
        done, depth = runs, max(depth, level)
    return found


def _shingle_sets(texts: DataFrame, members: DataFrame, shingle: int) -> DataFrame:
    """Members of loose groups with their shingle sets and blocks.

    Texts are read again, for the document that stands for each class."""

    def sets(column: pa.Array):
        words = words_of(column)
        shingles, at = shingle_codes(words.codes, words.first, shingle)
        return ([np.unique(shingles[a:b]).tobytes() for a, b in zip(at, at[1:], strict=False)],)

    sizes = members.groupBy("group").agg(F.count("*").alias("members"))
    members = members.join(_parts(sizes, "group"), "group")
    same = (F.col("t.text_code") == F.col("m.text_code")) & F.col("t.key").eqNullSafe(F.col("m.key"))
    read = _perhaps_in(texts, members).alias("t").join(members.alias("m"), same)
    kept = ["id", "copies", "group", "parts"]
    return _in_blocks(map_texts(read.select(*kept, "text"), sets, "shingles binary", kept))


def _perhaps_in(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``text_code`` may be among ``members``.

    Tests one bit of a bitmap for each row, so that few other texts are shuffled.
    The bitmap has ``BITS`` bits however many members there are, and is sent to
    all tasks; when it fills up, more rows pass."""
    code = F.pmod("text_code", F.lit(BITS)) + 1
    at = F.bitmap_bit_position(code)
    bits = members.groupBy(F.bitmap_bucket_number(code).alias("_bucket")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (
        texts.withColumn("_bucket", F.bitmap_bucket_number(code))
        .join(F.broadcast(bits), "_bucket")
        .where(F.getbit(byte, (at % 8).cast("int")) == 1)
        .select(*texts.columns)
    )
