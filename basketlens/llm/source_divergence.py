"""How the vocabulary of each source differs from that of the others in its language.

Every pair of sources is compared over all terms of their language.  The work is
dealt as a cube with two axes of source blocks and one of term blocks: a task
owns one cell, gets the slices of its two source blocks over its terms, and
sums what these add to the divergence of each pair.  The sums of all term
blocks are then added up.  No task sees a whole source, a whole language or all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.words import slices
from basketlens.sources.workspace import materialize

_GROUP = ["lang", "source"]
#: Characters that separate terms; only ``A-Z`` are put in lower case.
_BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares are counted in parts of this number.
_WHOLE = 1_000_000_000


def count_source_terms(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term in each source of each language.

    Null reads as an empty string.  A source without any term has one row with a null term."""
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(n) for c, n in [(lang, "lang"), (source, "source"), (text, "text")]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_terms_of(part) for part in slices(batch, "text")]
            if found:
                merged = pa.concat_tables(found).group_by([*_GROUP, "term"]).aggregate([("n", "sum"), ("docs", "sum")])
                yield from merged.select([*_GROUP, "term", "n_sum", "docs_sum"]).rename_columns([*_GROUP, "term", "n", "docs"]).to_batches()

    counted = texts.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _terms_of(part: pa.RecordBatch) -> pa.Table:
    """Terms of each source in ``part``, and a null term for every source."""
    words = pc.split_pattern_regex(pc.ascii_lower(part.column("text")), _BETWEEN)
    pairs = pa.table({"row": pc.list_parent_indices(words), "term": pc.list_flatten(words)})
    pairs = pairs.filter(pc.not_equal(pairs["term"], "")).group_by(["row", "term"]).aggregate([([], "count_all")])
    groups = pa.table({c: part.column(c) for c in _GROUP})
    none = groups.group_by(_GROUP).aggregate([])
    zeros = pa.array(np.zeros(len(none), np.int64))
    none = none.append_column("term", pa.nulls(len(none), pa.string())).append_column("n", zeros).append_column("docs", zeros)
    owners = groups.take(pairs["row"])
    terms = owners.append_column("term", pairs["term"]).append_column("n", pairs["count_all"])
    terms = terms.group_by([*_GROUP, "term"]).aggregate([("n", "sum"), ([], "count_all")])
    terms = terms.select([*_GROUP, "term", "n_sum", "count_all"]).rename_columns(none.column_names)
    return pa.concat_tables([none, terms])


def _share(n: str, size: str) -> Column:
    """One more than the share of ``n`` occurrences among ``size``, each term counted once more than it occurs.

    Decimals keep the product exact where it would not fit into 64 bits."""
    return F.expr(
        f"1 + (cast({_WHOLE} as decimal(10, 0)) * cast({n} + 1 as decimal(19, 0)))"
        f" div cast(greatest({size} + terms, 1) as decimal(19, 0))"
    )


def _compare_cell(key: tuple, cell: pa.Table) -> pa.Table:
    """What the terms of one cell add to the divergence of each of its pairs of sources.

    Rows without a term hold a source's share of each term that it lacks, and
    the number of terms in the cell."""
    _, low, high, _ = (k.as_py() for k in key)
    names, source = _numbered(cell["source"])
    terms, term = _numbered(cell["term"])
    share, block = np.asarray(cell["share"]), np.asarray(cell["source_block"])
    lacks = term < 0
    # The last column stands for all terms that no source of the cell holds.
    shares = np.zeros((len(names), len(terms) + 1), np.int64)
    shares[source[lacks]] = share[lacks, None]
    shares[source[~lacks], term[~lacks]] = share[~lacks]
    times = np.ones(len(terms) + 1, np.int64)
    times[-1] = cell["block_terms"][int(np.argmax(lacks))].as_py() - len(terms)
    rows, columns = (source[lacks & (block == b)] for b in (low, high))
    found = []
    for row in rows:
        squares = (shares[columns] - shares[row]) ** 2
        found.append((np.full(len(columns), row), columns, squares // shares[columns] @ times))
        if low != high:
            found.append((columns, np.full(len(columns), row), squares // shares[row] @ times))
    one, other, value = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (rows, rows, rows)
    pairs = one != other
    return pa.table(
        {
            "lang": pa.array([key[0].as_py()] * int(pairs.sum()), pa.string()),
            "source": names.take(pa.array(one[pairs])),
            "item": names.take(pa.array(other[pairs])),
            "value": pa.array(value[pairs], pa.int64()),
        }
    )


def _numbered(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The different values, and the number of each row's value, -1 for null."""
    coded = values.combine_chunks().dictionary_encode()
    return coded.dictionary, np.asarray(coded.indices.fill_null(-1)).astype(np.int64)


def audit_sources(
    docs: DataFrame,
    min_docs: int = 3,
    top_terms: int = 200,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    block_sources: int = 64,
    block_terms: int = 8192,
) -> DataFrame:
    """How far each source's choice of words is from the others', and which terms set it apart.

    Only terms in at least ``min_docs`` documents of a language count.  Shares are
    whole billionths, and a term with share ``p`` here and ``q`` there adds
    ``(p - q)**2 / q``, rounded down.  Returns ``lang``, ``source``, ``part``, ``item``, ``value``
    and ``rank``: in part ``pair`` the divergence from each other source of the language, in part
    ``term`` the ``top_terms`` terms that the source uses most above the whole language.

    A cell of the cube covers about ``block_sources`` by ``block_sources`` sources and
    ``block_terms`` terms.  Null text, language and source read as empty strings; a source without terms
    is compared like any other; equal rows count each for itself."""
    same_term = Window.partitionBy("lang", "term")
    counts = count_source_terms(docs, text, lang, source).select(
        *_GROUP, "term", "n", F.sum("docs").over(same_term).alias("docs"), F.sum("n").over(same_term).alias("lang_n")
    )
    counts = materialize(counts.where(F.col("term").isNull() | (F.col("docs") >= min_docs)), "source-terms")

    vocabulary = counts.where("term is not null").groupBy("lang", "term").agg(F.max("lang_n").alias("n"))
    languages = (
        counts.where("term is null").groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
        .join(vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_size")), "lang", "left")
        .na.fill(0)
        .withColumn("source_blocks", F.ceil(F.col("sources") / block_sources))
        .withColumn("term_blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / block_terms)))
    )
    groups = counts.groupBy(*_GROUP).agg(F.sum("n").alias("size")).join(languages, "lang")
    shares = (
        counts.where("term is not null")
        .join(groups, _GROUP)
        .withColumn("share", _share("n", "size"))
        .withColumn("lang_share", _share("lang_n", "lang_size"))
    )
    typical = shares.where("share > lang_share").select(
        *_GROUP,
        F.lit("term").alias("part"),
        F.col("term").alias("item"),
        F.expr("(share - lang_share) * (share - lang_share) div lang_share").alias("value"),
    )
    pairs = _all_pairs(shares, groups, vocabulary).withColumn("part", F.lit("pair"))
    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, typical.select(*pairs.columns))]
    out = ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))
    return out.select(*_GROUP, "part", "item", "value", "rank")


def _all_pairs(shares: DataFrame, groups: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The divergence of every source from each other one of its language."""
    term_block = F.pmod(F.xxhash64("term"), F.col("term_blocks")).alias("term_block")
    sizes = vocabulary.join(groups.select("lang", "term_blocks").distinct(), "lang")
    sizes = sizes.groupBy("lang", term_block).agg(F.count(F.lit(1)).alias("block_terms"))
    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("term_blocks") - 1)).alias("term_block")
    lacking = (
        groups.withColumn("share", _share("0", "size"))
        .select(*_GROUP, "source_blocks", "share", F.lit(None).cast("string").alias("term"), every_block)
        .join(sizes, ["lang", "term_block"], "left")
        .na.fill(0, ["block_terms"])
    )
    held = shares.select(*_GROUP, "source_blocks", "share", "term", term_block, F.lit(0).cast("bigint").alias("block_terms"))
    slices_of_sources = lacking.unionByName(held).withColumn(
        "source_block", F.pmod(F.xxhash64("source"), F.col("source_blocks"))
    )
    # Each slice goes to the cells of its block with every block.
    partner = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("source_blocks") - 1)).alias("partner")
    cells = slices_of_sources.select("*", partner).select(
        "lang",
        F.least("source_block", "partner").alias("low"),
        F.greatest("source_block", "partner").alias("high"),
        "term_block",
        *("source", "source_block", "term", "share", "block_terms"),
    )
    partial = cells.groupBy("lang", "low", "high", "term_block").applyInArrow(
        _compare_cell, "lang string, source string, item string, value bigint"
    )
    return partial.groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))
