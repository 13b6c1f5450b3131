"""Mixing sources to target weights by entropy balancing.

The rates at which documents are taken should differ as little as possible (in
relative entropy) from one each, while every source yields its target of words
and keeps its mean document length.  The dual of that problem is convex with two
multipliers for each source, and its solution is an exponentially tilted rate,
``exp(a + b * size)``.  Newton's method finds the multipliers for all sources at
once; each step is one aggregation over a table of document sizes.  Rates are
then rounded to whole copies so that each source's total stays at its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.sources.workspace import materialize

#: Slots of the rounding order; a source's total misses its target by about one slot's words.
_SLOTS = 1 << 16


def count_words(text: Column) -> Column:
    """Maximal runs of characters other than blanks and line ends; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Words to take from each ``source`` of ``sizes`` (source, source_size).

    Sources by code point, null last, get ``weights`` in turn and divide
    ``share`` of all words by weight.  No target exceeds ``most`` times the
    source's size; what is above goes to the others by weight.
    """
    # A source is full when the level (words for each weight) passes size / weight, so filling
    # the sources in that order gives the level at which the rest shares what is left.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    )
    everything = Window.partitionBy()
    in_turn = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    filled = (
        sizes.withColumn("_weight", weight.cast("double"))
        .withColumn("_most", most * F.col("source_size"))
        .withColumn("_full_at", F.col("_most") / F.col("_weight"))
        .withColumn("_before", F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
        .withColumn("_weight_left", F.sum("_weight").over(in_turn.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", (share * F.sum("source_size").over(everything) - F.col("_before")) / F.col("_weight_left"))
        .withColumn("_open", F.col("_full_at") > F.col("_level"))
        .withColumn("_final", F.min(F.when(F.col("_open"), F.struct("_full_at", "_level"))).over(everything)["_level"])
    )
    target = F.least("_most", F.coalesce(F.col("_weight") * F.col("_final"), F.col("_most")))
    return filled.select("source", "source_size", target.alias("target"))


def _join_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null equals null; the right side has a row for each source."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def tilt(histogram: DataFrame, targets: DataFrame, steps: int = 40, tolerance: float = 1e-7) -> DataFrame:
    """Multipliers ``a`` and ``b`` for every source with words to take.

    ``histogram`` has ``source``, ``size`` and ``n`` (documents); sizes count in
    units of the source's mean.  Stops once every constraint holds to
    ``tolerance``, or after ``steps`` Newton steps.
    """
    sized = histogram.where("size > 0")
    cells = _join_source(sized, sized.groupBy("source").agg(F.sum("n").alias("docs")))
    cells = _join_source(cells, targets.where("target > 0")).select(
        "source",
        (F.col("size") * F.col("docs") / F.col("source_size")).alias("x"),
        (F.col("n") / F.col("docs")).alias("share"),
        (F.col("target") / F.col("source_size")).alias("wanted"),
    )
    cells = materialize(cells, "size-histogram")
    found = materialize(
        cells.groupBy("source").agg(F.lit(0.0).alias("a"), F.lit(0.0).alias("b"), F.lit(1.0).alias("off")), "multipliers"
    )
    for _ in range(steps):
        rate = F.col("share") * F.exp(F.col("a") + F.col("b") * F.col("x"))
        sums = _join_source(cells, found).groupBy("source", "a", "b", "wanted").agg(
            F.sum(rate).alias("h0"),
            F.sum(rate * F.col("x")).alias("h1"),
            (F.sum(rate * F.col("x") * F.col("x")) * (1 + 1e-9)).alias("h2"),
        )
        # Documents and words should both come to the wanted rate.  A step is at most 2, so rates stay finite.
        short, few = F.col("h0") - F.col("wanted"), F.col("h1") - F.col("wanted")
        h0, h1, h2 = F.col("h0"), F.col("h1"), F.col("h2")
        bound = lambda step: F.greatest(F.lit(-2.0), F.least(F.lit(2.0), step / (h0 * h2 - h1 * h1)))
        found = materialize(
            sums.select(
                "source",
                (F.col("a") - bound(h2 * short - h1 * few)).alias("a"),
                (F.col("b") - bound(h0 * few - h1 * short)).alias("b"),
                (F.greatest(F.abs(short), F.abs(few)) / F.col("wanted")).alias("off"),
            ),
            "multipliers",
        )
        if (found.agg(F.max("off")).first()[0] or 0.0) <= tolerance:
            break
    return found.select("source", "a", "b")


def mix_sources(
    docs: DataFrame,
    keep: Sequence[str],
    weights: Sequence[int] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """``keep`` columns of every document and how often the mix takes it.

    Adds ``size`` (words), ``source_size``, ``target`` (words wanted of the whole
    source) and ``copies`` (0 to ``most``).  A source's copies come to its target
    within about one of its smaller documents.  The choice depends on key and
    text alone, so reruns agree, and rows with equal key and text are taken
    alike.  Null and empty texts have size 0; a null source is a source.
    """
    kept = [c for c in keep if c.lower() not in {"size", "source_size", "target", "copies"}]
    sized = materialize(
        docs.select(
            F.struct(*kept).alias("kept"),
            F.col(source).alias("source"),
            count_words(F.col(text)).alias("size"),
            # Spread evenly over 0 to 1, and the same in every run.
            (F.shiftrightunsigned(F.xxhash64(key, text), 11) / float(1 << 53)).alias("draw"),
        ),
        "sized-documents",
    )
    histogram = materialize(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "size-histogram")
    sizes = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = materialize(source_targets(sizes, weights, share, most), "targets")
    docs_of = histogram.groupBy("source").agg(F.sum(F.when(F.col("size") > 0, F.col("n"))).alias("docs"))
    plan = materialize(
        _join_source(_join_source(targets, docs_of, "left"), tilt(histogram, targets), "left"), "source-plan"
    )
    return _in_copies(_join_source(sized, plan), plan, most).select(
        *(F.col("kept")[c].alias(c) for c in kept), "size", "source_size", "target", "copies"
    )


def _in_copies(docs: DataFrame, plan: DataFrame, most: int) -> DataFrame:
    """Rates as whole ``copies``.

    A document gets the whole part of its rate.  For the rest, documents of a
    source stand in a random order in which a larger rest comes earlier, and one
    more copy goes to the first of them, until the source has its words: first
    among documents above the mean size, then among the others, which make up
    for what the large ones miss.
    """
    x = F.col("size") * F.col("docs") / F.col("source_size")
    rate = F.coalesce(F.least(F.lit(float(most)), F.exp(F.col("a") + F.col("b") * x)), F.lit(0.0))
    whole = F.floor(rate)
    turn = F.col("draw") / (F.col("rate") - F.col("whole"))
    docs = docs.withColumn("rate", rate).withColumn("whole", whole).withColumn("large", x > 1)
    docs = docs.withColumn("slot", F.when(F.col("rate") > F.col("whole"), F.floor(turn / (1 + turn) * _SLOTS)))
    slots = materialize(
        docs.where("size > 0")
        .groupBy("source", "large", "slot")
        .agg(
            F.sum("size").alias("words"),
            F.sum(F.col("size") * F.col("whole")).alias("given"),
            F.sum(F.col("size") * (F.col("rate") - F.col("whole"))).alias("rest"),
        ),
        "rounding-slots",
    )
    rests = slots.groupBy("source").agg(
        F.sum("given").alias("given"), F.coalesce(F.sum(F.when(F.col("large"), F.col("rest"))), F.lit(0.0)).alias("rest")
    )
    large = _last_slot(slots.where("large"), rests.select("source", F.col("rest").alias("wanted")))
    left = _join_source(_join_source(rests, plan.select("source", "target")), large, "left").select(
        "source", (F.col("target") - F.col("given") - F.coalesce("taken", F.lit(0))).alias("wanted")
    )
    small = _last_slot(slots.where("not large"), left)
    last = materialize(
        _join_source(
            _join_source(rests.select("source"), large.select("source", F.col("last").alias("last_large")), "left"),
            small.select("source", F.col("last").alias("last_small")),
            "left",
        ),
        "rounding-ends",
    )
    one_more = F.col("slot") <= F.when(F.col("large"), F.col("last_large")).otherwise(F.col("last_small"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce(one_more, F.lit(False)).cast("long")).otherwise(0)
    return _join_source(docs, last, "left").withColumn("copies", copies.cast("long"))


def _last_slot(slots: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each source the ``last`` slot to take (-1: none), so that the words
    ``taken`` come nearest to ``wanted``."""
    so_far = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    ends = slots.where("slot is not null").select("source", "slot", F.sum("words").over(so_far).alias("taken"))
    none = wanted.select("source", F.lit(-1).cast("long").alias("slot"), F.lit(0).cast("long").alias("taken"))
    off = F.struct(F.abs(F.col("taken") - F.col("wanted")), "slot")
    return (
        _join_source(ends.unionByName(none), wanted)
        .groupBy("source")
        .agg(F.min_by("slot", off).alias("last"), F.min_by("taken", off).alias("taken"))
    )
