"""Equal-width histograms computed as a distributed aggregate.

Bin ``b`` (1 to ``bins``) covers ``[lo + (b-1) * width, lo + b * width)`` with
``width = (hi - lo) / bins``; the last bin also holds ``hi``.  When every value
is equal, all fall into bin 1 and every bound equals that value.  Empty bins
are listed with count 0; no rows come out when there are no values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import join_on_groups

_GROUP = "_hist_group"


def _lower(b: Column, lo: Column, width: Column) -> Column:
    return lo + (b - 1).cast("double") * width


def equal_width_histogram(
    df: DataFrame, value: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Histogram of the non-null ``value`` column: columns ``by``, bin, lower,
    upper, count."""
    keys = list(by) or [_GROUP]
    vals = df.select(*[F.col(k) for k in by], F.col(value).cast("double").alias("_v"))
    vals = vals.where(F.col("_v").isNotNull())

    grouped = vals.groupBy(*by) if by else vals.groupBy()
    bounds = grouped.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).where(
        F.col("lo").isNotNull()
    )
    bounds = bounds.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    lo, hi, width = F.col("lo"), F.col("hi"), F.col("width")
    guess = F.floor((F.col("_v") - lo) / width).cast("int") + 1
    # Nudge the guess so that the bin agrees with the bounds reported below,
    # whatever rounding the division did.
    fixed = (
        F.when(F.col("_v") < _lower(guess, lo, width), guess - 1)
        .when(F.col("_v") >= _lower(guess + 1, lo, width), guess + 1)
        .otherwise(guess)
    )
    bin_of = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))

    # Each value meets its group's bounds (scalar subqueries for one group).
    counts = (
        join_on_groups(vals, bounds, by)
        .select(*by, bin_of.alias("bin"))
        .groupBy(*by, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    spine = bounds.select(*by, "lo", "hi", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    if not by:
        counts = counts.withColumn(_GROUP, F.lit(0))
        spine = spine.withColumn(_GROUP, F.lit(0))
    b = F.col("bin")
    out = spine.join(counts, keys + ["bin"], "left").select(
        *keys,
        b.cast("int").alias("bin"),
        F.when(hi == lo, lo).otherwise(_lower(b, lo, width)).alias("lower"),
        F.when(hi == lo, lo).when(b == bins, hi).otherwise(_lower(b + 1, lo, width)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
    if not by:
        out = out.drop(_GROUP)
    return out
