"""Global ranks and running totals without an unpartitioned window.

A running sum over a total order normally needs every row in one task.  Here
rows are first placed in buckets by a monotone function of the ordering value
(eighth-octaves of its magnitude, so the number of buckets is bounded by the
range of a double, not by the data).  Per-bucket counts and sums are tiny;
their prefix sums give each bucket an offset, and a window partitioned by
bucket finishes the job.  Ranks and running sums equal those of the plain
global window, ties broken by the given columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP = "_running_group"
_STEPS_PER_OCTAVE = 8


def monotone_bucket(v: Column) -> Column:
    """Integer bucket that never decreases as ``v`` grows (NULL stays NULL)."""
    mag = F.floor(F.log2(F.abs(v)) * _STEPS_PER_OCTAVE).cast("long")
    return (
        F.when(v > 0, F.lit(100000) + mag)
        .when(v == 0, F.lit(0))
        .when(v < 0, F.lit(-100000) - mag)
        .cast("long")
    )


def ranked_running_total(
    df: DataFrame,
    value: str,
    tiebreak: Sequence[str],
    by: Sequence[str] = (),
    sum_type: str = "decimal(20,6)",
) -> DataFrame:
    """Adds ``rank`` (1-based, by ``value`` descending then ``tiebreak``
    ascending, within ``by``) and ``running`` (sum of ``value`` over ranks
    1..rank, summed exactly in ``sum_type`` and given as a double)."""
    keys = list(by) or [_GROUP]
    d = df if by else df.withColumn(_GROUP, F.lit(0))
    d = d.withColumn("_b", monotone_bucket(F.col(value))).withColumn(
        "_s", F.col(value).cast(sum_type)
    )
    per_bucket = d.groupBy(*keys, "_b").agg(
        F.count(F.lit(1)).alias("_bn"), F.sum("_s").alias("_bs")
    )
    before = Window.partitionBy(*keys).orderBy(F.desc("_b")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.select(
        *keys,
        "_b",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_bs").over(before), F.lit(0).cast(sum_type)).alias("_off_s"),
    )
    within = Window.partitionBy(*keys, "_b").orderBy(
        F.desc(value), *[F.asc(c) for c in tiebreak]
    )
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    out = (
        d.join(offsets, keys + ["_b"])
        .withColumn("rank", F.col("_off_n") + F.row_number().over(within))
        .withColumn("running", (F.col("_off_s") + F.sum("_s").over(running)).cast("double"))
        .drop("_b", "_s", "_off_n", "_off_s")
    )
    if not by:
        out = out.drop(_GROUP)
    return out
