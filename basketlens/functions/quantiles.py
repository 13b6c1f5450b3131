"""Exact quantiles of large columns without gathering a column into one task.

Spark's ``percentile``/``median`` aggregate is exact, but for one big group it
merges every distinct value of the column into a single task.  That is fine for
the many small groups of the funnel (a unit's prices, a product's prices), and
wrong for one global median over every unit of a month.

``exact_quantiles`` keeps the result exact and the work distributed:

1. A mergeable sketch (``percentile_approx``) brackets each wanted rank between
   two values whose ranks are guaranteed to lie on either side of it.
2. One distributed pass counts how many values fall below the lower bracket,
   and verifies the bracket; a bracket that fails the check widens to the
   whole range, so the answer stays exact even then.
3. Only the distinct values inside the bracket (about ``4 / accuracy`` of the
   rows, whatever the data size) are ranked, and the wanted positions are
   read off and interpolated linearly at position ``q * (n - 1)``, exactly as
   ``percentile`` does.

Repeated values are first collapsed to (value, count), so a value held by a
third of all rows costs one row, not a third of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import join_on_groups

_GROUP = "_quantile_group"

# Rank error of the sketch is at most n / accuracy; the bracket is three times
# wider than that on each side.
DEFAULT_ACCURACY = 20000


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group of ``by``.

    Returns one row per group that has at least one non-null value, with the
    ``by`` columns, ``n`` (the number of non-null values) and one double column
    per entry of ``probs`` (name -> probability in [0, 1]).
    """
    names = list(probs)
    ps = [float(probs[k]) for k in names]
    keys = list(by) or [_GROUP]
    margin = 3.0 / accuracy
    k = len(ps)

    vals = df.select(*[F.col(c) for c in by], F.col(value).cast("double").alias("_v"))
    vals = vals.where(F.col("_v").isNotNull())

    # (group, value) -> multiplicity; repeated values collapse before the shuffle.
    freq = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))

    lows = [max(0.0, p - margin) for p in ps]
    highs = [min(1.0, p + margin) for p in ps]
    grouped = vals.groupBy(*by) if by else vals.groupBy()
    sketch = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", F.array(*[F.lit(x) for x in lows + highs]), accuracy).alias(
            "_brackets"
        ),
    )

    def per_target(d):
        """One row per wanted probability, with its bracket and positions."""
        target = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("idx"),
                        F.lit(p).alias("p"),
                        F.col("_brackets")[i].alias("lo"),
                        F.col("_brackets")[k + i].alias("hi"),
                    )
                    for i, p in enumerate(ps)
                ]
            )
        )
        out = d.select("*", target.alias("_t")).select("*", "_t.*").drop("_t", "_brackets")
        pos = F.col("p") * (F.col("n") - 1).cast("double")
        return out.withColumns(
            {"pos": pos, "r_lo": F.floor(pos).cast("long"), "r_hi": F.ceil(pos).cast("long")}
        )

    # Every distinct value meets its group's brackets (scalar subqueries when
    # there is a single group).
    placed = per_target(join_on_groups(freq, sketch, by))
    if not by:
        placed = placed.withColumn(_GROUP, F.lit(0))

    # Verify the brackets in one distributed pass over the distinct values.
    checked = placed.groupBy(*keys, "idx").agg(
        F.first("pos").alias("pos"),
        F.first("r_lo").alias("r_lo"),
        F.first("r_hi").alias("r_hi"),
        F.first("lo").alias("lo"),
        F.first("hi").alias("hi"),
        F.sum(F.when(F.col("_v") < F.col("lo"), F.col("_c")).otherwise(0)).alias("below_lo"),
        F.sum(F.when(F.col("_v") <= F.col("hi"), F.col("_c")).otherwise(0)).alias("upto_hi"),
    )
    bounds = checked.select(
        *keys,
        "idx",
        F.when(F.col("below_lo") <= F.col("r_lo"), F.col("lo")).alias("_lo"),
        F.when(F.col("upto_hi") > F.col("r_hi"), F.col("hi")).alias("_hi"),
        F.when(F.col("below_lo") <= F.col("r_lo"), F.col("below_lo"))
        .otherwise(F.lit(0))
        .alias("offset"),
    )

    in_bracket = (F.col("_lo").isNull() | (F.col("_v") >= F.col("_lo"))) & (
        F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi"))
    )
    cand = placed.join(bounds, [*keys, "idx"]).where(in_bracket)
    w = Window.partitionBy(*keys, "idx").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cand = cand.withColumn("_upto", F.col("offset") + F.sum("_c").over(w))
    cand = cand.withColumn("_before", F.col("_upto") - F.col("_c"))

    def at(r: str):
        return F.max(F.when((F.col("_before") <= F.col(r)) & (F.col(r) < F.col("_upto")), F.col("_v")))

    picked = cand.groupBy(*keys, "idx").agg(
        at("r_lo").alias("v_lo"),
        at("r_hi").alias("v_hi"),
        F.first("pos").alias("pos"),
        F.first("r_lo").alias("r_lo"),
        F.first("r_hi").alias("r_hi"),
        F.first("n").alias("n"),
    )
    # Same interpolation as Spark's percentile aggregate.
    q = F.when(F.col("r_lo") == F.col("r_hi"), F.col("v_lo")).otherwise(
        (F.col("r_hi") - F.col("pos")) * F.col("v_lo") + (F.col("pos") - F.col("r_lo")) * F.col("v_hi")
    )
    out = picked.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("idx") == i, q)).alias(name) for i, name in enumerate(names)],
    )
    if not by:
        out = out.drop(_GROUP)
    return out.select(*by, "n", *names)


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "median") -> DataFrame:
    """Exact interpolated median of ``value`` per group; see ``exact_quantiles``."""
    return exact_quantiles(df, value, {name: 0.5}, by)
