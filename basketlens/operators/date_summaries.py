"""One stored summary per date, from which any range of dates is answered.

Users, sessions and buyers who are active on several dates must count once, and
medians don't add up, so a date keeps sketches of them: small summaries that can
be merged.  A range then costs a few merges, however many events it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import MONEY_TYPE, count_where, is_type
from basketlens.operators.timing import decision_times
from basketlens.schema import PURCHASE

#: 2**14 registers: a distinct count is off by 0.8% of it (standard error), from 16 kB a date.
DISTINCT_BITS = 14
#: A median's rank is off by about 0.1%.
QUANTILE_ITEMS = 2000


def date_summaries(ev: DataFrame) -> DataFrame:
    """One row per date with events: exact counts and revenue, and sketches of
    its users, sessions, buyers and decision minutes.

    Decision minutes belong to the date of the first purchase; purchases before
    the first view are left out.  Null users and sessions aren't counted."""
    bought = is_type(PURCHASE)
    # Hashed, because sketches pass over empty text.
    session = F.when(F.col("user_session").isNotNull(), F.xxhash64("user_session"))
    distinct = lambda value: F.hll_sketch_agg(value, DISTINCT_BITS)
    per_date = (
        ev.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            count_where(bought).alias("purchases"),
            F.coalesce(F.sum(F.when(bought, F.col("price").cast(MONEY_TYPE))), F.lit(0)).alias("revenue"),
            distinct(F.col("user_id")).alias("users"),
            distinct(session).alias("sessions"),
            distinct(F.when(bought, F.col("user_id"))).alias("buyers"),
        )
    )
    decisions = (
        decision_times(ev)
        .where(F.col("minutes") >= 0)
        .groupBy(F.to_date("first_purchase").alias("date"))
        .agg(F.kll_sketch_agg_double("minutes", F.lit(QUANTILE_ITEMS)).alias("minutes"))
    )
    return per_date.join(decisions, "date", "left")


def date_range_summary(summaries: DataFrame) -> DataFrame:
    """Events, purchases, revenue, audience and median decision minutes of every
    range between two dates of ``summaries``, both ends included.

    Audience figures and the median are estimates; the median is NULL in a range
    without decisions.  Filter the result by ``date_from`` to work out only the
    ranges that begin there."""
    # A list of dates: one entry for each day of the log.
    dates = summaries.agg(F.sort_array(F.collect_set("date")).alias("dates")).scalar()
    starts = F.slice(dates, 1, F.array_position(dates, F.col("date")).cast("int"))
    # Going through the dates from each start, every row adds one date to the range before it.
    so_far = Window.partitionBy("date_from").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.sum(c).over(so_far)
    people = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c).over(so_far))
    merged = summaries.withColumn("date_from", F.explode(starts)).select(
        "date_from",
        F.col("date").alias("date_to"),
        total("events").alias("events"),
        total("purchases").alias("purchases"),
        total("revenue").cast("double").alias("revenue"),
        *[people(c).alias(c) for c in ("users", "sessions", "buyers")],
        F.count("minutes").over(so_far).alias("decided"),
        F.kll_merge_agg_double("minutes").over(so_far).alias("minutes"),
    )
    median = F.when(F.col("decided") > 0, F.kll_sketch_get_quantile_double("minutes", F.lit(0.5)))
    return merged.select(*merged.columns[:-2], median.alias("median_minutes"))
