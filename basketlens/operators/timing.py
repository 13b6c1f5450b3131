"""When buyers act: hour-of-day intensity, weekdays and decision speed.

Hours are UTC hours of the day across all dates, not time windows.  Decision
time is measured per unit, from its first view to its first purchase; it is
negative when the purchase came first, and such units are reported apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import (
    count_where,
    is_type,
    join_on_groups,
    minutes_between,
    pct,
    round_half_even,
)
from basketlens.functions.quantiles import exact_quantiles
from basketlens.operators.filters import FILTER_KEY, apply_filter_sets, with_user_segment
from basketlens.schema import CART, PURCHASE, UNIT, VIEW

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
DECISION_THRESHOLDS = (5, 10, 30, 60)
DECISION_EDGES = (0, 5, 10, 30, 60)
TOP_CATEGORIES = 5


def hourly_counts(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """View, cart and purchase event counts per UTC hour."""
    return (
        ev.where(F.col("hour").isNotNull())
        .groupBy(*by, "hour")
        .agg(
            count_where(is_type(VIEW)).alias("views"),
            count_where(is_type(CART)).alias("carts"),
            count_where(is_type(PURCHASE)).alias("purchases"),
        )
    )


def intensity_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``hourly_intensity`` from counts, of which an hour can have several rows."""
    kinds = ("views", "carts", "purchases")
    # At most 24 rows per group.
    total = Window.partitionBy(*by)
    return (
        counts.groupBy(*by, "hour")
        .agg(*[F.sum(k).alias(k) for k in kinds])
        .select(
            *by,
            "hour",
            *kinds,
            *[round_half_even(pct(k, F.sum(k).over(total)), 2).alias(f"pct_{k}") for k in kinds],
            round_half_even(pct("purchases", "views"), 2).alias("purchases_per_100_views"),
        )
        .orderBy(*by, "hour")
    )


def hourly_intensity(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per UTC hour with events: view, cart and purchase event counts, each as a
    share of its total, and purchases per 100 views, all rounded to 2 decimals."""
    return intensity_from_counts(hourly_counts(ev, by), by)


def filtered_hourly_intensity(ev: DataFrame, filters: DataFrame) -> DataFrame:
    """``hourly_intensity`` of every saved filter set.  Events are counted by all
    that filters test before any filter is applied."""
    counts = hourly_counts(with_user_segment(ev), ("category_main", "brand", "_user_segment"))
    return intensity_from_counts(apply_filter_sets(counts, filters), (FILTER_KEY,))


def peak_intensity_hour(ev: DataFrame) -> DataFrame:
    """The hour with most purchases per 100 views (rounded); earliest on ties.
    Hours without views never win."""
    hi = hourly_intensity(ev)
    return (
        hi.where(F.col("purchases_per_100_views").isNotNull())
        .orderBy(F.desc("purchases_per_100_views"), "hour")
        .limit(1)
        .select("hour", "purchases_per_100_views")
    )


def weekday_hour_intensity(ev: DataFrame) -> DataFrame:
    """The weekday by hour grid behind a "when to act" heat map: view, cart and
    purchase events per (weekday, UTC hour) cell with events, and purchases per
    100 views (2 decimals, NULL without views).  Monday is day_index 1."""
    day_index = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("day_of_week")).cast("int")
    counts = (
        ev.where(F.col("hour").isNotNull() & F.col("day_of_week").isNotNull())
        .groupBy("day_of_week", "hour")
        .agg(
            count_where(is_type(VIEW)).alias("views"),
            count_where(is_type(CART)).alias("carts"),
            count_where(is_type(PURCHASE)).alias("purchases"),
        )
    )
    return counts.select(
        day_index.alias("day_index"),
        "day_of_week",
        "hour",
        "views",
        "carts",
        "purchases",
        round_half_even(pct("purchases", "views"), 2).alias("purchases_per_100_views"),
    ).orderBy("day_index", "hour")


def purchases_by_hour(ev: DataFrame) -> DataFrame:
    """Purchase events per hour, ranked by count then hour."""
    counts = (
        ev.where(is_type(PURCHASE) & F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    w = Window.orderBy(F.desc("purchases"), "hour")
    return counts.withColumn("rank", F.row_number().over(w)).orderBy("rank")


def purchases_by_weekday(ev: DataFrame) -> DataFrame:
    """Seven rows, Monday first: purchases per weekday (NULL when none) and
    their mean over the weekdays that have any."""
    p = ev.where(is_type(PURCHASE))
    per_day = p.groupBy().agg(
        *[
            F.sum(F.when(F.col("day_of_week") == d, F.lit(1))).cast("long").alias(f"_d{i}")
            for i, d in enumerate(WEEKDAYS, start=1)
        ]
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("day_index"),
                    F.lit(d).alias("day_of_week"),
                    F.col(f"_d{i}").alias("purchases"),
                )
                for i, d in enumerate(WEEKDAYS, start=1)
            ]
        )
    )
    days = per_day.select(rows.alias("r")).select("r.*")
    return days.withColumn(
        "mean_purchases", F.avg("purchases").over(Window.partitionBy())
    ).orderBy("day_index")


def category_hour_profile(
    ev: DataFrame, top: int = TOP_CATEGORIES, categories: Sequence[str] = ()
) -> DataFrame:
    """For the ``top`` categories with most purchases (or the given
    ``categories``): purchases per hour as a share of the category's
    purchases (2 decimals)."""
    p = ev.where(
        is_type(PURCHASE) & F.col("category_main").isNotNull() & F.col("hour").isNotNull()
    )
    per_cat = p.groupBy("category_main").agg(F.count(F.lit(1)).alias("_n"))
    if categories:
        top_cats = per_cat.where(F.col("category_main").isin(*categories))
    else:
        # One row per category: a bounded table.
        w = Window.orderBy(F.desc("_n"), "category_main")
        top_cats = per_cat.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top)
    cells = p.groupBy("category_main", "hour").agg(F.count(F.lit(1)).alias("purchases"))
    return (
        cells.join(top_cats, "category_main")
        .select(
            "category_main",
            "hour",
            "purchases",
            round_half_even(pct("purchases", "_n"), 2).alias("pct"),
        )
        .orderBy("category_main", "hour")
    )


def category_peak_hours(
    ev: DataFrame, top: int = TOP_CATEGORIES, categories: Sequence[str] = ()
) -> DataFrame:
    """Each top category's hour with the highest share; earliest on ties."""
    prof = category_hour_profile(ev, top, categories)
    w = Window.partitionBy("category_main").orderBy(F.desc("pct"), "hour")
    return (
        prof.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("category_main", "hour", "pct")
        .orderBy("category_main")
    )


def decision_times(ev: DataFrame, by: Sequence[str] = (), unit: Sequence[str] = UNIT) -> DataFrame:
    """Per unit with a view and a purchase: first view, first purchase and the
    fractional minutes between them (negative when the purchase came first)."""
    cond = F.col("event_time").isNotNull()
    for k in unit:
        cond = cond & F.col(k).isNotNull()
    t = F.col("event_time")
    firsts = (
        ev.where(cond & (is_type(VIEW) | is_type(PURCHASE)))
        .groupBy(*by, *unit)
        .agg(
            F.min(F.when(is_type(VIEW), t)).alias("first_view"),
            F.min(F.when(is_type(PURCHASE), t)).alias("first_purchase"),
        )
        .where(F.col("first_view").isNotNull() & F.col("first_purchase").isNotNull())
    )
    return firsts.withColumn("minutes", minutes_between("first_view", "first_purchase"))


def times_from_summary(units: DataFrame) -> DataFrame:
    """Decision times out of a ``unit_summary`` table (same rows as
    ``decision_times``: units with a timed view and a timed purchase)."""
    return units.where(
        F.col("first_view").isNotNull() & F.col("first_purchase").isNotNull()
    ).withColumn("minutes", minutes_between("first_view", "first_purchase"))


def speed_from_times(times: DataFrame, by: Sequence[str] = (), median: DataFrame | None = None) -> DataFrame:
    """Decision speed over a table with a ``minutes`` column."""
    m = F.col("minutes")
    valid = m >= 0
    grouped = times.groupBy(*by) if by else times.groupBy()
    agg = grouped.agg(
        F.count(F.lit(1)).alias("n_units"),
        count_where(m < 0).alias("n_neg"),
        count_where(valid).alias("n_valid"),
        F.avg(F.when(valid, m)).alias("mean_minutes"),
        *[count_where(valid & (m < x)).alias(f"_b{x}") for x in DECISION_THRESHOLDS],
    )
    if median is None:
        median = exact_quantiles(
            times.where(valid), "minutes", {"median_minutes": 0.5}, by
        ).drop("n")
    out = join_on_groups(agg, median, by, "left")
    return out.select(
        *by,
        "n_units",
        "n_neg",
        "n_valid",
        "median_minutes",
        "mean_minutes",
        *[pct(f"_b{x}", "n_valid").alias(f"pct_below_{x}") for x in DECISION_THRESHOLDS],
    )


def decision_speed(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Median and mean decision minutes and the shares decided within 5, 10, 30
    and 60 minutes (strictly below), over non-negative times."""
    return speed_from_times(decision_times(ev, by), by)


def decision_time_buckets(ev: DataFrame, edges: Sequence[float] = DECISION_EDGES) -> DataFrame:
    """Non-negative decision times in left-closed buckets between ``edges``, the
    last one open-ended; empty buckets are kept."""
    return buckets_from_times(decision_times(ev), edges)


def buckets_from_times(times: DataFrame, edges: Sequence[float] = DECISION_EDGES) -> DataFrame:
    """``decision_time_buckets`` out of a table with a ``minutes`` column."""
    m = F.col("minutes")
    times = times.where(m >= 0)
    labels = [f"{edges[i]:g}-{edges[i + 1]:g}" for i in range(len(edges) - 1)] + [f"{edges[-1]:g}+"]
    counts = times.groupBy().agg(
        *[
            count_where(
                (m >= edges[i]) & ((m < edges[i + 1]) if i + 1 < len(edges) else F.lit(True))
            ).alias(f"_u{i}")
            for i in range(len(edges))
        ],
        F.count(F.lit(1)).alias("_all"),
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("ordinal"),
                    F.lit(label).alias("bucket"),
                    F.col(f"_u{i}").alias("units"),
                )
                for i, label in enumerate(labels)
            ]
        )
    )
    return (
        counts.select("_all", rows.alias("r"))
        .select("r.ordinal", "r.bucket", "r.units", round_half_even(pct("r.units", "_all"), 1).alias("pct"))
        .orderBy("ordinal")
    )
