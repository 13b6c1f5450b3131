"""Buyers, recurrence and repurchase timing.

An occasion is a session with at least one purchase: three items bought in one
session are one occasion.  Purchases without a session count in a buyer's items
and revenue but in no occasion, so such a buyer is in neither segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import (
    MONEY_TYPE,
    count_where,
    days_between,
    is_type,
    join_on_groups,
    money_sum,
    pct,
    ratio,
)
from basketlens.functions.quantiles import exact_quantiles
from basketlens.schema import PURCHASE

UPSIDE_RATE = 0.05


def purchases(ev: DataFrame) -> DataFrame:
    return ev.where(is_type(PURCHASE))


def buyer_stats(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per buyer: occasions (distinct sessions with a purchase), items and exact revenue."""
    return (
        purchases(ev)
        .groupBy(*by, "user_id")
        .agg(
            F.count_distinct("user_session").alias("occasions"),
            F.count(F.lit(1)).alias("items"),
            money_sum("price").alias("revenue"),
        )
    )


def _recurrence(stats: DataFrame, class_col: str, by: Sequence[str]) -> DataFrame:
    one = F.col(class_col) == 1
    many = F.col(class_col) >= 2
    grouped = stats.groupBy(*by) if by else stats.groupBy()
    agg = grouped.agg(
        count_where(one).alias("one_time"),
        count_where(many).alias("repeat"),
        money_sum(F.when(one, F.col("revenue"))).alias("rev_one_time"),
        money_sum(F.when(many, F.col("revenue"))).alias("rev_repeat"),
        money_sum("revenue").alias("rev_total"),
    )
    n_buyers = F.col("one_time") + F.col("repeat")
    return agg.select(
        *by,
        "one_time",
        "repeat",
        n_buyers.alias("n_buyers"),
        "rev_one_time",
        "rev_repeat",
        "rev_total",
        pct("repeat", n_buyers).alias("pct_repeat"),
        pct("rev_repeat", "rev_total").alias("pct_rev_repeat"),
        ratio("rev_one_time", "one_time").alias("ticket_one_time"),
        ratio("rev_repeat", "repeat").alias("ticket_repeat"),
    )


def recurrence(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One-time against repeat buyers (by occasions) and the revenue each brings."""
    return _recurrence(buyer_stats(ev, by), "occasions", by)


def item_recurrence(ev: DataFrame) -> DataFrame:
    """The older definition: buyers classed by purchase events instead of occasions."""
    return _recurrence(buyer_stats(ev), "items", ())


def buyer_segments(ev: DataFrame) -> DataFrame:
    """'repeat' (2+ occasions) or 'one_time' (1 occasion) per buyer."""
    return (
        buyer_stats(ev)
        .where(F.col("occasions") >= 1)
        .select(
            "user_id",
            F.when(F.col("occasions") >= 2, F.lit("repeat")).otherwise(F.lit("one_time")).alias("segment"),
        )
    )


def occasion_distribution(ev: DataFrame) -> DataFrame:
    """Buyers per number of purchase occasions."""
    return (
        buyer_stats(ev)
        .groupBy("occasions")
        .agg(F.count(F.lit(1)).alias("buyers"))
        .orderBy("occasions")
    )


def retention_upside(ev: DataFrame, rate: float = UPSIDE_RATE) -> DataFrame:
    """Revenue gained if ``rate`` of one-time buyers spent like repeat buyers."""
    r = recurrence(ev)
    gap = F.col("ticket_repeat") - F.col("ticket_one_time")
    return r.select(
        F.lit(float(rate)).alias("rate"),
        "ticket_one_time",
        "ticket_repeat",
        gap.alias("gap"),
        ratio("ticket_repeat", "ticket_one_time").alias("ticket_ratio"),
        "one_time",
        (F.lit(float(rate)) * F.col("one_time") * gap).alias("upside"),
    )


def occasions(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each buyer's purchase occasions: first purchase time and most bought
    category (ties to the alphabetically first)."""
    return (
        purchases(ev)
        .where(F.col("user_session").isNotNull())
        .groupBy(*by, "user_id", "user_session")
        .agg(
            F.min("event_time").alias("t"),
            F.mode("category_main", deterministic=True).alias("category"),
        )
    )


def purchase_occasions(ev: DataFrame, by: Sequence[str] = (), max_rank: int | None = None) -> DataFrame:
    """Each buyer's purchase occasions in time order, with their 1-based rank.

    ``max_rank`` keeps only the first occasions of each buyer; Spark then trims
    every buyer to that many rows before the shuffle, so a buyer with very
    many occasions does not load one task.
    """
    w = Window.partitionBy(*by, "user_id").orderBy(F.asc_nulls_last("t"), "user_session")
    ranked = occasions(ev, by).withColumn("rank", F.row_number().over(w))
    if max_rank is not None:
        ranked = ranked.where(F.col("rank") <= max_rank)
    return ranked.select(*by, "user_id", "user_session", "t", "category", "rank")


def repurchase_pairs(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First and second occasion of every repeat buyer and the days between them."""
    occ = purchase_occasions(ev, by, max_rank=2)
    first, second = F.col("rank") == 1, F.col("rank") == 2
    pairs = (
        occ.groupBy(*by, "user_id")
        .agg(
            F.max(F.when(first, F.col("t"))).alias("t_1"),
            F.max(F.when(first, F.col("category"))).alias("category_1"),
            F.max(F.when(second, F.col("t"))).alias("t_2"),
            F.max(F.when(second, F.col("category"))).alias("category_2"),
            count_where(second).alias("_has_second"),
        )
        .where(F.col("_has_second") > 0)
    )
    return pairs.select(
        *by, "user_id", "t_1", "category_1", "t_2", "category_2", days_between("t_1", "t_2").alias("days")
    )


def timing_from_pairs(pairs: DataFrame, by: Sequence[str] = (), median: DataFrame | None = None) -> DataFrame:
    """Repurchase timing over a pair table.  ``median`` may supply a
    per-group ``median_days`` computed another way."""
    d = F.col("days")
    both = F.col("category_1").isNotNull() & F.col("category_2").isNotNull()
    grouped = pairs.groupBy(*by) if by else pairs.groupBy()
    agg = grouped.agg(
        F.count(F.lit(1)).alias("n_recurrent"),
        F.avg(d).alias("mean_days"),
        F.count(d).alias("_n_days"),
        count_where(d <= 1).alias("_d1"),
        count_where(d <= 7).alias("_d7"),
        count_where(d <= 14).alias("_d14"),
        count_where(both).alias("n_cat_pairs"),
        count_where(both & (F.col("category_1") == F.col("category_2"))).alias("_same"),
    )
    if median is None:
        median = exact_quantiles(pairs, "days", {"median_days": 0.5}, by).drop("n")
    out = join_on_groups(agg, median, by, "left")
    same = pct("_same", "n_cat_pairs")
    return out.select(
        *by,
        "n_recurrent",
        "median_days",
        "mean_days",
        pct("_d1", "_n_days").alias("pct_within_1d"),
        pct("_d7", "_n_days").alias("pct_within_7d"),
        pct("_d14", "_n_days").alias("pct_within_14d"),
        "n_cat_pairs",
        same.alias("same_pct"),
        (F.lit(100.0) - same).alias("cross_pct"),
    )


def repurchase_timing(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """How soon repeat buyers buy again and how often in the same category."""
    return timing_from_pairs(repurchase_pairs(ev, by), by)


def daily_sales_trend(ev: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue of every calendar day from the first sale to the
    last, with the part of first-time buyers and a seven-day average of revenue."""
    per_buyer = (
        purchases(ev)
        .where("date is not null")
        .groupBy("date", "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast(MONEY_TYPE)).alias("spent"))
        .withColumn("new", F.col("date") == F.min("date").over(Window.partitionBy("user_id")))
    )
    days = per_buyer.groupBy("date").agg(
        F.sum("n").alias("purchases"),
        F.count(F.lit(1)).alias("buyers"),
        count_where(F.col("new")).alias("new_buyers"),
        F.sum("spent").alias("revenue"),
        F.sum(F.when(F.col("new"), F.col("spent"))).alias("new_revenue"),
    )
    calendar = days.agg(F.min("date").alias("first"), F.max("date").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("date")
    )
    # One row per calendar day, so a window over all of them is small.
    week = Window.orderBy("date").rowsBetween(-6, 0)
    filled = lambda c: F.coalesce(c, F.lit(0))
    money = lambda c: filled(c).cast("double").alias(c)
    return (
        calendar.join(days, "date", "left")
        .withColumn("revenue_7d", F.sum(filled("revenue")).over(week).cast("double") / F.count(F.lit(1)).over(week))
        .select(
            "date",
            *[filled(c).alias(c) for c in ("purchases", "buyers", "new_buyers")],
            money("revenue"),
            money("new_revenue"),
            "revenue_7d",
        )
        .orderBy("date")
    )
