"""Who comes back by themselves: first-time buyers per week, and abandoned carts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import (
    MONEY_TYPE,
    attach_scalars,
    count_where,
    is_type,
    money_sum,
    pct,
)
from basketlens.functions.quantiles import exact_quantiles
from basketlens.operators.abandonment import abandoned_units
from basketlens.operators.retention import occasions
from basketlens.schema import CART, PURCHASE, UNIT

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR


def _micros(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def _log_end(ev: DataFrame) -> DataFrame:
    return ev.agg(F.max("event_time").alias("log_end"))


def retention_cohorts(ev: DataFrame, days: int = 7) -> DataFrame:
    """How many buyers of each starting week come back in each period of ``days``
    after their first purchase.

    A period counts only buyers whose period ended before the log did, so late
    starters don't lower the rates.  ``cohort`` is the Monday of the first
    purchase.  ``revenue`` is all that these buyers spent in the period, the
    first purchase included."""
    length = days * _DAY
    visits = occasions(ev).where(F.col("t").isNotNull())
    firsts = attach_scalars(
        visits.groupBy("user_id").agg(F.min(F.struct("t", "user_session")).alias("first")), _log_end(ev)
    ).select(
        "user_id",
        "first",
        F.to_date(F.date_trunc("week", F.col("first.t"))).alias("cohort"),
        F.floor(_micros("first.t", "log_end") / length).cast("int").alias("observed"),
    )
    firsts = firsts.where(F.col("observed") > 0)
    period = lambda t: F.floor(_micros("first.t", t) / length).cast("int").alias("period")
    again = (
        visits.join(firsts, "user_id")
        .where(F.col("user_session") != F.col("first.user_session"))
        .select("cohort", "observed", "user_id", period("t"), F.lit(True).alias("again"), F.lit(None).cast("double").alias("price"))
    )
    spent = (
        ev.where(is_type(PURCHASE) & F.col("event_time").isNotNull())
        .join(firsts, "user_id")
        .select("cohort", "observed", "user_id", period("event_time"), F.lit(False).alias("again"), "price")
    )
    per_buyer = (
        again.unionByName(spent)
        .where((F.col("period") >= 0) & (F.col("period") < F.col("observed")))
        .groupBy("cohort", "period", "user_id")
        .agg(F.max("again").alias("again"), F.sum(F.col("price").cast(MONEY_TYPE)).alias("spent"))
    )
    active = per_buyer.groupBy("cohort", "period").agg(
        count_where(F.col("again")).alias("returned"), F.sum("spent").cast("double").alias("revenue")
    )
    buyers = (
        firsts.groupBy("cohort", "observed")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("cohort", "n", F.explode(F.sequence(F.lit(0), F.col("observed") - 1)).alias("period"))
        .groupBy("cohort", "period")
        .agg(F.sum("n").alias("buyers"))
    )
    returned = F.coalesce("returned", F.lit(0))
    return buyers.join(active, ["cohort", "period"], "left").select(
        "cohort",
        "period",
        "buyers",
        returned.alias("returned"),
        pct(returned, "buyers").alias("pct_returned"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    ).orderBy("cohort", "period")


def abandoned_cart_returns(ev: DataFrame, days: int = 7, carts: DataFrame | None = None) -> DataFrame:
    """Per main category, abandoned carts and how many their users bought within
    a day and within ``days`` after all, in whatever session.

    Only carts left at least ``days`` before the log ends count, so all had the
    same time.  A cart is left at its last cart event.  One purchase can return
    several carts.  ``carts`` may be the log's ``abandoned_units``, if they are at hand."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    at = _micros(epoch, "event_time")
    last = (
        ev.where(is_type(CART) & F.col("event_time").isNotNull())
        .groupBy(*UNIT)
        .agg(F.min(F.struct((-at).alias("before"), "user_id")).alias("last"))
        .select(*UNIT, (-F.col("last.before")).alias("at"), "last.user_id")
    )
    carts = abandoned_units(ev) if carts is None else carts
    carts = attach_scalars(carts.join(last, list(UNIT)), _log_end(ev).select(_micros(epoch, "log_end").alias("end")))
    carts = carts.where(F.col("at") <= F.col("end") - days * _DAY)
    bought = ev.where(is_type(PURCHASE) & F.col("event_time").isNotNull()).select("user_id", "product_id", at.alias("at"), at.alias("sale"))
    # Latest first, so that the next purchase is the smallest time seen so far.
    later = Window.partitionBy("user_id", "product_id").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    took = F.min("sale").over(later) - F.col("at")
    followed = (
        carts.select("user_id", "product_id", "at", "price", "category_main", F.lit(True).alias("cart"))
        .unionByName(bought, allowMissingColumns=True)
        .withColumn("took", took)
        .where("cart")
        .withColumn("hours", F.when(F.col("took") <= days * _DAY, F.col("took") / _HOUR))
        # Quantiles are joined by group, and a null joins nothing.
        .withColumn("group", F.coalesce(F.concat(F.lit("="), "category_main"), F.lit("")))
    )
    back = F.col("hours").isNotNull()
    totals = followed.groupBy("group").agg(
        F.first("category_main").alias("category_main"),
        F.count(F.lit(1)).alias("carts"),
        money_sum("price").alias("value"),
        count_where(F.col("hours") <= 24).alias("returned_1d"),
        count_where(back).alias(f"returned_{days}d"),
        money_sum(F.when(back, F.col("price"))).alias("returned_value"),
        pct(F.count("hours"), F.count(F.lit(1))).alias("pct_returned"),
    )
    median = exact_quantiles(followed, "hours", {"median_hours": 0.5}, ["group"]).drop("n")
    return totals.join(median, "group", "left").drop("group").orderBy("category_main")
