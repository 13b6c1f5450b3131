"""Brands within one focus category, and the dashboard's filter option lists.

Units are formed after keeping only the focus category's events, so a unit's
brand and price come from those events alone.  A unit's brand is the non-null
brand of its earliest event that has one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import count_where, first_non_null_by_time, pct, round_half_even
from basketlens.operators.units import flag_aggregates
from basketlens.schema import UNIT

FOCUS_CATEGORY = "electronics"


def carted_brand_units(ev: DataFrame, category: str = FOCUS_CATEGORY, by: Sequence[str] = ()) -> DataFrame:
    """Units of ``category`` that reached the cart (cart or purchase), with the
    unit's brand and median price."""
    cond = F.col("category_main").eqNullSafe(F.lit(category))
    for k in UNIT:
        cond = cond & F.col(k).isNotNull()
    units = (
        ev.where(cond)
        .groupBy(*by, *UNIT)
        .agg(
            *flag_aggregates(),
            first_non_null_by_time("brand").alias("brand"),
            F.median("price").alias("price"),
        )
    )
    return units.where(F.col("has_cart") | F.col("has_purchase"))


def brand_mix(
    ev: DataFrame, category: str = FOCUS_CATEGORY, min_carts: int = 100, by: Sequence[str] = ()
) -> DataFrame:
    """Per brand of the focus category: carts, purchases, median ticket,
    abandoned carts and abandon rate (1 decimal), for brands with at least
    ``min_carts`` carts; most abandoned first."""
    units = carted_brand_units(ev, category, by)
    out = (
        units.where(F.col("brand").isNotNull())
        .groupBy(*by, "brand")
        .agg(
            F.count(F.lit(1)).alias("carts"),
            count_where(F.col("has_purchase")).alias("purchased"),
            F.median("price").alias("median_ticket"),
        )
        .where(F.col("carts") >= min_carts)
        .withColumn("abandoned", F.col("carts") - F.col("purchased"))
        .withColumn("abandon_rate", round_half_even(pct("abandoned", "carts"), 1))
        .select(*by, "brand", "carts", "purchased", "median_ticket", "abandoned", "abandon_rate")
    )
    return out.orderBy(*by, F.desc("abandoned"), "brand")


def brand_coverage(ev: DataFrame, category: str = FOCUS_CATEGORY) -> DataFrame:
    """Carted units of the focus category and how many carry no brand."""
    units = carted_brand_units(ev, category)
    return units.groupBy().agg(
        F.count(F.lit(1)).alias("carted_units"),
        count_where(F.col("brand").isNull()).alias("no_brand_units"),
    ).select(
        F.lit(category).alias("category"),
        "carted_units",
        "no_brand_units",
        pct("no_brand_units", "carted_units").alias("pct_no_brand"),
    )


def top_cart_brands(
    ev: DataFrame,
    category: str = FOCUS_CATEGORY,
    min_carts: int = 100,
    n: int = 8,
    order_by: str = "carts",
) -> DataFrame:
    """The ``n`` brands of ``brand_mix`` with the highest ``order_by`` (carts
    for the dashboard chart, abandoned for the notebook's table), ranked."""
    bm = brand_mix(ev, category, min_carts)
    # Spark keeps only the top n of each partition before the final ranking.
    w = Window.orderBy(F.desc(order_by), "brand")
    return (
        bm.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("rank", "brand", "carts", "purchased", "median_ticket", "abandoned", "abandon_rate")
        .orderBy("rank")
    )


def brand_revenue_at_stake(
    ev: DataFrame, category: str = FOCUS_CATEGORY, min_carts: int = 100
) -> DataFrame:
    """Approximate abandoned value per brand: abandoned carts * median ticket."""
    bm = brand_mix(ev, category, min_carts)
    return bm.select(
        "brand",
        "abandoned",
        "median_ticket",
        (F.col("abandoned") * F.col("median_ticket")).alias("value_at_stake"),
    ).orderBy(F.desc("value_at_stake"), "brand")


def category_options(ev: DataFrame) -> DataFrame:
    """Distinct non-null main categories, sorted."""
    return (
        ev.select("category_main")
        .where(F.col("category_main").isNotNull())
        .distinct()
        .orderBy("category_main")
    )


def top_brands_by_events(ev: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` brands with most events of any type, ranked."""
    counts = (
        ev.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    # Spark keeps only the top n of each partition before the final sort.
    w = Window.orderBy(F.desc("events"), "brand")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("rank", "brand", "events")
        .orderBy("rank")
    )
