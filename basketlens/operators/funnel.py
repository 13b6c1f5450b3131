"""Conversion funnels counted in units.

``reached_cart`` is cart OR purchase, in any order, because a purchase implies
a cart.  Rates divide by all units, viewed or not, and are NULL when their
denominator is 0.  Every operator accepts ``by``: extra leading grouping
columns, so the same funnel can be computed per filter set in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import count_where, first_non_null_by_time, pct
from basketlens.operators.units import flag_aggregates, unit_flags
from basketlens.schema import UNIT

FUNNEL_COLUMNS = (
    "n_units",
    "reached_view",
    "reached_cart",
    "reached_purchase",
    "view_only",
    "cart_only",
    "purchased",
    "cart_rate",
    "conv_rate",
    "cart_to_purchase",
)


def funnel_from_units(units: DataFrame, by: Sequence[str] = (), times: str | None = None) -> DataFrame:
    """Funnel counts and rates over a unit table with the three flags.  Where a
    row stands for several equal units, ``times`` names their number."""
    v, c, p = F.col("has_view"), F.col("has_cart"), F.col("has_purchase")
    grouped = units.groupBy(*by) if by else units.groupBy()
    counts = grouped.agg(
        count_where(F.lit(True), times).alias("n_units"),
        count_where(v, times).alias("reached_view"),
        count_where(c | p, times).alias("reached_cart"),
        count_where(p, times).alias("reached_purchase"),
        count_where(v & ~c & ~p, times).alias("view_only"),
        count_where(c & ~p, times).alias("cart_only"),
    )
    return counts.select(
        *by,
        "n_units",
        "reached_view",
        "reached_cart",
        "reached_purchase",
        "view_only",
        "cart_only",
        F.col("reached_purchase").alias("purchased"),
        pct("reached_cart", "n_units").alias("cart_rate"),
        pct("reached_purchase", "n_units").alias("conv_rate"),
        pct("reached_purchase", "reached_cart").alias("cart_to_purchase"),
    )


def global_funnel(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The overall unit funnel: one row (per ``by`` group)."""
    return funnel_from_units(unit_flags(ev, by), by)


def funnel_stage_shares(ev: DataFrame) -> DataFrame:
    """The funnel as chart rows: the cumulative stages (all, reached_cart,
    purchased) and the split by deepest stage (view_only, cart_only,
    purchased), each with its share of all units."""
    return shares_from_funnel(global_funnel(ev))


def shares_from_funnel(funnel: DataFrame) -> DataFrame:
    """``funnel_stage_shares`` out of a ``global_funnel`` table."""
    stages = [
        ("cumulative", "all", "n_units"),
        ("cumulative", "reached_cart", "reached_cart"),
        ("cumulative", "purchased", "purchased"),
        ("deepest", "view_only", "view_only"),
        ("deepest", "cart_only", "cart_only"),
        ("deepest", "purchased", "purchased"),
    ]
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(k).alias("kind"), F.lit(s).alias("stage"), F.col(c).alias("units"))
                for k, s, c in stages
            ]
        )
    )
    return (
        funnel.select("n_units", rows.alias("r"))
        .select("r.kind", "r.stage", "r.units", pct("r.units", "n_units").alias("pct"))
    )


def category_funnel(
    ev: DataFrame,
    min_units: int = 500,
    category_col: str = "category_main",
    by: Sequence[str] = (),
) -> DataFrame:
    """The unit funnel per category, for categories with at least ``min_units``
    units, ordered by conversion.  Units are (session, product, category), so a
    unit seen under two categories counts in both."""
    keys = [*by, *UNIT, category_col]
    cond = F.col(category_col).isNotNull()
    for k in UNIT:
        cond = cond & F.col(k).isNotNull()
    units = ev.where(cond).groupBy(*keys).agg(*flag_aggregates())
    return categories_from_units(units, min_units, category_col, by)


def categories_from_units(
    units: DataFrame,
    min_units: int = 500,
    category_col: str = "category_main",
    by: Sequence[str] = (),
    times: str | None = None,
) -> DataFrame:
    """``category_funnel`` out of a unit table with category and flags.  Where a
    row stands for several equal units, ``times`` names their number."""
    c, p = F.col("has_cart"), F.col("has_purchase")
    out = (
        units.groupBy(*by, category_col)
        .agg(
            count_where(F.lit(True), times).alias("units"),
            count_where(c | p, times).alias("reached_cart"),
            count_where(p, times).alias("purchased"),
        )
        .where(F.col("units") >= min_units)
        .select(
            *by,
            category_col,
            "units",
            "reached_cart",
            "purchased",
            pct("reached_cart", "units").alias("cart_rate"),
            pct("purchased", "units").alias("conv_rate"),
            pct("purchased", "reached_cart").alias("cart_to_purchase"),
        )
    )
    return out.orderBy(*by, F.desc("conv_rate"), F.asc(category_col))


def closing_gap(
    ev: DataFrame,
    min_units: int = 500,
    by: Sequence[str] = (),
    categories: Sequence[str] = (),
) -> DataFrame:
    """Per category: cart_rate - conv_rate in points, beside the median
    conversion of all kept categories (each category weighing once).
    ``categories``, when given, limits the rows shown; the median still covers
    every kept category."""
    return gap_from_categories(category_funnel(ev, min_units, by=by), by, categories)


def gap_from_categories(funnel: DataFrame, by: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """``closing_gap`` out of a ``category_funnel`` table."""
    # At most one row per category: a whole-group window is cheap here.
    all_rows = Window.partitionBy(*by)
    out = funnel.select(
        *by,
        "category_main",
        "cart_rate",
        "conv_rate",
        (F.col("cart_rate") - F.col("conv_rate")).alias("gap_points"),
        F.median("conv_rate").over(all_rows).alias("median_conv_rate"),
    )
    if categories:
        out = out.where(F.col("category_main").isin(*categories))
    return out.orderBy(*by, F.desc("gap_points"), "category_main")


def brand_funnel(ev: DataFrame, min_units: int = 500) -> DataFrame:
    """The unit funnel per brand within each main category, for brands with at
    least ``min_units`` units there.

    A unit's brand is that of its earliest event with one, so its events
    lacking the brand still count."""
    keys = [*UNIT, "category_main"]
    units = ev.dropna(subset=keys).groupBy(*keys).agg(*flag_aggregates(), first_non_null_by_time("brand").alias("brand"))
    funnel = funnel_from_units(units.where("brand is not null"), ["category_main", "brand"])
    return (
        funnel.where(F.col("n_units") >= min_units)
        .select(
            "category_main",
            "brand",
            F.col("n_units").alias("units"),
            "reached_cart",
            "purchased",
            "cart_rate",
            "conv_rate",
            "cart_to_purchase",
        )
        .orderBy("category_main", F.desc("conv_rate"), "brand")
    )
