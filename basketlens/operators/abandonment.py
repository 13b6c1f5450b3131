"""Cart abandonment and the revenue sitting in abandoned carts.

An abandoned cart is a unit with a cart event and no purchase in the same
session; a purchase in another session does not rescue it.  Its value is the
median price over all of the unit's events, views included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import count_where, is_type, join_on_groups, money_sum, money_sum_or_null, pct, ratio
from basketlens.operators.funnel import category_funnel, global_funnel
from basketlens.operators.units import unit_summary
from basketlens.schema import CART, PURCHASE, REMOVE, UNIT

RECOVERY_RATES = (0.05, 0.10, 0.20)


def abandonment_summary(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Carts reached, bought and abandoned, and abandon_rate = 100 - cart_to_purchase."""
    return abandonment_from_funnel(global_funnel(ev, by), by)


def abandonment_from_funnel(funnel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``abandonment_summary`` out of a ``global_funnel`` table."""
    return funnel.select(
        *by,
        "reached_cart",
        "purchased",
        (F.col("reached_cart") - F.col("purchased")).alias("abandoned"),
        (F.lit(100.0) - F.col("cart_to_purchase")).alias("abandon_rate"),
    )


def abandonment_by_category(ev: DataFrame, min_units: int = 500, by: Sequence[str] = ()) -> DataFrame:
    """category_funnel plus abandoned units and abandon_rate, worst first."""
    return abandonment_from_categories(category_funnel(ev, min_units, by=by), by)


def abandonment_from_categories(categories: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``abandonment_by_category`` out of a ``category_funnel`` table."""
    return categories.withColumns(
        {
            "abandoned": F.col("reached_cart") - F.col("purchased"),
            "abandon_rate": F.lit(100.0) - F.col("cart_to_purchase"),
        }
    ).orderBy(*by, F.desc_nulls_last("abandon_rate"), "category_main")


def abandoned_units_from_summary(units: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Abandoned carts out of a ``unit_summary`` table."""
    return units.where(F.col("has_cart") & ~F.col("has_purchase")).select(
        *by, *UNIT, "price", "category_main"
    )


def abandoned_units(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every abandoned cart with the unit's median price and first category."""
    return abandoned_units_from_summary(unit_summary(ev, by), by)


def stake_by_category(abandoned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Abandoned units per non-null category: carts, exact revenue, avg ticket."""
    return (
        abandoned.where(F.col("category_main").isNotNull())
        .groupBy(*by, "category_main")
        .agg(F.count(F.lit(1)).alias("carts"), money_sum("price").alias("revenue_at_stake"))
        .withColumn("avg_ticket", ratio("revenue_at_stake", "carts"))
    )


def revenue_at_stake(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue in abandoned carts per main category, largest first."""
    return stake_from_abandoned(abandoned_units(ev, by), by)


def stake_from_abandoned(abandoned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``revenue_at_stake`` out of an ``abandoned_units`` table."""
    return stake_by_category(abandoned, by).orderBy(
        *by, F.desc("revenue_at_stake"), "category_main"
    )


def revenue_at_stake_total(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total abandoned-cart revenue, uncategorised carts included, beside the
    category with the most at stake."""
    return total_from_abandoned(abandoned_units(ev, by), by)


def total_from_abandoned(abandoned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``revenue_at_stake_total`` out of an ``abandoned_units`` table."""
    grouped = abandoned.groupBy(*by) if by else abandoned.groupBy()
    total = grouped.agg(
        F.count(F.lit(1)).alias("abandoned_units"), money_sum("price").alias("total_at_stake")
    )
    stake = stake_by_category(abandoned, by)
    w = Window.partitionBy(*by).orderBy(F.desc("revenue_at_stake"), "category_main")
    top = (
        stake.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(
            *by,
            F.col("category_main").alias("top_category"),
            F.col("carts").alias("top_carts"),
            F.col("revenue_at_stake").alias("top_at_stake"),
        )
    )
    out = join_on_groups(total, top, by, "left")
    return out.select(
        *by, "abandoned_units", "total_at_stake", "top_category", "top_carts", "top_at_stake"
    )


def recovery_scenarios(ev: DataFrame, rates: Sequence[float] = RECOVERY_RATES) -> DataFrame:
    """What recovering each rate of the top category's stake would be worth."""
    return scenarios_from_abandoned(abandoned_units(ev), rates)


def scenarios_from_abandoned(abandoned: DataFrame, rates: Sequence[float] = RECOVERY_RATES) -> DataFrame:
    """``recovery_scenarios`` out of an ``abandoned_units`` table."""
    stake = stake_by_category(abandoned)
    top = stake.orderBy(F.desc("revenue_at_stake"), "category_main").limit(1)
    rate = F.explode(F.array(*[F.lit(float(r)) for r in rates])).alias("rate")
    return (
        top.select(rate, "category_main", F.col("revenue_at_stake").alias("stake"))
        .withColumn("recovered", F.col("rate") * F.col("stake"))
        .orderBy("rate")
    )


def stake_top_n_and_rest(ev: DataFrame, n: int = 3) -> DataFrame:
    """The top ``n`` categories by revenue at stake, then one 'other' row for
    the remaining ones, with shares of the categorised total."""
    return top_from_abandoned(abandoned_units(ev), n)


def top_from_abandoned(abandoned: DataFrame, n: int = 3) -> DataFrame:
    """``stake_top_n_and_rest`` out of an ``abandoned_units`` table."""
    stake = stake_by_category(abandoned)
    w = Window.orderBy(F.desc("revenue_at_stake"), "category_main")
    # One row per category (a bounded set), so a whole-table window is cheap.
    ranked = stake.withColumn("_r", F.row_number().over(w))
    is_top = F.col("_r") <= n
    grouped = ranked.groupBy(
        F.when(is_top, F.col("_r")).otherwise(F.lit(n + 1)).cast("int").alias("rank"),
        F.when(is_top, F.col("category_main")).otherwise(F.lit("other")).alias("label"),
    ).agg(
        F.count(F.lit(1)).alias("n_categories"),
        F.sum("carts").alias("carts"),
        money_sum_or_null("revenue_at_stake").alias("revenue_at_stake"),
    )
    total = Window.partitionBy()
    return grouped.withColumn(
        "share_pct",
        F.try_divide(F.col("revenue_at_stake") * 100.0, F.sum("revenue_at_stake").over(total)),
    ).orderBy("rank")


def cart_removal_rate(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per main category: units that reached a cart event, how many of them
    also have a 'remove_from_cart' event in the session, how many of those were
    bought anyway, and the removal share.  Units are (session, product,
    category) as in the category funnel."""
    keys = [*by, *UNIT, "category_main"]
    cond = F.col("category_main").isNotNull()
    for k in UNIT:
        cond = cond & F.col(k).isNotNull()
    units = (
        ev.where(cond)
        .groupBy(*keys)
        .agg(
            F.bool_or(is_type(CART)).alias("_cart"),
            F.bool_or(is_type(REMOVE)).alias("_removed"),
            F.bool_or(is_type(PURCHASE)).alias("_bought"),
        )
        .where(F.col("_cart"))
    )
    out = units.groupBy(*by, "category_main").agg(
        F.count(F.lit(1)).alias("carted_units"),
        count_where(F.col("_removed")).alias("removed_units"),
        count_where(F.col("_removed") & F.col("_bought")).alias("removed_then_bought"),
    )
    return out.withColumn("removal_pct", pct("removed_units", "carted_units")).orderBy(
        *by, F.desc("removal_pct"), "category_main"
    )
