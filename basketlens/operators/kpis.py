"""The dashboard's headline figures, fixed and per filter set."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import join_on_groups, money_sum
from basketlens.operators.abandonment import abandoned_units_from_summary, stake_by_category
from basketlens.operators.filters import FILTER_KEY
from basketlens.operators.funnel import funnel_from_units
from basketlens.operators.retention import recurrence, repurchase_timing
from basketlens.operators.timing import speed_from_times, times_from_summary
from basketlens.operators.units import unit_summary

FOCUS_CATEGORY = "electronics"


def anchor_kpis(
    ev: DataFrame, category: str = FOCUS_CATEGORY, store: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Nine figures over the whole prepared log: abandonment, conversion,
    revenue at stake in the focus category (0 if absent) and in total, repeat
    shares of buyers and revenue, median decision minutes, median repurchase
    days and the same-category share.  One grouping by unit feeds the funnel,
    the abandoned carts and the decision times; ``store`` may keep it, or each
    of them groups the events again."""
    units = store(unit_summary(ev))
    abandoned = abandoned_units_from_summary(units)
    parts = [
        funnel_from_units(units).select(
            (F.lit(100.0) - F.col("cart_to_purchase")).alias("abandon_rate"), "conv_rate"
        ),
        stake_by_category(abandoned)
        .groupBy()
        .agg(
            F.coalesce(
                F.max(F.when(F.col("category_main") == category, F.col("revenue_at_stake"))),
                F.lit(0.0),
            ).alias("stake_focus")
        ),
        abandoned.groupBy().agg(money_sum("price").alias("stake_total")),
        recurrence(ev).select("pct_repeat", "pct_rev_repeat"),
        speed_from_times(times_from_summary(units)).select(
            F.col("median_minutes").alias("median_decision_minutes")
        ),
        repurchase_timing(ev).select(
            F.col("median_days").alias("median_repurchase_days"),
            F.col("same_pct").alias("same_category_pct"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = join_on_groups(out, p, ())
    return out.select(
        "abandon_rate",
        "conv_rate",
        "stake_focus",
        "stake_total",
        "pct_repeat",
        "pct_rev_repeat",
        "median_decision_minutes",
        "median_repurchase_days",
        "same_category_pct",
    )


def kpis_from_parts(
    matched: DataFrame, funnel: DataFrame, abandoned: DataFrame, recurrence: DataFrame, speed: DataFrame
) -> DataFrame:
    """The reactive figures of every filter set with events: ``matched`` events, abandonment,
    conversion, revenue at stake, repeat shares and median decision minutes, each
    as if the set's events were the whole log."""
    stake = abandoned.groupBy(FILTER_KEY).agg(money_sum("price").alias("_stake"))
    return (
        matched.join(stake, FILTER_KEY, "left")
        .join(funnel.select(FILTER_KEY, "conv_rate", "cart_to_purchase"), FILTER_KEY, "left")
        .join(recurrence.select(FILTER_KEY, "pct_repeat", "pct_rev_repeat"), FILTER_KEY, "left")
        .join(speed.select(FILTER_KEY, "median_minutes"), FILTER_KEY, "left")
        .select(
            FILTER_KEY,
            "matched_events",
            F.coalesce(F.col("_stake"), F.lit(0.0)).alias("stake_total"),
            (F.lit(100.0) - F.col("cart_to_purchase")).alias("abandon_rate"),
            "conv_rate",
            "pct_repeat",
            "pct_rev_repeat",
            F.col("median_minutes").alias("median_decision_minutes"),
        )
    )
