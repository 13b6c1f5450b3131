"""The full analysis job: profile the raw log, prepare it once, and store every
result table.

The prepared events are written once as a Parquet table partitioned by date and
read back, so every analysis starts from that stored table instead of
repeating the cleaning (and its shuffle) forty times, and a lost executor never
forces a recomputation from the raw log.  Tables that others build on (units, the
funnels, abandoned units, repurchase pairs) are stored first and read back, so
events are grouped by unit once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.histogram import equal_width_histogram
from basketlens.operators import (
    abandonment,
    brands,
    concentration,
    funnel,
    pricing,
    profile,
    retention,
    timing,
)
from basketlens.operators.prepare import prepare_events
from basketlens.operators.units import unit_summary
from basketlens.plans.jobs import read_prepared_table
from basketlens.sources.tables import read_shop_events, write_table
from basketlens.sources.workspace import materialize, new_run_folder


def analyses(
    raw: DataFrame,
    ev: DataFrame,
    category: str,
    min_units: int,
    min_carts: int,
    store: Callable[[str, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Every result table of the analysis, by name, but for those that others
    build on: these go through ``store``, which writes a table and reads it back."""
    units = store("unit_summary", unit_summary(ev))
    overall = store("global_funnel", funnel.funnel_from_units(units))
    by_category = store("category_funnel", funnel.category_funnel(ev, min_units))
    abandoned = store("abandoned_units", abandonment.abandoned_units_from_summary(units))
    prices = store("category_prices", pricing.category_prices(ev))
    pairs = store("repurchase_pairs", retention.repurchase_pairs(ev))
    times = timing.times_from_summary(units)
    groups = profile.row_groups(raw, materialize)
    m = F.col("minutes")
    return {
        "log_summary": profile.log_summary(raw),
        "event_type_mix": profile.event_type_mix(raw),
        "null_profile": profile.null_profile(raw),
        "duplicate_profile": profile.duplicate_profile(raw, groups),
        "quality_issues": profile.quality_issues(raw, groups),
        "cleaning_audit": profile.cleaning_audit(raw, groups),
        "cardinality_profile": profile.cardinality_profile(raw, ev),
        "describe_price": profile.describe_price(raw),
        "product_prices": pricing.product_prices(raw),
        "funnel_stage_shares": funnel.shares_from_funnel(overall),
        "closing_gap": funnel.gap_from_categories(by_category),
        "abandonment_summary": abandonment.abandonment_from_funnel(overall),
        "abandonment_by_category": abandonment.abandonment_from_categories(by_category),
        "revenue_at_stake": abandonment.stake_from_abandoned(abandoned),
        "revenue_at_stake_total": abandonment.total_from_abandoned(abandoned),
        "recovery_scenarios": abandonment.scenarios_from_abandoned(abandoned),
        "stake_top_n_and_rest": abandonment.top_from_abandoned(abandoned),
        "brand_mix": brands.brand_mix(ev, category, min_carts),
        "top_cart_brands": brands.top_cart_brands(ev, category, min_carts=min_carts, n=8),
        "brand_coverage": brands.brand_coverage(ev, category),
        "brand_revenue_at_stake": brands.brand_revenue_at_stake(ev, category, min_carts),
        "price_by_event_type": pricing.price_by_event_type(ev),
        "price_box_stats": pricing.price_box_stats(ev),
        "event_price_histogram": pricing.event_price_histogram(ev),
        "product_price_histogram": pricing.product_price_histogram(raw, bins=60),
        "price_vs_conversion": pricing.conversion_beside_prices(by_category, prices),
        "hourly_intensity": timing.hourly_intensity(ev),
        "peak_intensity_hour": timing.peak_intensity_hour(ev),
        "purchases_by_hour": timing.purchases_by_hour(ev),
        "purchases_by_weekday": timing.purchases_by_weekday(ev),
        "category_hour_profile": timing.category_hour_profile(ev),
        "category_peak_hours": timing.category_peak_hours(ev),
        "recurrence": retention.recurrence(ev),
        "occasion_distribution": retention.occasion_distribution(ev),
        "retention_upside": retention.retention_upside(ev),
        "repurchase_timing": retention.timing_from_pairs(pairs),
        "repurchase_days_histogram": equal_width_histogram(pairs.where(F.col("days") <= 30), "days", 30),
        "describe_decision_minutes": profile.describe_numeric(times.where(m >= 0), "minutes"),
        "decision_speed": timing.speed_from_times(times),
        "decision_time_buckets": timing.buckets_from_times(times),
        "decision_time_histogram": equal_width_histogram(times.where((m >= 0) & (m <= 60)), "minutes", 30),
        "revenue_pareto": concentration.revenue_pareto(ev),
        "pareto_thresholds": concentration.pareto_thresholds(ev),
        "category_revenue_share": concentration.category_revenue_share(ev),
    }


def run_notebook_analysis(
    spark: SparkSession,
    root: str,
    dest: str,
    category: str = "electronics",
    min_units: int = 500,
    min_carts: int = 100,
) -> DataFrame:
    """Run the whole analysis on ``<root>/shop_events.parquet`` and store each
    result table as Parquet under ``dest``.  Returns one row per stored table
    with its name, path and row count."""
    raw = read_shop_events(spark, root)
    prepared_path = os.path.join(dest, "prepared_events")
    ev = read_prepared_table(spark, write_table(prepare_events(raw, store=materialize), prepared_path, partition_by=("date",)))
    index = []

    def store(name: str, df: DataFrame) -> DataFrame:
        index.append((name, write_table(df, os.path.join(dest, name))))
        return spark.read.schema(df.schema).parquet(index[-1][1])

    for name, df in analyses(raw, ev, category, min_units, min_carts, store).items():
        index.append((name, write_table(df, os.path.join(dest, name))))
    tables = spark.createDataFrame(index, "table string, path string")
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name, path in index
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return tables.join(out, "table").orderBy("table")


def notebook_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The full analysis into a new folder under the shared checkpoint folder."""
    return run_notebook_analysis(spark, root, new_run_folder(spark, "notebook_analysis"))
