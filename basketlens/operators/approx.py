"""Approximate variants for a quick look at a very large log.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and global
medians use Spark's mergeable quantile sketch (``percentile_approx``), so each
figure costs one pass with a small fixed-size buffer per group instead of a
shuffle of distinct values.  Everything else stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import count_where, is_type, join_on_groups, parse_event_time
from basketlens.operators.pricing import product_medians
from basketlens.operators.retention import repurchase_pairs, timing_from_pairs
from basketlens.operators.timing import decision_times, speed_from_times
from basketlens.schema import PURCHASE

# Relative standard deviation of the distinct-count sketch (2%).
DISTINCT_RSD = 0.02
# Rank error of the quantile sketch is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def _median(value: str) -> Column:
    """Mean of the two middle values; the sketch gives the lower one, and of the
    negated values the upper one."""
    lower = F.percentile_approx(F.col(value).cast("double"), 0.5, QUANTILE_ACCURACY)
    upper = -F.percentile_approx(-F.col(value).cast("double"), 0.5, QUANTILE_ACCURACY)
    return (lower + upper) / 2


def _approx_median(df: DataFrame, value: str, name: str) -> DataFrame:
    return df.agg(_median(value).alias(name))


def approx_log_summary(raw: DataFrame) -> DataFrame:
    """log_summary with approximate distinct users and sessions."""
    t = parse_event_time("event_time")
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users"),
        F.approx_count_distinct("user_session", DISTINCT_RSD).alias("sessions"),
        count_where(is_type(PURCHASE)).alias("purchase_events"),
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"),
    )


def approx_cardinality_profile(raw: DataFrame, prepared: DataFrame) -> DataFrame:
    """cardinality_profile with approximate distinct counts, one pass per table."""
    raw_cols = ["event_type", "brand", "category_code"]
    prep_cols = ["hour", "day_of_week", "date", "category_main"]
    r = raw.agg(*[F.approx_count_distinct(c, DISTINCT_RSD).alias(c) for c in raw_cols]).unpivot(
        [], raw_cols, "column_name", "distinct_values"
    )
    p = prepared.agg(
        *[F.approx_count_distinct(c, DISTINCT_RSD).alias(c) for c in prep_cols]
    ).unpivot([], prep_cols, "column_name", "distinct_values")
    return r.withColumn("source", F.lit("raw")).unionByName(
        p.withColumn("source", F.lit("prepared"))
    ).select("column_name", "source", "distinct_values")


def approx_decision_speed(ev: DataFrame) -> DataFrame:
    """decision_speed with an approximate median."""
    times = decision_times(ev)
    med = _approx_median(times.where(F.col("minutes") >= 0), "minutes", "median_minutes")
    return speed_from_times(times, median=med)


def approx_repurchase_timing(ev: DataFrame) -> DataFrame:
    """repurchase_timing with an approximate median."""
    pairs = repurchase_pairs(ev)
    med = _approx_median(pairs, "days", "median_days")
    return timing_from_pairs(pairs, median=med)


def approx_product_prices(raw: DataFrame) -> DataFrame:
    """product_prices with an approximate median of the product medians.

    Each product's own median stays exact: its buffer holds only that
    product's distinct prices, and an interpolated median is needed when a
    product has just two prices.
    """
    p = F.col("price")
    per_product = product_medians(raw.where(p.isNotNull() & ~F.isnan(p)))
    overall = per_product.agg(
        F.count(F.lit(1)).alias("n_products"),
        _median("price").alias("median_of_medians"),
    )
    return join_on_groups(per_product, overall, ()).select(
        "product_id", "price", "n_products", "median_of_medians"
    )
