"""Profiling the raw log before cleaning: size, mix, missing values,
duplicates, cardinalities, distributions and what cleaning removes.

Duplicate-based figures share one grouping of the raw rows by all nine columns
(time text parsed first, so copies that differ only in its layout are copies);
each group carries its multiplicity, so every count is a weighted sum over it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import count_where, is_type, join_on_groups, parse_event_time, pct, round_half_even
from basketlens.functions.quantiles import exact_quantiles
from basketlens.operators.prepare import normalize_time, split_repeated
from basketlens.schema import PURCHASE, RAW_COLUMNS

LOW_COMPLETENESS = 90.0


def log_summary(raw: DataFrame) -> DataFrame:
    """Rows, columns, distinct users and sessions, purchase events and the span
    of readable times."""
    t = parse_event_time("event_time")
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("user_session").alias("sessions"),
        count_where(is_type(PURCHASE)).alias("purchase_events"),
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"),
    ).select(
        "rows",
        F.lit(len(RAW_COLUMNS)).alias("columns"),
        "users",
        "sessions",
        "purchase_events",
        "first_time",
        "last_time",
    )


def event_type_mix(raw: DataFrame) -> DataFrame:
    """Rows per event type as stored (NULL is its own row), with shares."""
    counts = raw.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    # A handful of event types: a whole-table window is cheap.
    total = F.sum("events").over(Window.partitionBy())
    return counts.select("event_type", "events", pct("events", total).alias("pct")).orderBy(
        F.desc("events"), F.asc_nulls_first("event_type")
    )


def null_profile(raw: DataFrame) -> DataFrame:
    """Missing values per column (NaN prices and unreadable times count as
    missing), with completeness and a flag below 90%."""
    d = normalize_time(raw)

    def missing(c: str):
        cond = F.col(c).isNull()
        if c == "price":
            cond = cond | F.isnan(F.col(c))
        return count_where(cond).alias(c)

    counts = d.agg(F.count(F.lit(1)).alias("_rows"), *[missing(c) for c in RAW_COLUMNS])
    long = counts.unpivot("_rows", list(RAW_COLUMNS), "column_name", "nulls")
    null_pct = round_half_even(pct("nulls", "_rows"), 2)
    return long.select(
        "column_name",
        F.col("nulls").cast("long").alias("nulls"),
        null_pct.alias("null_pct"),
        (F.lit(100.0) - null_pct).alias("completeness_pct"),
        ((F.lit(100.0) - null_pct) < LOW_COMPLETENESS).alias("low_completeness"),
    )


def row_groups(raw: DataFrame, store: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Raw rows grouped by all nine columns (after time parsing) with their
    multiplicity ``copies``.

    With ``store``, which keeps a small table, only rows that may be copies are
    grouped (see ``split_repeated``)."""
    rows = normalize_time(raw).select(*RAW_COLUMNS)
    grouped = lambda d: d.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    if store is None:
        return grouped(rows)
    once, repeated = split_repeated(rows, store)
    return once.withColumn("copies", F.lit(1).cast("long")).unionByName(grouped(repeated))


def duplicate_profile(raw: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Surplus copies of identical rows; the first copy is not counted.

    ``groups`` may be the log's ``row_groups``, if they are at hand."""
    g = row_groups(raw) if groups is None else groups
    agg = g.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("duplicates"),
    )
    return agg.select("rows", "duplicates", pct("duplicates", "rows").alias("dup_pct"))


def quality_issues(raw: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Four data-quality problems before cleaning, counted separately.

    ``groups`` may be the log's ``row_groups``, if they are at hand."""
    g = row_groups(raw) if groups is None else groups
    c = F.col("copies")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, c)), F.lit(0)).cast("long")

    agg = g.agg(
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias("_rows"),
        weighted(F.col("category_code").isNull()).alias("category_code_null"),
        weighted(F.col("brand").isNull()).alias("brand_null"),
        F.coalesce(F.sum(c - 1), F.lit(0)).cast("long").alias("duplicate"),
        weighted(F.col("price") == 0).alias("zero_price"),
    )
    issues = ["category_code_null", "brand_null", "duplicate", "zero_price"]
    long = agg.unpivot("_rows", issues, "issue", "rows")
    return long.select("issue", "rows", pct("rows", "_rows").alias("pct"))


def cleaning_audit(raw: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Rows before, duplicates, zero prices after de-duplication, rows after,
    and rows and percent lost.  Negative, NaN and NULL prices show only in the
    rows lost.

    ``groups`` may be the log's ``row_groups``, if they are at hand."""
    g = row_groups(raw) if groups is None else groups
    p = F.col("price")
    agg = g.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("duplicates"),
        count_where(p == 0).alias("zero_prices"),
        count_where((p > 0) & ~F.isnan(p)).alias("rows_after"),
    )
    lost = F.col("rows_before") - F.col("rows_after")
    return agg.select(
        "rows_before",
        "duplicates",
        "zero_prices",
        "rows_after",
        lost.alias("rows_lost"),
        pct(lost, "rows_before").alias("pct_lost"),
    )


def cardinality_profile(raw: DataFrame, prepared: DataFrame) -> DataFrame:
    """Exact distinct non-null values of the categorical raw columns and of the
    derived prepared columns."""
    raw_cols = ["event_type", "brand", "category_code"]
    prep_cols = ["hour", "day_of_week", "date", "category_main"]
    r = raw.agg(*[F.count_distinct(c).alias(c) for c in raw_cols]).unpivot(
        [], raw_cols, "column_name", "distinct_values"
    )
    p = prepared.agg(*[F.count_distinct(c).alias(c) for c in prep_cols]).unpivot(
        [], prep_cols, "column_name", "distinct_values"
    )
    return r.withColumn("source", F.lit("raw")).unionByName(
        p.withColumn("source", F.lit("prepared"))
    ).select("column_name", "source", "distinct_values")


def describe_numeric(values: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum, exact quartiles and
    maximum of the non-null values of ``column``."""
    v = values.select(F.col(column).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    basic = v.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("_x").alias("mean"),
        F.stddev_samp("_x").alias("std"),
        F.min("_x").alias("min"),
        F.max("_x").alias("max"),
    )
    q = exact_quantiles(v, "_x", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).drop("n")
    return join_on_groups(basic, q, (), "left").select(
        "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def describe_price(raw: DataFrame) -> DataFrame:
    """Summary statistics of raw event prices (NULL and NaN left out)."""
    p = F.col("price")
    return describe_numeric(raw.where(p.isNotNull() & ~F.isnan(p)), "price")
