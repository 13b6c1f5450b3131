"""Older metric definitions, kept to compare against the unit-based ones.

They count events instead of units (repeated views inflate the denominator),
sessions instead of units for abandonment, purchase events instead of
occasions for recurrence, and a session's first view instead of the product's
for decision speed.  ``sampling_comparison`` sets both generations of
definitions side by side on a user sample, an event sample and the full log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import count_where, is_type, pct
from basketlens.operators.abandonment import abandonment_from_funnel
from basketlens.operators.funnel import funnel_from_units
from basketlens.operators.prepare import prepare_events
from basketlens.operators.retention import _recurrence, buyer_stats, recurrence
from basketlens.operators.sampling import event_sample, sample_users
from basketlens.operators.timing import decision_times, speed_from_times, times_from_summary
from basketlens.operators.units import unit_summary
from basketlens.schema import CART, PURCHASE, UNIT, VIEW


def event_ratio_funnel(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cart and purchase events per 100 view events, overall (scope 'all') and
    per main category (scope 'category')."""
    counts = [
        count_where(is_type(VIEW)).alias("views"),
        count_where(is_type(CART)).alias("carts"),
        count_where(is_type(PURCHASE)).alias("purchases"),
    ]
    overall = (ev.groupBy(*by) if by else ev.groupBy()).agg(*counts).select(
        *by, F.lit("all").alias("scope"), F.lit(None).cast("string").alias("category_main"), "views", "carts", "purchases"
    )
    per_cat = (
        ev.where(F.col("category_main").isNotNull())
        .groupBy(*by, "category_main")
        .agg(*counts)
        .select(*by, F.lit("category").alias("scope"), "category_main", "views", "carts", "purchases")
    )
    return (
        overall.unionByName(per_cat)
        .withColumn("cart_ratio", pct("carts", "views"))
        .withColumn("purchase_ratio", pct("purchases", "views"))
        .orderBy(*by, "scope", "category_main")
    )


def session_abandonment(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sessions with a cart but no purchase, as a share of sessions with a cart."""
    sessions = (
        ev.where(F.col("user_session").isNotNull())
        .groupBy(*by, "user_session")
        .agg(
            F.bool_or(is_type(CART)).alias("_cart"),
            F.bool_or(is_type(PURCHASE)).alias("_purchase"),
        )
    )
    agg = (sessions.groupBy(*by) if by else sessions.groupBy()).agg(
        count_where(F.col("_cart")).alias("cart_sessions"),
        count_where(F.col("_cart") & ~F.col("_purchase")).alias("abandoned_sessions"),
    )
    return agg.withColumn("abandon_pct", pct("abandoned_sessions", "cart_sessions"))


def session_decision_speed(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Decision speed from a session's first view to its first purchase,
    whatever the products."""
    times = decision_times(ev, by, unit=("user_session",))
    return speed_from_times(times, by).withColumnRenamed("n_units", "n_sessions")


def item_recurrence_by(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Recurrence with buyers classed by purchase events (see ``item_recurrence``)."""
    return _recurrence(buyer_stats(ev, by), "items", by)


def _findings(
    ev: DataFrame, by: Sequence[str], definition: str, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Four headline findings under one generation of definitions, as rows
    (by..., definition, finding, value).  ``store`` may keep the units, which three of them count."""
    if definition == "retired":
        parts = [
            event_ratio_funnel(ev, by).where(F.col("scope") == "all").select(*by, F.col("purchase_ratio").alias("conversion_pct")),
            session_abandonment(ev, by).select(*by, F.col("abandon_pct").alias("abandonment_pct")),
            item_recurrence_by(ev, by).select(*by, F.col("pct_repeat").alias("repeat_buyer_pct")),
            session_decision_speed(ev, by).select(*by, F.col("median_minutes").alias("median_decision_minutes")),
        ]
    else:
        units = store(unit_summary(ev, by).drop("price", "category_main"))
        funnel = funnel_from_units(units, by)
        parts = [
            funnel.select(*by, F.col("conv_rate").alias("conversion_pct")),
            abandonment_from_funnel(funnel, by).select(*by, F.col("abandon_rate").alias("abandonment_pct")),
            recurrence(ev, by).select(*by, F.col("pct_repeat").alias("repeat_buyer_pct")),
            speed_from_times(times_from_summary(units), by).select(*by, F.col("median_minutes").alias("median_decision_minutes")),
        ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, list(by), "full")
    names = ["conversion_pct", "abandonment_pct", "repeat_buyer_pct", "median_decision_minutes"]
    return out.unpivot(list(by), names, "finding", "value").withColumn("definition", F.lit(definition))


def sampling_comparison(
    raw: DataFrame,
    requests: DataFrame,
    store: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Findings of every sample request and of the full log under both the
    retired and the current definitions.  Rows are labelled by sample
    (method 'users', 'events' or 'full', and request_id, NULL for the full
    log) and by definition
    ('retired' or 'current') separately, so the effect of the sampling method
    and of the definition can be read apart.

    All copies of an event have the same user, so the log is prepared once and its
    events are then dealt to the samples of their user.  An event is stored once with
    the list of its samples, and repeated for each only where it is counted.
    ``store`` may keep an intermediate that is read several times."""
    sample = lambda method, request: F.struct(F.lit(method).alias("method"), request.cast("long").alias("request_id"))
    needed = ("user_id", *UNIT, "event_type", "event_time", "category_main", "price")
    of_user = sample_users(raw, requests).groupBy("user_id").agg(
        F.collect_list(sample("users", F.col("request_id"))).alias("_users")
    )
    full = F.array(sample("full", F.lit(0)))
    log = (
        prepare_events(raw, store=store)
        .select(*needed)
        .join(of_user, "user_id", "left")
        .select(*needed, F.when(F.col("_users").isNull(), full).otherwise(F.concat(full, "_users")).alias("samples"))
    )
    single = prepare_events(event_sample(raw, requests, store), by=["request_id"]).select(
        *needed, F.array(sample("events", F.col("request_id"))).alias("samples")
    )
    by = ["method", "request_id"]
    ev = store(log.unionByName(single)).select(F.inline("samples"), *needed)
    return (
        _findings(ev, by, "retired", store)
        .unionByName(_findings(ev, by, "current", store))
        .select(
            "method",
            F.when(F.col("method") != "full", F.col("request_id")).alias("request_id"),
            "definition",
            "finding",
            "value",
        )
        .orderBy("method", "request_id", "finding", "definition")
    )
