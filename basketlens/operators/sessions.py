"""How long sessions are, and what sets buying sessions apart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import attach_scalars, count_where, is_type, minutes_between
from basketlens.functions.quantiles import exact_quantiles
from basketlens.schema import PURCHASE, VIEW

MEASURES = ("events", "products", "minutes")
LENGTH_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99, "p999": 0.999}
#: Stands for the time before a user's first event.
_NEVER = -(2**62)
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def session_lengths(ev: DataFrame) -> DataFrame:
    """Events, different products and minutes of every session.

    Minutes run from the earliest to the latest event; they are null when no
    event has a time.  Products are grouped first, so a long session is
    collapsed before it reaches one task."""
    t = F.col("event_time")
    per_product = (
        ev.where("user_session is not null")
        .groupBy("user_session", "product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min(t).alias("start"), F.max(t).alias("end"))
    )
    return per_product.groupBy("user_session").agg(
        F.sum("n").alias("events"),
        F.count("product_id").alias("products"),
        minutes_between(F.min("start"), F.max("end")).alias("minutes"),
    )


def session_length_profile(ev: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per measure of session length: mean, extremes and exact quantiles,
    with the sessions beyond the 99.9 percent quantile and the users behind them.

    Few users behind many such sessions point to a crawler.  ``store`` keeps the
    session table, which is read several times."""
    sessions = store(session_lengths(ev))
    value = lambda m: F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
    long = sessions.select(F.inline(F.array(*map(value, MEASURES)))).where("value is not null")
    stats = long.groupBy("measure").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quantiles = store(exact_quantiles(long, "value", LENGTH_QUANTILES, ["measure"]).drop("n"))

    # One row with a limit for each measure; the margin covers rounding of the interpolated quantile.
    limits = quantiles.agg(
        *[F.max(F.when(F.col("measure") == m, F.col("p999") * (1 + 1e-12))).alias(f"_{m}") for m in MEASURES]
    )
    beyond = F.array_compact(F.array(*[F.when(F.col(m) > F.col(f"_{m}"), F.lit(m)) for m in MEASURES]))
    tail = attach_scalars(sessions, limits).select("user_session", F.explode(beyond).alias("measure"))
    users = ev.select("user_session", "user_id").distinct()
    tails = (
        tail.join(users, "user_session")
        .groupBy("measure")
        .agg(F.count_distinct("user_session").alias("tail_sessions"), F.count_distinct("user_id").alias("tail_users"))
    )
    return (
        stats.join(quantiles, "measure")
        .join(tails, "measure", "left")
        .na.fill(0, ["tail_sessions", "tail_users"])
        .select("measure", "sessions", "mean", "min", *LENGTH_QUANTILES, "max", "tail_sessions", "tail_users")
    )


def session_signals(ev: DataFrame) -> DataFrame:
    """Per session of a user: whether it bought, ``depth`` (products viewed),
    ``brands`` (brands viewed) and ``recency_hours`` since the user's event before it.

    In a session that bought, only views before its first purchase count.
    Events without a time are left out."""
    t, session = F.col("event_time"), ["user_id", "user_session"]
    # All that follows is about single users, so events are shuffled once.
    columns = ("event_time", *session, "product_id", "brand", "event_type")
    timed = ev.where(t.isNotNull()).select(*columns).repartition("user_id")
    since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t)
    earlier = Window.partitionBy("user_id").orderBy(since).rangeBetween(Window.unboundedPreceding, -1)
    seen = (
        timed.withColumns({"since": since, "before": F.coalesce(F.max(since).over(earlier), F.lit(_NEVER))})
        .where("user_session is not null")
        .groupBy(*session, "product_id", "brand")
        .agg(
            # The later an event, the later is the one before it.
            F.min("since").alias("start"),
            F.min("before").alias("before"),
            F.min(F.when(is_type(VIEW), t)).alias("first_view"),
            F.min(F.when(is_type(PURCHASE), t)).alias("first_purchase"),
        )
        .withColumn("bought_at", F.min("first_purchase").over(Window.partitionBy(*session)))
    )
    looked = F.col("first_view").isNotNull() & (F.col("bought_at").isNull() | (F.col("first_view") < F.col("bought_at")))
    # A product with several brands counts once: at its first brand that was looked at.
    so_far = Window.partitionBy(*session).orderBy("product_id").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(looked, F.col("product_id")), ignorenulls=True).over(so_far)
    hours = (F.col("start") - F.col("before")).cast("double") / 6.0e7 / 60
    return (
        seen.withColumn("new_product", looked & ~F.col("product_id").eqNullSafe(last))
        .groupBy(*session)
        .agg(
            F.min("start").alias("start"),
            F.min("before").alias("before"),
            F.max("bought_at").isNotNull().alias("bought"),
            count_where(F.col("new_product")).alias("depth"),
            F.count_distinct(F.when(looked, F.col("brand"))).alias("brands"),
        )
        .select(*session, "bought", "depth", "brands", F.when(F.col("before") > _NEVER, hours).alias("recency_hours"))
    )


def behaviour_signals(ev: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Exact quartiles of every signal, for sessions that bought and for the others."""
    signals = ("depth", "brands", "recency_hours")
    value = lambda s: F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("value"))
    rows = store(session_signals(ev).select("bought", *signals)).select("bought", F.inline(F.array(*map(value, signals))))
    quartiles = exact_quantiles(rows, "value", QUARTILES, ["signal", "bought"])
    return quartiles.withColumnRenamed("n", "sessions").orderBy("signal", "bought")
