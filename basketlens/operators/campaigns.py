"""Lists of users to write to, and what to offer them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import (
    MONEY_TYPE,
    attach_scalars,
    count_where,
    first_non_null_by_time,
    is_type,
)
from basketlens.operators.retention import buyer_segments, occasions, purchases
from basketlens.operators.units import events_of_open_carts
from basketlens.schema import CART, PURCHASE, VIEW


def cart_recovery_list(ev: DataFrame) -> DataFrame:
    """Every user with carted products they never bought, in any session: how many,
    their value, the category most of it is in, the last cart event, and the
    hour of day at which the user is most active.

    A product is worth the median price of all the user's events on it."""
    t = F.col("event_time")
    open_carts = (
        events_of_open_carts(ev, ["user_id", "product_id"])
        .groupBy("user_id", "product_id")
        .agg(
            F.median("price").cast(MONEY_TYPE).alias("price"),
            first_non_null_by_time("category_main").alias("category"),
            F.max(F.when(is_type(CART), t)).alias("last_cart"),
        )
    )
    per_category = open_carts.groupBy("user_id", "category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("value"), F.max("last_cart").alias("last_cart")
    )
    largest = F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("value")).alias("v"), "category")))
    users = per_category.groupBy("user_id").agg(
        F.sum("n").alias("open_carts"),
        F.sum("value").cast("double").alias("value"),
        largest["category"].alias("category"),
        F.max("last_cart").alias("last_cart"),
    )
    hours = ev.groupBy("user_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    most = F.min(F.when(F.col("hour").isNotNull(), F.struct((-F.col("n")).alias("n"), "hour")))
    busiest = hours.groupBy("user_id").agg(most["hour"].alias("best_hour"))
    return (
        users.join(buyer_segments(ev), "user_id", "left")
        .join(busiest, "user_id", "left")
        .na.fill("none", ["segment"])
        .select("user_id", "segment", "open_carts", "value", "category", "last_cart", "best_hour")
    )


def repurchase_nudges(ev: DataFrame, from_hours: int = 24, to_hours: int = 72, offers: int = 3) -> DataFrame:
    """Users whose last purchase lies ``from_hours`` to ``to_hours`` before the log's
    end, each with the most bought products of its category that they never bought."""
    now = ev.agg(F.max("event_time").alias("now"))
    last = (
        occasions(ev)
        .where("t is not null")
        .groupBy("user_id")
        .agg(F.max(F.struct("t", "user_session", "category")).alias("last"))
        .select("user_id", F.col("last.t").alias("last_purchase"), F.col("last.category").alias("category"))
    )
    age = F.timestamp_diff("SECOND", F.col("last_purchase"), F.col("now"))
    due = attach_scalars(last.where("category is not null"), now).where(
        (age >= from_hours * 3600) & (age <= to_hours * 3600)
    )
    bought = purchases(ev).select("user_id", "product_id", F.col("category_main").alias("category")).distinct()
    popular = Window.partitionBy("category").orderBy(F.desc("buyers"), "product_id")
    ranked = (
        bought.where("category is not null")
        .groupBy("category", "product_id")
        .agg(F.count(F.lit(1)).alias("buyers"))
        .withColumn("place", F.row_number().over(popular))
    )
    # Of the first (offers + own products) places, at least as many as are offered are new to the user.
    own = bought.groupBy("user_id").agg(F.count_distinct("product_id").cast("int").alias("own"))
    places = due.join(own, "user_id").withColumn("place", F.explode(F.sequence(F.lit(1), F.col("own") + offers)))
    new = places.join(ranked, ["category", "place"]).join(bought.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy("place")
    return (
        new.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= offers)
        .select("user_id", "rank", "last_purchase", "category", "product_id", "buyers")
    )


FEATURES = ("sessions", "views", "carts", "purchases", "products", "idle_days")


def user_behaviour(ev: DataFrame, windows: Sequence[tuple[datetime, datetime]]) -> DataFrame:
    """What every user did before each of the ``windows``, and whether they bought in it.

    Column ``w0`` is about the first window, and so on.  Counts are on a logarithmic
    scale, so a crawler doesn't outweigh everybody.  Events are shuffled once."""
    t = F.col("event_time")
    time = lambda moment: F.lit(str(moment)).cast("timestamp_ntz")
    first_of = lambda key: F.col(key).isNotNull() & (F.row_number().over(Window.partitionBy("user_id", key).orderBy("event_time")) == 1)
    log = lambda c: F.log1p(c.cast("double"))

    def behaviour(start: datetime, end: datetime) -> Column:
        past = t < time(start)
        return F.struct(
            log(count_where(past & F.col("new_session"))).alias("sessions"),
            *[log(count_where(past & is_type(k))).alias(f"{k}s") for k in (VIEW, CART, PURCHASE)],
            log(count_where(past & F.col("new_product"))).alias("products"),
            log(F.timestamp_diff("SECOND", F.max(F.when(past, t)), time(start)) / 86400).alias("idle_days"),
            F.bool_or(~past & (t < time(end)) & is_type(PURCHASE)).alias("bought"),
        )

    return (
        ev.where(t < time(max(end for _, end in windows)))
        .select("user_id", "user_session", "product_id", "event_type", "event_time")
        .repartition("user_id")
        .withColumns({"new_session": first_of("user_session"), "new_product": first_of("product_id")})
        .groupBy("user_id")
        .agg(*[behaviour(*w).alias(f"w{k}") for k, w in enumerate(windows)])
    )


def purchase_propensity(ev: DataFrame, day: str, days: int = 7, store: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Probability that each user seen before ``day`` buys in the ``days`` from it on.

    A logistic regression learns from the ``days`` before ``day``: what users had
    done until then, and whether they bought in them.  Nothing later is used.  A log
    that begins less than twice ``days`` before is cut in the middle: its second half
    tells who bought, and chances are carried over to the full number of days.
    Without any user to learn from, everyone's probability is 0.

    What a user did is compared with the average user of the same time, since counts
    grow with the days that a log covers.  ``store`` may keep the user table, which is read several times."""
    moment, full = datetime.fromisoformat(day), timedelta(days)
    first = ev.where(F.col("event_time") < F.lit(day).cast("timestamp_ntz")).agg(F.min("event_time")).first()[0]
    window = max(timedelta(seconds=1), min(full, (moment - (first or moment)) / 2))
    behaviour = store(user_behaviour(ev, [(moment - window, moment), (moment, moment + full)]))
    past, users = (behaviour.select("user_id", f"{w}.*").where("idle_days is not null") for w in ("w0", "w1"))
    if past.isEmpty():
        return users.select("user_id", F.lit(0.0).alias("p_buy"), "bought")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    learner = LogisticRegression(labelCol="label", regParam=1e-4, tol=1e-8)
    model = learner.fit(vectors.transform(_beside_average(past).withColumn("label", F.col("bought").cast("double"))))
    scored = model.transform(vectors.transform(_beside_average(users)))
    in_window = vector_to_array("probability")[1]
    return scored.select("user_id", (1 - F.pow(1 - in_window, F.lit(full / window))).alias("p_buy"), "bought")


def _beside_average(users: DataFrame) -> DataFrame:
    average = users.agg(*[F.avg(c).alias(f"_{c}") for c in FEATURES])
    return attach_scalars(users, average).withColumns({c: F.col(c) - F.col(f"_{c}") for c in FEATURES})
