"""Purchase propensity: it ranks users at least as well as their activity does, and ignores the future."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlens.operators.campaigns import purchase_propensity
from basketlens.plans import jobs

DAY = "2019-10-25"


def ranking_quality(scored, score):
    """Chance that a random buyer scores above a random other user; ties count half."""
    ranks = scored[score].rank()
    bought = scored["bought"]
    n = bought.sum()
    return (ranks[bought].sum() - n * (n + 1) / 2) / (n * (len(scored) - n))


def test_propensity_ranks_buyers_and_is_calibrated(spark, sf001):
    events = jobs.prepared_events(spark, sf001)
    sessions = events.where(F.col("event_time") < DAY).groupBy("user_id").agg(F.count_distinct("user_session").alias("sessions"))
    scored = purchase_propensity(events, DAY).join(sessions, "user_id").toPandas()
    assert len(scored) == sessions.count() and scored["p_buy"].between(0, 1).all()
    assert ranking_quality(scored, "p_buy") >= ranking_quality(scored, "sessions") - 0.03
    assert 0.5 < scored["p_buy"].mean() / scored["bought"].mean() < 2


def test_later_events_and_row_order_change_no_probability(spark, sf0001):
    events = jobs.prepared_events(spark, sf0001)
    whole = purchase_propensity(events, DAY).toPandas().set_index("user_id")["p_buy"]
    past = purchase_propensity(events.where(F.col("event_time") < DAY).orderBy("price"), DAY).toPandas()
    assert not past["bought"].any()
    assert (past.set_index("user_id")["p_buy"] - whole).abs().max() < 0.001


@pytest.mark.parametrize("hours", [24, 7 * 24])
def test_short_log_still_tells_buyers(spark, hours):
    """Users with more sessions buy more often, in a log that begins hours before the day."""
    n = 4000
    users = spark.range(n).selectExpr("id as user_id", "1 + id % 4 as busy")
    step = hours * 3600 // 4
    seen = users.selectExpr("*", "explode(sequence(1L, busy)) as k").selectExpr(
        "user_id", "concat(user_id, '-', k) as user_session", "k as product_id",
        f"timestamp_ntz'{DAY}' - make_dt_interval(0, 0, 0, (5 - k) * {step} - user_id % {step}) as event_time",
        f"if(xxhash64(user_id, k) % 100 < 40 * {hours} / 168, 'purchase', 'view') as event_type",
    )
    later = users.where("pmod(xxhash64(user_id), 100) < 12 * busy").selectExpr(
        "user_id", "'later' as user_session", "9L as product_id", f"timestamp_ntz'{DAY} 12:00:00' as event_time", "'purchase' as event_type"
    )
    events = seen.where(f"event_time < '{DAY}'").unionByName(later)
    scored = purchase_propensity(events, DAY).join(users, "user_id").toPandas()
    assert ranking_quality(scored, "p_buy") >= ranking_quality(scored, "busy") - 0.03
    assert 0.5 < scored["p_buy"].mean() / scored["bought"].mean() < 2


@pytest.mark.parametrize("keep", ["false", f"event_time >= '2019-10-20' and event_time < '{DAY}'", "event_type = 'view'"])
def test_propensity_without_anything_to_learn(spark, sf0001, keep):
    events = jobs.prepared_events(spark, sf0001).where(keep)
    users = events.where(F.col("event_time") < DAY).select("user_id").distinct().count()
    assert purchase_propensity(events, DAY).where("p_buy between 0 and 1").count() == users
