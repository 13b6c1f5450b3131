"""How often the events of a large log are shuffled."""

from __future__ import annotations

from datetime import datetime

import pytest

from basketlens.operators import sampling
from basketlens.operators.campaigns import user_behaviour
from basketlens.operators.sessions import session_signals
from basketlens.operators.units import events_of_open_carts
from basketlens.plans import jobs
from basketlens.sources.workspace import materialize


@pytest.fixture(scope="module")
def ev(spark, sf0001):
    return materialize(jobs.prepared_events(spark, sf0001))


@pytest.fixture
def large_tables(spark):
    """Spark sends no table to all tasks by itself, as with large ones."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(key, "-1")
    yield
    spark.conf.unset(key)


def _count(df, part):
    return df._jdf.queryExecution().executedPlan().toString().count(part)


def test_users_are_brought_together_once(ev, large_tables):
    day = [datetime(2019, 10, d) for d in (11, 18, 25)]
    for result in (session_signals(ev), user_behaviour(ev, [(day[0], day[1]), (day[1], day[2])])):
        assert _count(result, "Exchange hashpartitioning") == 1


def test_users_events_are_chosen_without_a_shuffle(spark, sf0001, large_tables):
    sample = sampling.user_sample(jobs.raw_events(spark, sf0001), jobs.sampling_requests(spark, sf0001))
    assert _count(sample, "SortMergeJoin [user_id") == 0


def test_single_events_are_chosen_without_a_shuffle(spark, sf0001, large_tables):
    sample = sampling.event_sample(jobs.raw_events(spark, sf0001), jobs.sampling_requests(spark, sf0001), materialize)
    assert _count(sample, "SortMergeJoin [_row") == 0


def test_only_events_of_open_carts_are_left(spark):
    rows = [("a", 1, "view"), ("a", 1, "cart"), ("a", 2, "cart"), ("a", 2, "purchase"), ("b", 1, "view"), ("c", 1, None)]
    events = spark.createDataFrame(rows, "user_session string, product_id long, event_type string")
    assert sorted(r.event_type for r in events_of_open_carts(events).collect()) == ["cart", "view"]
