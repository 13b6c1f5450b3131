"""All saved filter sets at once, against each set applied by itself."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlens.operators import abandonment, funnel, retention, saved_filters
from basketlens.operators.filters import filter_events, filter_segment, segment_filtered_events, with_user_segment
from basketlens.operators.units import events_near
from basketlens.plans import jobs
from basketlens.schema import DASHBOARD_FILTERS_SCHEMA
from basketlens.sources.workspace import materialize


@pytest.fixture(scope="module")
def ev(spark, sf0001):
    return materialize(jobs.prepared_events(spark, sf0001))


def _sets(brands):
    """More sets than fit into one number."""
    plain = [(k, "", k % 24, 23, [], [], "all") for k in range(66)]
    own = [
        (100, "", 0, 23, ["electronics", "Electronics"], [], "repeat"),
        (101, "", 8, 20, ["electronics", "appliances"], brands, "all"),
        (102, "", 0, 12, [], brands[:1], "one_time"),
        (103, "", 20, 8, [], [], "all"),
    ]
    return plain + own


def test_every_set_as_if_alone(spark, ev):
    brands = [r.brand for r in ev.where("brand is not null").groupBy("brand").count().orderBy(F.desc("count"), "brand").limit(3).collect()]
    sets = _sets(brands)
    saved = spark.createDataFrame(sets, DASHBOARD_FILTERS_SCHEMA)
    found = {r.filter_id: r for r in saved_filters.dashboard_kpis(ev, saved, materialize).collect()}
    assert sorted(found) == sorted(s[0] for s in sets)
    segments = retention.buyer_segments(ev)
    for key, _, start, end, categories, names, segment in [sets[0], sets[23], sets[65], *sets[66:]]:
        alone = filter_segment(filter_events(ev, (start, end), categories, names), segment, segments)
        assert found[key].matched_events == alone.count()
        if found[key].matched_events:
            assert found[key].conv_rate == pytest.approx(funnel.global_funnel(alone).first().conv_rate)
            assert found[key].stake_total == pytest.approx(abandonment.revenue_at_stake_total(alone).first().total_at_stake)
            assert found[key].pct_rev_repeat == retention.recurrence(alone).first().pct_rev_repeat
    assert found[103].matched_events == 0 and found[103].conv_rate is None


def test_one_row_per_unit_serves_all_sets(spark, ev):
    saved = spark.createDataFrame(_sets(["x"]), DASHBOARD_FILTERS_SCHEMA)
    block = saved_filters.filter_blocks(saved)[0]
    units = saved_filters.unit_bits(ev.withColumn("_user_segment", F.lit(None).cast("string")).withColumn("bits", block.bits()))
    assert units.count() == funnel.global_funnel(ev).first().n_units


def test_no_sets(spark, ev):
    none = spark.createDataFrame([], DASHBOARD_FILTERS_SCHEMA)
    assert saved_filters.dashboard_kpis(ev, none, materialize).count() == 0
    assert saved_filters.revenue_at_stake(ev, none).count() == 0


@pytest.fixture
def large_tables(spark):
    """Spark sends no table to all tasks by itself, as with large ones."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(key, "-1")
    yield
    spark.conf.unset(key)


def _joins_by_user(df):
    """Joins in the plan that shuffle events by user."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("SortMergeJoin [user_id")


def test_events_stay_where_they_are_for_segments(ev, large_tables):
    here, moved = with_user_segment(ev), with_user_segment(ev, most=0)
    assert (_joins_by_user(here), _joins_by_user(moved)) == (0, 1)
    assert here.exceptAll(moved).isEmpty() and moved.exceptAll(here).isEmpty()


def test_filtered_events_are_not_joined_by_user(spark, ev, large_tables):
    saved = spark.createDataFrame(_sets(["a"]), DASHBOARD_FILTERS_SCHEMA)
    assert _joins_by_user(segment_filtered_events(ev, saved)) == 0


def test_events_of_units_only_viewed_are_left_out_early(ev):
    unit = ["user_session", "product_id"]
    whole = ev.dropna(subset=unit)
    marked = whole.where("event_type in ('cart', 'purchase')").select(*unit).distinct()
    needed = whole.join(marked, unit, "left_semi").select(*ev.columns)
    near = events_near(whole, ("cart", "purchase"))
    assert needed.exceptAll(near).isEmpty()
    assert near.count() < 1.1 * needed.count() < whole.count() / 2


def test_sets_shuffle_no_events_of_units_only_viewed(spark, ev):
    block = saved_filters.filter_blocks(spark.createDataFrame(_sets(["x"]), DASHBOARD_FILTERS_SCHEMA))[0]
    tagged = ev.withColumn("_user_segment", F.lit(None).cast("string")).withColumn("bits", block.bits())
    chosen = saved_filters._events_of_units(tagged, block, saved_filters._abandoned)
    assert "bitmap_construct_agg" in chosen._jdf.queryExecution().optimizedPlan().toString()
