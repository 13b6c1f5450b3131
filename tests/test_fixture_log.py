"""Hand-computed results on a 17-row log built to hit the tricky rules:
a repeated row, a zero price, a purchase without a cart event, a purchase
before its view, a null session, a null category, a brand missing on the first
event, a 'remove_from_cart'-only unit and a tie between two categories."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlens.operators import (
    abandonment,
    brands,
    concentration,
    funnel,
    kpis,
    profile,
    retention,
    timing,
)
from basketlens.operators.filters import filter_events
from basketlens.operators.prepare import prepare_events
from basketlens.schema import RAW_SCHEMA

# Made-up clickstream rows for the test.
ROWS = [
    ("2019-10-01 07:00:00 UTC", "view", 1, 10, "electronics.smartphone", "acme", 100.0, 1, "s1"),
    ("2019-10-01 07:00:00 UTC", "view", 1, 10, "electronics.smartphone", "acme", 100.0, 1, "s1"),
    ("2019-10-01 07:01:00 UTC", "cart", 1, 10, "electronics.smartphone", "acme", 100.0, 1, "s1"),
    ("2019-10-01 07:05:00 UTC", "purchase", 1, 10, "electronics.smartphone", "acme", 100.0, 1, "s1"),
    ("2019-10-01 07:06:00 UTC", "purchase", 3, 30, "apparel.shoes", "zed", 50.0, 1, "s1"),
    ("2019-10-02 07:03:00 UTC", "view", 3, 30, "apparel.shoes", "zed", 50.0, 1, "s2"),
    ("2019-10-02 07:05:00 UTC", "purchase", 3, 30, "apparel.shoes", "zed", 50.0, 1, "s2"),
    ("2019-10-01 16:00:00 UTC", "view", 2, 10, "electronics.smartphone", None, 200.0, 2, "s3"),
    ("2019-10-01 16:02:00 UTC", "cart", 2, 10, "electronics.smartphone", "bolt", 300.0, 2, "s3"),
    ("2019-10-01 16:03:00 UTC", "cart", 4, 40, None, None, 40.0, 2, "s3"),
    ("2019-10-03 09:59:00 UTC", "cart", 2, 10, "electronics.smartphone", "bolt", 200.0, 3, "s4"),
    ("2019-10-03 10:01:00 UTC", "purchase", 2, 10, "electronics.smartphone", "bolt", 200.0, 3, "s4"),
    ("2019-10-03 11:00:00 UTC", "view", 2, 10, "electronics.smartphone", "bolt", 200.0, 3, "s4"),
    ("2019-10-04 16:00:00 UTC", "view", 1, 10, "electronics.smartphone", "acme", 100.0, 4, "s5"),
    ("2019-10-04 16:01:00 UTC", "remove_from_cart", 3, 30, "apparel.shoes", "zed", 50.0, 4, "s5"),
    ("2019-10-04 16:02:00 UTC", "view", 5, 50, "furniture", None, 0.0, 4, "s5"),
    ("2019-10-05 07:00:00 UTC", "purchase", 4, 40, None, None, 400.0, 5, None),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, RAW_SCHEMA)


@pytest.fixture(scope="module")
def ev(raw):
    return prepare_events(raw)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_cleaning_audit(raw):
    r = one(profile.cleaning_audit(raw))
    assert (r.rows_before, r.duplicates, r.zero_prices, r.rows_after) == (17, 1, 1, 15)


def test_global_funnel(ev):
    r = one(funnel.global_funnel(ev))
    assert (r.n_units, r.reached_view, r.reached_cart, r.purchased, r.view_only, r.cart_only) == (8, 5, 6, 4, 1, 2)
    assert r.cart_rate == pytest.approx(75.0)
    assert r.conv_rate == pytest.approx(50.0)
    assert r.cart_to_purchase == pytest.approx(200 / 3)


def test_category_funnel_excludes_null_category(ev):
    rows = {r.category_main: (r.units, r.reached_cart, r.purchased) for r in funnel.category_funnel(ev, 1).collect()}
    assert rows == {"apparel": (3, 2, 2), "electronics": (4, 3, 2)}


def test_revenue_at_stake_uses_median_over_all_events(ev):
    rows = abandonment.revenue_at_stake(ev).collect()
    assert [(r.category_main, r.carts, r.revenue_at_stake) for r in rows] == [("electronics", 1, 250.0)]
    total = one(abandonment.revenue_at_stake_total(ev))
    assert (total.abandoned_units, total.total_at_stake, total.top_category) == (2, 290.0, "electronics")


def test_recovery_scenarios(ev):
    rows = abandonment.recovery_scenarios(ev).collect()
    assert [r.recovered for r in rows] == pytest.approx([12.5, 25.0, 50.0])


def test_brand_mix_takes_first_non_null_brand(ev):
    rows = {r.brand: (r.carts, r.purchased, r.median_ticket) for r in brands.brand_mix(ev, "electronics", 1).collect()}
    assert rows == {"bolt": (2, 1, 225.0), "acme": (1, 1, 100.0)}


def test_buyer_stats_null_session(ev):
    rows = {r.user_id: (r.occasions, r.items, r.revenue) for r in retention.buyer_stats(ev).collect()}
    assert rows == {1: (2, 3, 200.0), 3: (1, 1, 200.0), 5: (0, 1, 400.0)}


def test_recurrence_counts_zero_occasion_revenue(ev):
    r = one(retention.recurrence(ev))
    assert (r.n_buyers, r.pct_repeat, r.rev_total, r.pct_rev_repeat) == (2, 50.0, 800.0, 25.0)


def test_repurchase_pair_and_timing(ev):
    pairs = retention.repurchase_pairs(ev).collect()
    assert len(pairs) == 1
    p = pairs[0]
    assert (p.category_1, p.category_2, p.days) == ("apparel", "apparel", pytest.approx(1.0))
    t = one(retention.repurchase_timing(ev))
    assert (t.n_recurrent, t.same_pct, t.pct_within_1d) == (1, 100.0, 100.0)


def test_hourly_intensity_and_peak(ev):
    rows = {r.hour: (r.views, r.carts, r.purchases, r.purchases_per_100_views) for r in timing.hourly_intensity(ev).collect()}
    assert rows == {
        7: (2, 1, 4, 200.0),
        9: (0, 1, 0, None),
        10: (0, 0, 1, None),
        11: (1, 0, 0, 0.0),
        16: (2, 2, 0, 0.0),
    }
    peak = one(timing.peak_intensity_hour(ev))
    assert (peak.hour, peak.purchases_per_100_views) == (7, 200.0)


def test_decision_speed_strict_bounds(ev):
    minutes = sorted(r.minutes for r in timing.decision_times(ev).collect())
    assert minutes == pytest.approx([-59.0, 2.0, 5.0])
    s = one(timing.decision_speed(ev))
    assert (s.n_units, s.n_neg, s.n_valid) == (3, 1, 2)
    assert s.median_minutes == pytest.approx(3.5)
    assert (s.pct_below_5, s.pct_below_10) == (50.0, 100.0)


def test_pareto_exact_hit_adds_one(ev):
    cum = [r.cum_share for r in concentration.revenue_pareto(ev).collect()]
    assert cum == pytest.approx([0.5, 0.75, 0.875, 1.0])
    ks = [r.k for r in concentration.pareto_thresholds(ev).collect()]
    assert ks == [2, 3, 4]


def test_hour_filter_cuts_off_a_purchase(ev):
    kept = filter_events(ev, hours=(0, 9))
    r = one(abandonment.revenue_at_stake_total(kept))
    assert r.total_at_stake == 200.0
    units = abandonment.abandoned_units(kept).collect()
    assert [u.user_session for u in units] == ["s4"]


def test_anchor_kpis_run_on_the_log(ev):
    r = one(kpis.anchor_kpis(ev, "electronics"))
    assert r.stake_focus == 250.0
    assert r.stake_total == 290.0
    assert r.median_decision_minutes == pytest.approx(3.5)


def test_empty_log_gives_zero_counts_and_null_rates(spark, raw):
    ev = prepare_events(raw.where(F.lit(False)))
    f = one(funnel.global_funnel(ev))
    assert (f.n_units, f.cart_rate) == (0, None)
    t = one(abandonment.revenue_at_stake_total(ev))
    assert (t.abandoned_units, t.total_at_stake, t.top_category) == (0, 0.0, None)
    assert abandonment.recovery_scenarios(ev).count() == 0
    assert concentration.pareto_thresholds(ev).count() == 0
    s = one(timing.decision_speed(ev))
    assert (s.n_units, s.median_minutes) == (0, None)


def test_optional_parameters(ev):
    gaps = funnel.closing_gap(ev, 1, categories=["apparel"]).collect()
    assert [g.category_main for g in gaps] == ["apparel"]
    assert gaps[0].median_conv_rate == pytest.approx((200 / 3 + 50) / 2)
    top = brands.top_cart_brands(ev, "electronics", 1, n=1, order_by="abandoned").collect()
    assert [(t.rank, t.brand) for t in top] == [(1, "bolt")]
    prof = timing.category_hour_profile(ev, categories=["apparel"]).collect()
    assert {(r.category_main, r.hour, r.purchases) for r in prof} == {("apparel", 7, 2)}
