"""Ranges of dates answered from one summary per date, against the events themselves."""

from __future__ import annotations

import pytest

from basketlens.operators.date_summaries import date_range_summary, date_summaries
from basketlens.plans import jobs


def test_people_active_on_several_dates_count_once(spark):
    events = spark.sql(
        """select timestamp_ntz'2024-02-28 10:00:00' + make_dt_interval(day) as event_time, 'purchase' as event_type,
                  1L as product_id, 2.5D as price, user as user_id, '' as user_session,
                  date'2024-02-28' + day as date
           from values (0, 1L), (0, 2L), (1, 1L), (3, 1L), (3, 3L), (cast(null as int), 9L) as t(day, user)"""
    )
    found = {(str(r.date_from), str(r.date_to)): r for r in date_range_summary(date_summaries(events)).collect()}
    assert len(found) == 6
    whole = found["2024-02-28", "2024-03-02"]
    assert (whole.events, whole.purchases, whole.revenue) == (5, 5, 12.5)
    assert (whole.users, whole.sessions, whole.buyers, whole.median_minutes) == (3, 1, 3, None)
    assert found["2024-02-29", "2024-02-29"].users == 1


def test_no_events_no_ranges(spark, sf0001):
    assert date_range_summary(date_summaries(jobs.prepared_events(spark, sf0001).where("false"))).count() == 0
