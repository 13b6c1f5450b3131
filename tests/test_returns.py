"""Returning buyers and carts, and rows set apart, on a few hand-made events."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from basketlens.operators.returns import abandoned_cart_returns, retention_cohorts
from basketlens.plans import jobs
from basketlens.schema import RAW_COLUMNS
from basketlens.sources.tables import latest_version


def _events(spark, rows):
    """Rows of time, type, product, user, session and price."""
    columns = "time string, event_type string, product_id long, user_id long, user_session string, price double"
    return spark.createDataFrame(rows, columns).select(
        F.col("time").cast("timestamp_ntz").alias("event_time"), "*", F.lit(None).cast("string").alias("category_main")
    )


def test_cohorts_count_buyers_seen_long_enough(spark):
    events = _events(spark, [
        ("2024-05-01 12:00:00", "purchase", 1, 1, "a", 10.0),
        ("2024-05-01 12:05:00", "purchase", 2, 1, "a", 5.0),  # the same occasion
        ("2024-05-08 12:00:00", "purchase", 1, 1, "b", 7.0),  # exactly a week later: the second period
        ("2024-05-03 12:00:00", "purchase", 1, 2, "c", 1.0),
        ("2024-05-15 12:00:00", "view", 1, 3, "d", 1.0),
    ])
    found = [tuple(r)[1:] for r in retention_cohorts(events).collect()]
    assert found == [(0, 2, 0, 0.0, 16.0), (1, 1, 1, 100.0, 7.0)]
    assert str(retention_cohorts(events).first().cohort) == "2024-04-29"


def test_carts_bought_later(spark):
    events = _events(spark, [
        ("2024-05-01 12:00:00", "cart", 1, 1, "a", 10.0),
        ("2024-05-02 12:00:00", "purchase", 1, 1, "b", 9.0),  # a day later to the second
        ("2024-05-01 12:00:00", "cart", 2, 1, "a", 20.0),
        ("2024-05-08 12:00:01", "purchase", 2, 1, "b", 20.0),  # a second too late
        ("2024-05-01 12:00:00", "cart", 3, 2, "c", 40.0),
        ("2024-05-04 12:00:00", "purchase", 3, 2, None, 40.0),
        ("2024-05-04 12:00:00", "purchase", 3, 1, "d", 40.0),  # someone else
        ("2024-05-05 12:00:00", "cart", 4, 2, "e", 80.0),  # not observed long enough
    ])
    (row,) = abandoned_cart_returns(events).collect()
    assert tuple(row) == (None, 3, 70.0, 1, 2, 50.0, 200 / 3, 48.0)


def test_good_and_bad_rows_are_the_whole_log(spark, odd, scratch_dir):
    raw = jobs.raw_events(spark, odd)
    for _ in range(2):
        bad = jobs.store_checked_log(raw, scratch_dir)
    good = spark.read.parquet(latest_version(spark, os.path.join(scratch_dir, "passing")))
    both = good.unionByName(bad.select(*RAW_COLUMNS))
    assert both.count() == raw.count()
    assert both.exceptAll(raw).isEmpty() and raw.exceptAll(both).isEmpty()
    assert jobs.store_checked_log(good, scratch_dir).isEmpty()
