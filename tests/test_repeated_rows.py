"""Copies are found by their hashes, so that a log without many is not shuffled whole."""

from __future__ import annotations

import pytest

from basketlens.operators import profile
from basketlens.operators.prepare import normalize_time, prepare_events, repeated_hashes, split_repeated
from basketlens.schema import RAW_SCHEMA
from basketlens.sources.workspace import materialize


@pytest.fixture
def log(spark):
    """Made-up events: three copies in two layouts of time, a pair with nulls, and rows of their own."""
    row = lambda time, product, brand, price: (time, "view", product, 1, None, brand, price, 7, "s")
    return spark.createDataFrame(
        [
            row("2019-10-01 10:00:00 UTC", 1, "a", 5.0),
            row("2019-10-01T10:00:00Z", 1, "a", 5.0),
            row("2019-10-01 12:00:00+02:00", 1, "a", 5.0),
            row(None, 2, None, 6.0),
            row(None, 2, None, 6.0),
            row("2019-10-01 10:00:00 UTC", 3, "a", 0.0),
            row("2019-10-01 10:00:00 UTC", 3, "a", -0.0),
            row("2019-10-01 10:00:00 UTC", 4, "b", 7.0),
            row("2019-10-01 10:00:01 UTC", 4, "b", 7.0),
        ],
        RAW_SCHEMA,
    )


def test_only_copies_are_set_apart(log):
    once, repeated = split_repeated(normalize_time(log), materialize)
    assert [r.product_id for r in once.collect()] == [4, 4]
    assert sorted(r.product_id for r in repeated.collect()) == [1, 1, 1, 2, 2, 3, 3]


def test_too_many_copies_leave_the_log_in_one_part(log):
    once, repeated = split_repeated(normalize_time(log), materialize, most=2)
    assert (once.count(), repeated.count()) == (0, 9)


def test_same_events_and_counts_as_by_comparing_all_rows(log):
    plain, by_hash = prepare_events(log), prepare_events(log, store=materialize)
    assert plain.count() == by_hash.count() == 4
    assert plain.exceptAll(by_hash).isEmpty()
    groups = profile.row_groups(log, materialize)
    assert profile.cleaning_audit(log, groups).first() == profile.cleaning_audit(log).first()
    assert profile.duplicate_profile(log, groups).first()["duplicates"] == 4


def test_more_rows_are_compared_in_more_tasks(spark):
    rows = spark.range(5_000).selectExpr("id % 4990 as id")
    hashes = repeated_hashes(rows, per_task=100)
    assert hashes.rdd.getNumPartitions() == 50
    assert hashes.count() == hashes.distinct().count() == 10
