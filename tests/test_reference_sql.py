"""Every analysis with reference SQL returns the same rows as that SQL run on
DuckDB over the same tables."""

from __future__ import annotations

import pytest

from basketlens.plans import jobs
from basketlens.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows, duckdb_result

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    expected = duckdb_result(reference_sql(name), sf001)
    got = getattr(jobs, name)(spark, sf001)
    assert_same_rows(got, expected)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    """The same on a copy of the tables with nulls, repeated rows and repeated keys."""
    expected = duckdb_result(reference_sql(name), odd)
    got = getattr(jobs, name)(spark, odd)
    assert_same_rows(got, expected)
