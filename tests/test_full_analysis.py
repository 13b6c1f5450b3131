"""The full analysis and the sampling comparison hold the same values as reference SQL on DuckDB."""

from __future__ import annotations

import pytest
from basketlens.plans.notebook import run_notebook_analysis
from basketlens.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows, duckdb_result


def test_stored_tables_equal_reference_sql(spark, sf001, scratch_dir):
    tables = {r.table: r for r in run_notebook_analysis(spark, sf001, scratch_dir).collect()}
    compared = sorted(set(tables) & set(available()))
    assert len(compared) > 35
    for name in compared:
        stored = spark.read.parquet(tables[name].path)
        assert stored.count() == tables[name].rows, name
        assert_same_rows(stored, duckdb_result(reference_sql(name), sf001))
