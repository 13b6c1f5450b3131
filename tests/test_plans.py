"""Plan checks: analyses stay inside the JVM (no Python UDF operators) and
never fall back to nested-loop or cartesian joins."""

from __future__ import annotations

import inspect

import pytest

from basketlens.plans import jobs

FORBIDDEN = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "MapInPandas",
    "BroadcastNestedLoopJoin",
    "CartesianProduct",
)

# Jobs that store tables or run a stream as one of their steps are left out.
SKIP = {
    "raw_events",
    "prepared_events",
    "dashboard_filters",
    "sampling_requests",
    "read_prepared_table",
    "store_raw_log",
    "store_prepared_events",
    "store_samples",
    "ingest_raw_log",
    "prepare_events",
    "export_events_csv",
    "notebook_analysis",
}

ANALYSES = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and not name.startswith("streaming_")
    and name not in SKIP
)


@pytest.mark.parametrize("name", ANALYSES)
def test_plan_has_no_python_udf_or_nested_loop_join(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, found
