"""Live results follow the log batch by batch, over stops and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketlens.operators.abandonment import abandonment_summary, revenue_at_stake
from basketlens.operators.funnel import global_funnel
from basketlens.operators.timing import hourly_intensity
from basketlens.plans import jobs
from basketlens.sources.tables import Publisher, latest_version
from basketlens.streaming import live
from basketlens.streaming.live import latest_result, start_live_preparation


def _close(found, expected):
    rows = lambda df: sorted(tuple(r[c] for c in expected.columns) for r in df.collect())
    for a, b in zip(rows(found), rows(expected), strict=True):
        assert a == pytest.approx(b)


def test_stopped_job_resumes_to_the_results_of_the_whole_log(spark, sf0001, scratch_dir, monkeypatch):
    log = jobs.raw_events(spark, sf0001)
    log.repartition(4).write.parquet(f"{scratch_dir}/log")
    folders = {"table": f"{scratch_dir}/events", "checkpoint": f"{scratch_dir}/progress", "results": f"{scratch_dir}/results"}
    start = lambda: start_live_preparation(spark, f"{scratch_dir}/log", **folders, max_files_per_trigger=1, buckets=4)

    # The second batch stops after its events are stored and before they are counted.
    append, calls = live.append_new_prepared, []

    def stop_once(*args):
        out = append(*args)
        calls.append(out)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        return out

    monkeypatch.setattr(live, "append_new_prepared", stop_once)
    with pytest.raises(Exception, match="stopped for the test"):
        start().awaitTermination()
    start().awaitTermination()

    ev = jobs.prepared_events(spark, sf0001)
    result = lambda name: latest_result(spark, os.path.join(folders["results"], name))
    _close(result("revenue_at_stake"), revenue_at_stake(ev))
    _close(result("global_funnel"), global_funnel(ev))
    _close(result("global_funnel"), abandonment_summary(ev).select("abandoned", "abandon_rate"))
    _close(result("hourly_intensity"), hourly_intensity(ev))


def test_only_touched_buckets_are_counted_again(spark, sf0001, scratch_dir, monkeypatch):
    log = jobs.raw_events(spark, sf0001).where("user_session is not null")
    session = log.first().user_session
    log.write.parquet(f"{scratch_dir}/log/first")
    counted = []
    count = live.unit_counts
    monkeypatch.setattr(live, "unit_counts", lambda events: counted.append(events.select(live.BUCKET).distinct().count()) or count(events))
    handle = live._batch_handler(spark, f"{scratch_dir}/events", f"{scratch_dir}/results", ("global_funnel",), 8)
    handle(log, 0)
    late = log.where(log.user_session == session).limit(1).selectExpr("event_time", "'purchase' as event_type", "-1L as product_id", *log.columns[3:])
    handle(late, 1)
    assert counted == [8, 1]
    found = latest_result(spark, f"{scratch_dir}/results/global_funnel").first()
    assert found.n_units == global_funnel(jobs.prepare(log.unionByName(late))).first().n_units


def test_old_versions_go_and_foreign_ones_stay(spark, scratch_dir):
    other = Publisher(spark).write(spark.range(1), scratch_dir)
    publisher = Publisher(spark, keep=2)
    read = [publisher.write(spark.range(n), scratch_dir) for n in range(4)]
    assert len(os.listdir(scratch_dir)) == 3
    assert other.count() == 1 and read[2].count() == 2
    assert spark.read.parquet(latest_version(spark, scratch_dir)).count() == 3


def test_abandoned_carts_are_found_among_events_of_carted_units(spark, sf0001, monkeypatch):
    ev = jobs.prepared_events(spark, sf0001).withColumn(live.BUCKET, F.lit(0))
    summarised = []
    summary = live.unit_summary
    monkeypatch.setattr(live, "unit_summary", lambda events, by: summarised.append(events.count()) or summary(events, by))
    _close(live.stake_from_counts(live.stake_counts(ev)), revenue_at_stake(ev))
    assert 0 < summarised[0] < ev.count() / 2


def test_result_added_to_a_running_table_counts_all_of_it(spark, sf0001, scratch_dir):
    log = jobs.raw_events(spark, sf0001)
    start = lambda *wanted: live._batch_handler(spark, f"{scratch_dir}/events", f"{scratch_dir}/results", wanted, 8)
    start("hourly_intensity")(log, 0)
    start("global_funnel")(log.where("user_session is not null").limit(1), 1)
    found = latest_result(spark, f"{scratch_dir}/results/global_funnel").first()
    assert found.n_units == global_funnel(jobs.prepare(log)).first().n_units
