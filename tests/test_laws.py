"""Laws for the jobs whose exact output is left open: samples, approximate
figures, stored tables and the live preparation."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from basketlens.operators import approx, funnel, profile, sampling
from basketlens.operators.prepare import prepare_events
from basketlens.plans import jobs
from basketlens.schema import PREPARED_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from basketlens.sources.tables import SchemaMismatch, latest_version, read_events_csv, read_events_parquet, read_prepared_csv, write_events_csv
from basketlens.streaming.live import latest_result, read_prepared, start_live_preparation


def rows_of(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


# Sampling -----------------------------------------------------------------------

def test_user_sample_laws(spark, sf001):
    raw = jobs.raw_events(spark, sf001)
    req = jobs.sampling_requests(spark, sf001)
    cal = {r.request_id: r.n_users for r in sampling.calibrate_sample(raw, req).collect()}
    chosen = sampling.sample_users(raw, req)
    per_req = {r.request_id: (r.n, r.d) for r in chosen.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("d")).collect()}
    for rid, n in cal.items():
        got = per_req.get(rid, (0, 0))
        assert got == (n, n), rid
    sample = sampling.user_sample(raw, req)
    # Every chosen user keeps exactly the log's rows, and no one else appears.
    joined = raw.join(chosen, "user_id").select("request_id", *RAW_COLUMNS)
    assert sample.exceptAll(joined).count() == 0
    assert joined.exceptAll(sample).count() == 0


def test_user_sample_ignores_partitioning_and_nests(spark, sf001):
    raw = jobs.raw_events(spark, sf001)
    req = jobs.sampling_requests(spark, sf001)
    a = rows_of(sampling.sample_users(raw, req), ["request_id", "user_id"])
    b = rows_of(sampling.sample_users(raw.repartition(7).orderBy(F.rand(3)), req), ["request_id", "user_id"])
    assert a == b
    by_req = {}
    for rid, uid in a:
        by_req.setdefault(rid, set()).add(uid)
    salts = {r.request_id: (r.salt, r.target_events) for r in req.collect()}
    same_salt = [rid for rid in by_req if salts[rid][0] == 42]
    for x in same_salt:
        for y in same_salt:
            if salts[x][1] <= salts[y][1]:
                assert by_req[x] <= by_req[y]


def test_event_sample_is_sub_multiset_of_exact_size(spark, sf001):
    raw = jobs.raw_events(spark, sf001)
    req = jobs.sampling_requests(spark, sf001)
    total = raw.count()
    sample = sampling.event_sample(raw, req)
    sizes = {r.request_id: r.n for r in sample.groupBy("request_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in req.where(F.col("method") == "events").collect():
        want = max(0, min(r.target_events, total))
        assert sizes.get(r.request_id, 0) == want
        one = sample.where(F.col("request_id") == r.request_id).select(*RAW_COLUMNS)
        assert one.exceptAll(raw).count() == 0
    again = sampling.event_sample(raw.repartition(5), req)
    assert again.exceptAll(sample).count() == 0 and sample.exceptAll(again).count() == 0


def test_numbered_copies_tell_identical_rows_apart(spark):
    # Made-up rows: one row repeated many times plus a distinct one.
    base = ("2019-10-01 00:00:00 UTC", "view", 1, 2, None, None, 1.0, 3, "s")
    rows = [base] * 250 + [("2019-10-01 00:00:01 UTC", "view", 1, 2, None, None, 1.0, 3, "s")]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    numbered = sampling.numbered_copies(raw)
    assert numbered.count() == 251
    assert numbered.select("_copy").distinct().count() == 250


# Approximate variants -------------------------------------------------------------

def _exact_quantile(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_approx_figures_within_bounds(spark, sf001):
    raw = jobs.raw_events(spark, sf001)
    ev = prepare_events(raw)
    exact = profile.log_summary(raw).collect()[0]
    a = approx.approx_log_summary(raw).collect()[0]
    assert abs(a.users - exact.users) <= 0.05 * exact.users
    assert abs(a.sessions - exact.sessions) <= 0.05 * exact.sessions
    assert (a.rows, a.purchase_events) == (exact.rows, exact.purchase_events)
    exact_card = {r.column_name: r.distinct_values for r in profile.cardinality_profile(raw, ev).collect()}
    for r in approx.approx_cardinality_profile(raw, ev).collect():
        e = exact_card[r.column_name]
        assert abs(r.distinct_values - e) <= max(1, 0.05 * e)
    from basketlens.operators.timing import decision_times

    minutes = [r.minutes for r in decision_times(ev).collect() if r.minutes >= 0]
    s = approx.approx_decision_speed(ev).collect()[0]
    assert _exact_quantile(minutes, 0.49) <= s.median_minutes <= _exact_quantile(minutes, 0.51)


# Sources and sinks ----------------------------------------------------------------

def test_missing_input_and_schema_mismatch_fail(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        read_events_parquet(spark, os.path.join(scratch_dir, "absent.parquet"))
    bad = os.path.join(scratch_dir, "bad.parquet")
    spark.createDataFrame([("x", 1)], "event_time string, price string").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_events_parquet(spark, bad)


def test_ingest_round_trip_keeps_every_row(spark, sf001, scratch_dir):
    dest = os.path.join(scratch_dir, "raw")
    stored = jobs.store_raw_log(spark, os.path.join(sf001, "shop_events.parquet"), dest)
    raw = jobs.raw_events(spark, sf001)
    assert stored.exceptAll(raw).count() == 0 and raw.exceptAll(stored).count() == 0
    again = jobs.store_raw_log(spark, os.path.join(sf001, "shop_events.parquet"), dest)
    assert again.count() == raw.count()


def test_csv_round_trip_with_awkward_text(spark, scratch_dir):
    # Made-up rows with commas, quotes, accents and spaces in the text fields.
    rows = [
        ("2019-10-01 07:00:00 UTC", "view", 1, 10, 'home.a,b."c"', 'Crème & "Co", Ltd ', 10.5, 1, "s 1"),
        ("2019-10-01 08:00:00 UTC", "purchase ", 2, 20, None, None, 3.25, 2, None),
    ]
    ev = prepare_events(spark.createDataFrame(rows, RAW_SCHEMA))
    path = os.path.join(scratch_dir, "csv")
    stored = write_events_csv(ev, path)
    back = read_prepared_csv(spark, path)
    assert rows_of(back, PREPARED_COLUMNS) == rows_of(ev, PREPARED_COLUMNS)
    first_line = open(
        next(os.path.join(stored, f) for f in sorted(os.listdir(stored)) if f.endswith(".csv"))
    ).readline().strip()
    assert first_line == ",".join(PREPARED_COLUMNS)


def test_raw_csv_reader_uses_declared_schema(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw.csv")
    with open(path, "w") as f:
        f.write(",".join(RAW_COLUMNS) + "\n")
        f.write("2019-10-01 07:00:00 UTC,view,1,10,a.b,x,1.5,7,s\n")
    df = read_events_csv(spark, path)
    assert df.schema == RAW_SCHEMA
    assert df.count() == 1


def test_raw_csv_is_split(spark, scratch_dir):
    # Made-up rows; the brand of one of them holds a line break.
    plain, broken = (os.path.join(scratch_dir, name) for name in ("plain.csv", "broken.csv"))
    for path, brands in ((plain, ['"x ""y"", z"'] * 500), (broken, ["x"] * 250 + ['"x\ny"'] + ["x"] * 249)):
        with open(path, "w") as f:
            f.write(",".join(RAW_COLUMNS) + "\n")
            f.writelines(f"2019-10-01 07:00:00 UTC,view,{i},10,a.b,{b},1.5,7,s\n" for i, b in enumerate(brands))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "4k")
    try:
        split, whole = read_events_csv(spark, plain), read_events_csv(spark, broken)
        assert split.rdd.getNumPartitions() > 1
        assert {r.brand for r in split.collect()} == {'x "y", z'} and split.count() == 500
        assert sorted(r.brand for r in whole.collect()) == ["x"] * 499 + ["x\ny"]
    finally:
        spark.conf.set(size, before)


# Live preparation -------------------------------------------------------------------

def _split_into_files(spark, sf_dir, folder, parts):
    """Write the raw log as several files in file order, standing in for
    arrivals over time."""
    con = duckdb.connect()
    src = os.path.join(sf_dir, "shop_events.parquet")
    n = con.execute(f"SELECT count(*) FROM '{src}'").fetchone()[0]
    step = n // parts + 1
    os.makedirs(folder)
    for i in range(parts):
        con.execute(
            f"COPY (SELECT * FROM '{src}' LIMIT {step} OFFSET {i * step}) TO '{folder}/part-{i:03d}.parquet' (FORMAT PARQUET)"
        )


def test_live_preparation_survives_restart(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    _split_into_files(spark, sf0001, src, 6)
    table, ckpt, results = (os.path.join(scratch_dir, x) for x in ("prepared", "ckpt", "results"))
    # First run stops after three files; the second resumes from the checkpoint.
    q = start_live_preparation(spark, src, table, ckpt, results, max_files_per_trigger=1, available_now=False)
    while len([p for p in q.recentProgress if p["numInputRows"] > 0]) < 3:
        q.awaitTermination(2)
    q.stop()
    q = start_live_preparation(spark, src, table, ckpt, results, max_files_per_trigger=2)
    q.awaitTermination()
    batch = prepare_events(jobs.raw_events(spark, sf0001))
    stored = read_prepared(spark, table)
    assert stored.exceptAll(batch).count() == 0 and batch.exceptAll(stored).count() == 0
    funnel_now = latest_result(spark, os.path.join(results, "global_funnel")).drop("abandoned", "abandon_rate")
    assert funnel_now.collect() == funnel.global_funnel(batch).collect()


def test_store_samples_reports_each_stored_sample(spark, sf0001, scratch_dir):
    dest = os.path.join(scratch_dir, "samples")
    report = {r.request_id: r for r in jobs.store_samples(spark, sf0001, dest).collect()}
    raw = jobs.raw_events(spark, sf0001)
    req = jobs.sampling_requests(spark, sf0001)
    cal = {r.request_id: r.n_users for r in sampling.calibrate_sample(raw, req).collect()}
    for rid, n in cal.items():
        assert report[rid].users == n
    stored = spark.read.parquet(latest_version(spark, dest))
    assert set(stored.columns) == {"request_id", *RAW_COLUMNS}
    assert stored.count() == sum(r.events for r in report.values())
