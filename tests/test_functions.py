"""The distributed helpers agree with brute-force computations on small inputs
built here, including ties, repeated values, negatives and single values."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlens.functions.columns import parse_event_time, round_half_even
from basketlens.functions.histogram import equal_width_histogram
from basketlens.functions.quantiles import exact_quantiles
from basketlens.functions.running import ranked_running_total


def _interpolated(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_sorting(spark, seed):
    rng = random.Random(seed)
    rows = []
    for g in range(4):
        n = rng.choice([1, 2, 7, 500, 3000])
        for _ in range(n):
            # Heavy ties: a third of the values are the same number.
            v = 5.0 if rng.random() < 0.33 else round(rng.gauss(0, 100), 2)
            rows.append((g, v))
    rows.append((9, None))
    df = spark.createDataFrame(rows, "g int, v double")
    probs = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p1": 1.0}
    got = {r.g: r for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    for g in range(4):
        vals = [v for gg, v in rows if gg == g]
        assert got[g].n == len(vals)
        for name, q in probs.items():
            assert getattr(got[g], name) == pytest.approx(_interpolated(vals, q), rel=1e-12, abs=1e-9)
    assert 9 not in got


def test_exact_quantiles_global_and_spark_median_agree(spark):
    rng = random.Random(7)
    rows = [(rng.choice([1.5, 2.5, rng.uniform(-10, 10)]),) for _ in range(20000)]
    df = spark.createDataFrame(rows, "v double")
    ours = exact_quantiles(df, "v", {"m": 0.5}).collect()[0].m
    theirs = df.agg(F.median("v")).collect()[0][0]
    assert ours == pytest.approx(theirs, rel=1e-12)


def test_ranked_running_total_equals_global_window(spark):
    rng = random.Random(11)
    rows = [(i, float(rng.choice([0.5, 1.0, 3.25, rng.uniform(0.01, 5000)]))) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v double")
    ours = {r.k: (r.rank, r.running) for r in ranked_running_total(df, "v", ["k"]).collect()}
    w = Window.orderBy(F.desc("v"), "k")
    plain = df.select(
        "k",
        F.row_number().over(w).alias("rank"),
        F.sum(F.col("v").cast("decimal(20,6)")).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias("running"),
    )
    for r in plain.collect():
        assert ours[r.k][0] == r.rank
        assert ours[r.k][1] == pytest.approx(r.running, rel=1e-12)


def test_histogram_bins_and_edges(spark):
    vals = [0.0, 0.5, 1.0, 1.0, 2.0, 9.999, 10.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
    rows = equal_width_histogram(df, "v", 10).orderBy("bin").collect()
    assert [r.bin for r in rows] == list(range(1, 11))
    assert sum(r["count"] for r in rows) == len(vals)
    for r in rows:
        inside = [v for v in vals if r.lower <= v < r.upper or (r.bin == 10 and v == r.upper)]
        assert r["count"] == len(inside)
    assert rows[-1].upper == 10.0


def test_histogram_constant_and_empty(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = equal_width_histogram(df, "v", 5).orderBy("bin").collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in rows] == [(1, 3.0, 3.0, 2)] + [
        (b, 3.0, 3.0, 0) for b in range(2, 6)
    ]
    assert equal_width_histogram(df.where(F.lit(False)), "v", 5).count() == 0


def test_round_half_even_like_numpy(spark):
    vals = [0.125, 1.015, 2.675, -0.125, 0.135, 12.5]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(round_half_even("v", 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in vals]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_time_parsing_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = [
            "2019-10-05 13:22:01 UTC",
            "2019-10-05T13:22:01Z",
            "2019-10-05 15:22:01+02:00",
            "2019-10-05 09:52:01-03:30",
            "2019-10-32 13:22:01 UTC",
            "2019-10-05 25:22:01 UTC",
            "2019-10-05 13:22:01",
            "",
            None,
        ]
        df = spark.createDataFrame([(t,) for t in texts], "s string")
        got = [r[0] for r in df.select(parse_event_time("s")).collect()]
        t = datetime.datetime(2019, 10, 5, 13, 22, 1)
        assert got == [t, t, t, t, None, None, None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
