"""Tables that survive a stopped rewrite, live results of an empty log, and edge cases of times and medians."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketlens.functions.columns import parse_event_time
from basketlens.operators.approx import approx_product_prices
from basketlens.operators.pricing import price_box_stats
from basketlens.plans import jobs
from basketlens.schema import PREPARED_SCHEMA, RAW_SCHEMA
from basketlens.sources.tables import latest_version, read_prepared_csv, rows_together, write_events_csv, write_table


def test_stopped_rewrite_leaves_the_old_table(spark, scratch_dir):
    good = spark.range(5)
    bad = spark.range(100, 110, 1, 2).select(F.when(F.col("id") < 109, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    write_table(good, scratch_dir)
    with pytest.raises(Exception, match="stop"):
        write_table(bad, scratch_dir)
    assert spark.read.parquet(latest_version(spark, scratch_dir)).count() == 5
    with pytest.raises(FileNotFoundError):
        latest_version(spark, os.path.join(scratch_dir, "none"))


def test_stopped_csv_rewrite_leaves_the_old_table(spark, scratch_dir):
    events = spark.createDataFrame([(None,) * 13], PREPARED_SCHEMA)
    write_events_csv(events, scratch_dir)
    with pytest.raises(Exception, match="stop"):
        write_events_csv(events.withColumn("brand", F.raise_error(F.lit("stop")).cast("string")), scratch_dir)
    assert read_prepared_csv(spark, scratch_dir).count() == 1


def test_live_results_of_a_log_without_valid_rows(spark, scratch_dir):
    row = ("2019-10-01 07:00:00 UTC", "view", 1, 10, "a.b", "x", 0.0, 7, "s")
    spark.createDataFrame([row], RAW_SCHEMA).write.parquet(f"{scratch_dir}/shop_events.parquet")
    assert jobs.streaming_prepared_events(spark, scratch_dir).count() == 0
    assert jobs.streaming_revenue_at_stake(spark, scratch_dir).count() == 0
    assert jobs.streaming_hourly_intensity(spark, scratch_dir).count() == 0
    assert jobs.streaming_global_funnel(spark, scratch_dir).count() == jobs.global_funnel(spark, scratch_dir).count()


def test_times_with_line_ends_or_impossible_offsets_are_null(spark):
    texts = ["2019-10-05 15:22:01+02:00\n", "2019-10-05 15:22:01+99:99", "2019-10-05 15:22:01+02:00"]
    times = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_time("t")).collect()]
    assert times[:2] == [None, None] and times[2].hour == 13


@pytest.mark.parametrize(("prices", "median"), [([1.0, 3.0], 2.0), ([1.0, 2.0, 4.0, 9.0], 3.0), ([5.0], 5.0)])
def test_approximate_median_of_few_values(spark, prices, median):
    rows = [(None, "view", i, None, None, None, p, 1, "s") for i, p in enumerate(prices)]
    assert approx_product_prices(spark.createDataFrame(rows, RAW_SCHEMA)).first().median_of_medians == median


def test_box_plot_reads_events_once_and_joins_nothing(spark):
    events = spark.createDataFrame([("view", float(p)) for p in [1, 2, 3, 4, 100]], "event_type string, price double")
    box = price_box_stats(events)
    assert "Join" not in box._jdf.queryExecution().executedPlan().toString()
    row = box.first()
    assert (row.q1, row.median, row.q3, row.whisker_low, row.whisker_high, row.outliers) == (2, 3, 4, 1, 4, 1)


def test_rows_for_folders_are_not_held_by_the_shuffle(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    try:
        plan = rows_together(spark.range(10), "id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert "200), REBALANCE_PARTITIONS_BY_COL" in plan
