"""Runnable analyses over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``shop_events.parquet`` and, where needed, ``dashboard_filters.parquet`` and
``sampling_requests.parquet``), builds the analysis lazily over the whole log
and returns its DataFrame.  Nothing is collected; the caller decides whether
to show, store or count the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from basketlens.functions.histogram import equal_width_histogram
from basketlens.operators import (
    abandonment,
    approx,
    brands,
    campaigns,
    comparison,
    concentration,
    date_summaries,
    filters,
    funnel,
    kpis,
    pricing,
    profile,
    retention,
    retired,
    returns,
    sampling,
    saved_filters,
    sessions,
    timing,
    units,
)
from basketlens.operators.prepare import prepare_events as prepare
from basketlens.operators.quality_gate import store_checked_log
from basketlens.schema import PREPARED_COLUMNS, PREPARED_SCHEMA, UNIT
from basketlens.sources.tables import (
    read_dashboard_filters,
    read_events_parquet,
    read_prepared_csv,
    read_sampling_requests,
    read_shop_events,
    write_events_csv,
    write_table,
)
from basketlens.functions.columns import count_where
from basketlens.sources.workspace import materialize, new_run_folder


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    return read_shop_events(spark, root)


def prepared_events(spark: SparkSession, root: str) -> DataFrame:
    return prepare(read_shop_events(spark, root))


def unrepeated_events(spark: SparkSession, root: str) -> DataFrame:
    """The prepared events, with copies found beforehand by their hashes.

    Cheaper than ``prepared_events`` where copies have to be dropped; where they
    change nothing, as for flags and earliest times, Spark leaves that step out there."""
    return prepare(read_shop_events(spark, root), store=materialize)


def events_together(spark: SparkSession, root: str, *keys: str) -> DataFrame:
    """The prepared events, with those of equal ``keys`` in one task.

    Dropping copies and grouping by these keys then share one shuffle and one pass over the log."""
    return prepare(read_shop_events(spark, root), cluster_by=keys)


def dashboard_filters(spark: SparkSession, root: str) -> DataFrame:
    return read_dashboard_filters(spark, root)


def sampling_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_sampling_requests(spark, root)


# Ingest, prepare, export -------------------------------------------------------

def store_raw_log(spark: SparkSession, source: str, dest: str) -> DataFrame:
    """Read the raw log (Parquet, or CSV when ``source`` ends in .csv) with its
    declared nine-column schema and store it unchanged as Parquet at ``dest``,
    replacing any previous table there.  Returns the stored table."""
    from basketlens.sources.tables import read_events_csv

    raw = read_events_csv(spark, source) if source.endswith(".csv") else read_events_parquet(spark, source)
    return read_events_parquet(spark, write_table(raw, dest))


def store_prepared_events(spark: SparkSession, raw_path: str, dest: str) -> DataFrame:
    """Prepare the raw log at ``raw_path`` and store it at ``dest`` as Parquet,
    one folder per date, replacing any previous table there."""
    stored = write_table(prepare(read_events_parquet(spark, raw_path), store=materialize), dest, partition_by=("date",))
    return read_prepared_table(spark, stored)


def read_prepared_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PREPARED_SCHEMA).parquet(path).select(*PREPARED_COLUMNS)


def ingest_raw_log(spark: SparkSession, root: str) -> DataFrame:
    """Store the raw log unchanged as a Parquet table (a new folder under the
    shared checkpoint folder) and return the stored table."""
    dest = new_run_folder(spark, "raw_log")
    return store_raw_log(spark, f"{root}/shop_events.parquet", dest)


def prepare_events(spark: SparkSession, root: str) -> DataFrame:
    """Store the prepared events as a Parquet table partitioned by date (a new
    folder under the shared checkpoint folder) and return the stored table."""
    dest = new_run_folder(spark, "prepared_events")
    return store_prepared_events(spark, f"{root}/shop_events.parquet", dest)


def quarantined_events(spark: SparkSession, root: str) -> DataFrame:
    return store_checked_log(raw_events(spark, root), new_run_folder(spark, "checked_log"))


def export_events_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the prepared events as CSV with a header (a new folder under the
    shared checkpoint folder) and return them read back from the files."""
    dest = new_run_folder(spark, "prepared_csv")
    write_events_csv(unrepeated_events(spark, root), dest)
    return read_prepared_csv(spark, dest)


# Funnel and abandonment -------------------------------------------------------

def unit_flags(spark: SparkSession, root: str) -> DataFrame:
    return units.unit_flags(prepared_events(spark, root))


def global_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.global_funnel(prepared_events(spark, root))


def funnel_stage_shares(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_stage_shares(prepared_events(spark, root))


def category_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.category_funnel(prepared_events(spark, root), min_units=500)


def brand_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.brand_funnel(prepared_events(spark, root), min_units=500)


def closing_gap(spark: SparkSession, root: str) -> DataFrame:
    return funnel.closing_gap(prepared_events(spark, root), min_units=500)


def abandonment_summary(spark: SparkSession, root: str) -> DataFrame:
    return abandonment.abandonment_summary(prepared_events(spark, root))


def abandonment_by_category(spark: SparkSession, root: str) -> DataFrame:
    return abandonment.abandonment_by_category(prepared_events(spark, root), min_units=500)


def abandoned_units(spark: SparkSession, root: str) -> DataFrame:
    return abandonment.abandoned_units(prepared_events(spark, root))


def revenue_at_stake(spark: SparkSession, root: str) -> DataFrame:
    return abandonment.revenue_at_stake(prepared_events(spark, root))


def revenue_at_stake_total(spark: SparkSession, root: str) -> DataFrame:
    return abandonment.revenue_at_stake_total(prepared_events(spark, root))


def recovery_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return abandonment.recovery_scenarios(prepared_events(spark, root))


def stake_top_n_and_rest(spark: SparkSession, root: str) -> DataFrame:
    return abandonment.stake_top_n_and_rest(prepared_events(spark, root), n=3)


# Brands and option lists -------------------------------------------------------

def brand_mix(spark: SparkSession, root: str) -> DataFrame:
    return brands.brand_mix(prepared_events(spark, root), "electronics", min_carts=100)


def brand_coverage(spark: SparkSession, root: str) -> DataFrame:
    return brands.brand_coverage(prepared_events(spark, root), "electronics")


def top_cart_brands(spark: SparkSession, root: str) -> DataFrame:
    return brands.top_cart_brands(prepared_events(spark, root), "electronics", min_carts=100, n=8)


def brand_revenue_at_stake(spark: SparkSession, root: str) -> DataFrame:
    return brands.brand_revenue_at_stake(prepared_events(spark, root), "electronics", min_carts=100)


def category_options(spark: SparkSession, root: str) -> DataFrame:
    return brands.category_options(prepared_events(spark, root))


def top_brands_by_events(spark: SparkSession, root: str) -> DataFrame:
    return brands.top_brands_by_events(prepared_events(spark, root), n=30)


# Buyers and retention ----------------------------------------------------------

def buyer_stats(spark: SparkSession, root: str) -> DataFrame:
    return retention.buyer_stats(prepared_events(spark, root))


def recurrence(spark: SparkSession, root: str) -> DataFrame:
    return retention.recurrence(prepared_events(spark, root))


def buyer_segments(spark: SparkSession, root: str) -> DataFrame:
    return retention.buyer_segments(prepared_events(spark, root))


def occasion_distribution(spark: SparkSession, root: str) -> DataFrame:
    return retention.occasion_distribution(prepared_events(spark, root))


def retention_upside(spark: SparkSession, root: str) -> DataFrame:
    return retention.retention_upside(prepared_events(spark, root), rate=0.05)


def purchase_occasions(spark: SparkSession, root: str) -> DataFrame:
    return retention.purchase_occasions(prepared_events(spark, root))


def repurchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    return retention.repurchase_pairs(prepared_events(spark, root))


def repurchase_timing(spark: SparkSession, root: str) -> DataFrame:
    return retention.repurchase_timing(prepared_events(spark, root))


def item_recurrence(spark: SparkSession, root: str) -> DataFrame:
    return retention.item_recurrence(prepared_events(spark, root))


def repurchase_days_histogram(spark: SparkSession, root: str) -> DataFrame:
    pairs = retention.repurchase_pairs(prepared_events(spark, root))
    return equal_width_histogram(pairs.where(F.col("days") <= 30), "days", 30).orderBy("bin")


def daily_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    return retention.daily_sales_trend(prepared_events(spark, root))


# Sessions and comparisons ------------------------------------------------------

def session_length_profile(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_length_profile(prepared_events(spark, root), materialize)


def behaviour_signals(spark: SparkSession, root: str) -> DataFrame:
    return sessions.behaviour_signals(unrepeated_events(spark, root), materialize)


def compared_products(spark: SparkSession, root: str) -> DataFrame:
    return comparison.compared_products(prepared_events(spark, root), top=3)


# Campaigns ---------------------------------------------------------------------

def cart_recovery_list(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.cart_recovery_list(events_together(spark, root, "user_id"))


def repurchase_nudges(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.repurchase_nudges(prepared_events(spark, root))


def purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Who buys in the last week of October 2019, from what they did before."""
    columns = ("user_id", "user_session", "product_id", "event_type", "event_time")
    events = materialize(unrepeated_events(spark, root).select(*columns))
    return campaigns.purchase_propensity(events, "2019-10-25", store=materialize)


# Timing ------------------------------------------------------------------------

def hourly_intensity(spark: SparkSession, root: str) -> DataFrame:
    return timing.hourly_intensity(prepared_events(spark, root))


def peak_intensity_hour(spark: SparkSession, root: str) -> DataFrame:
    return timing.peak_intensity_hour(prepared_events(spark, root))


def weekday_hour_intensity(spark: SparkSession, root: str) -> DataFrame:
    return timing.weekday_hour_intensity(prepared_events(spark, root))


def cart_removal_rate(spark: SparkSession, root: str) -> DataFrame:
    return abandonment.cart_removal_rate(prepared_events(spark, root))


def purchases_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return timing.purchases_by_hour(prepared_events(spark, root))


def purchases_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return timing.purchases_by_weekday(prepared_events(spark, root))


def category_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return timing.category_hour_profile(prepared_events(spark, root), top=5)


def category_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    return timing.category_peak_hours(prepared_events(spark, root), top=5)


def decision_times(spark: SparkSession, root: str) -> DataFrame:
    return timing.decision_times(prepared_events(spark, root))


def decision_speed(spark: SparkSession, root: str) -> DataFrame:
    return timing.decision_speed(prepared_events(spark, root))


def decision_time_buckets(spark: SparkSession, root: str) -> DataFrame:
    return timing.decision_time_buckets(prepared_events(spark, root))


def describe_decision_minutes(spark: SparkSession, root: str) -> DataFrame:
    times = timing.decision_times(prepared_events(spark, root))
    return profile.describe_numeric(times.where(F.col("minutes") >= 0), "minutes")


def decision_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    times = timing.decision_times(prepared_events(spark, root))
    m = F.col("minutes")
    return equal_width_histogram(times.where((m >= 0) & (m <= 60)), "minutes", 30).orderBy("bin")


# Prices ------------------------------------------------------------------------

def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return returns.retention_cohorts(prepared_events(spark, root))


def abandoned_cart_returns(spark: SparkSession, root: str) -> DataFrame:
    carts = abandonment.abandoned_units(units.events_of_open_carts(events_together(spark, root, *UNIT)))
    return returns.abandoned_cart_returns(prepared_events(spark, root), carts=materialize(carts))


def date_range_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store one summary per date and answer every range of dates from them alone."""
    summaries = date_summaries.date_summaries(prepared_events(spark, root))
    stored = write_table(summaries, new_run_folder(spark, "date_summaries"))
    ranges = date_summaries.date_range_summary(spark.read.schema(summaries.schema).parquet(stored))
    return ranges.orderBy("date_from", "date_to")


def price_by_event_type(spark: SparkSession, root: str) -> DataFrame:
    return pricing.price_by_event_type(prepared_events(spark, root))


def price_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return pricing.price_box_stats(prepared_events(spark, root))


def event_price_histogram(spark: SparkSession, root: str) -> DataFrame:
    return pricing.event_price_histogram(prepared_events(spark, root), bins=60)


def category_prices(spark: SparkSession, root: str) -> DataFrame:
    return pricing.category_prices(prepared_events(spark, root))


def price_vs_conversion(spark: SparkSession, root: str) -> DataFrame:
    return pricing.price_vs_conversion(prepared_events(spark, root), min_units=500)


def product_prices(spark: SparkSession, root: str) -> DataFrame:
    return pricing.product_prices(raw_events(spark, root))


def product_price_histogram(spark: SparkSession, root: str) -> DataFrame:
    return pricing.product_price_histogram(raw_events(spark, root), bins=60)


# Concentration -----------------------------------------------------------------

def revenue_pareto(spark: SparkSession, root: str) -> DataFrame:
    return concentration.revenue_pareto(prepared_events(spark, root))


def pareto_thresholds(spark: SparkSession, root: str) -> DataFrame:
    return concentration.pareto_thresholds(prepared_events(spark, root))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return concentration.category_revenue_share(prepared_events(spark, root), n=8)


# Profiling of the raw log ------------------------------------------------------

def log_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.log_summary(raw_events(spark, root))


def event_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return profile.event_type_mix(raw_events(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_profile(raw_events(spark, root))


def duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_events(spark, root)
    return profile.duplicate_profile(raw, profile.row_groups(raw, materialize))


def cardinality_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.cardinality_profile(raw_events(spark, root), prepared_events(spark, root))


def describe_price(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe_price(raw_events(spark, root))


def quality_issues(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_events(spark, root)
    return profile.quality_issues(raw, profile.row_groups(raw, materialize))


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_events(spark, root)
    return profile.cleaning_audit(raw, profile.row_groups(raw, materialize))


# Dashboard ---------------------------------------------------------------------

def segment_filtered_events(spark: SparkSession, root: str) -> DataFrame:
    return filters.segment_filtered_events(unrepeated_events(spark, root), dashboard_filters(spark, root))


def filtered_brand_mix(spark: SparkSession, root: str) -> DataFrame:
    return saved_filters.brand_mix(unrepeated_events(spark, root), dashboard_filters(spark, root), "electronics", min_carts=100)


def filtered_revenue_at_stake(spark: SparkSession, root: str) -> DataFrame:
    return saved_filters.revenue_at_stake(unrepeated_events(spark, root), dashboard_filters(spark, root))


def filtered_abandonment_by_category(spark: SparkSession, root: str) -> DataFrame:
    categories = saved_filters.abandonment_by_category(prepared_events(spark, root), dashboard_filters(spark, root), 500)
    return categories.select(
        "filter_id", "category_main", "units", "reached_cart", "purchased", "abandoned", "abandon_rate"
    )


def filtered_repurchase_timing(spark: SparkSession, root: str) -> DataFrame:
    saved = dashboard_filters(spark, root)
    per_filter = saved_filters.repurchase_timing(prepared_events(spark, root), saved, materialize)
    return filters.every_filter(saved, per_filter, counts=("n_recurrent", "n_cat_pairs")).orderBy("filter_id")


def filtered_hourly_intensity(spark: SparkSession, root: str) -> DataFrame:
    return timing.filtered_hourly_intensity(prepared_events(spark, root), dashboard_filters(spark, root))


def filtered_price_vs_conversion(spark: SparkSession, root: str) -> DataFrame:
    return saved_filters.price_vs_conversion(unrepeated_events(spark, root), dashboard_filters(spark, root), 500, materialize)


def filtered_decision_speed(spark: SparkSession, root: str) -> DataFrame:
    saved = dashboard_filters(spark, root)
    per_filter = saved_filters.decision_speed(unrepeated_events(spark, root), saved, materialize)
    return filters.every_filter(saved, per_filter, counts=("n_units", "n_neg", "n_valid")).orderBy("filter_id")


def dashboard_anchor_kpis(spark: SparkSession, root: str) -> DataFrame:
    columns = ("user_id", *UNIT, "event_type", "event_time", "category_main", "price")
    return kpis.anchor_kpis(materialize(unrepeated_events(spark, root).select(*columns)), "electronics", materialize)


def dashboard_filtered_kpis(spark: SparkSession, root: str) -> DataFrame:
    return saved_filters.dashboard_kpis(unrepeated_events(spark, root), dashboard_filters(spark, root), materialize)


# Sampling ----------------------------------------------------------------------

def calibrate_sample(spark: SparkSession, root: str) -> DataFrame:
    return sampling.calibrate_sample(raw_events(spark, root), sampling_requests(spark, root)).drop("salt")


def sample_users(spark: SparkSession, root: str) -> DataFrame:
    return sampling.sample_users(raw_events(spark, root), sampling_requests(spark, root))


def user_sample(spark: SparkSession, root: str) -> DataFrame:
    """Store the events of every request's chosen users and return the stored rows."""
    sample = sampling.user_sample(raw_events(spark, root), sampling_requests(spark, root))
    return _stored_sample(spark, sample, new_run_folder(spark, "user_sample"))


def event_sample(spark: SparkSession, root: str) -> DataFrame:
    """Store every request's sample of single events and return the stored rows."""
    sample = sampling.event_sample(raw_events(spark, root), sampling_requests(spark, root), materialize)
    return _stored_sample(spark, sample, new_run_folder(spark, "event_sample"))


def _stored_sample(spark: SparkSession, sample: DataFrame, dest: str) -> DataFrame:
    path = write_table(sample, dest, partition_by=("request_id",))
    return spark.read.schema(sample.schema).parquet(path).select(*sample.columns)


def sample_report(spark: SparkSession, root: str) -> DataFrame:
    """Store every requested sample, then count its events by type, users and sessions."""
    return store_samples(spark, root, new_run_folder(spark, "samples"))


def store_samples(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """The sampling job: store every request's sample (whole users or single
    events, all nine raw columns, uncleaned) as a Parquet table at ``dest``
    with one folder per request, and report events, users and sessions per
    sample."""
    raw = raw_events(spark, root)
    req = sampling_requests(spark, root)
    samples = sampling.user_sample(raw, req).unionByName(sampling.event_sample(raw, req, materialize))
    stored = _stored_sample(spark, samples, dest)
    of_type = lambda name: count_where(F.col("event_type") == name)
    counts = stored.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("user_session").alias("sessions"),
        of_type("view").alias("views"),
        of_type("cart").alias("carts"),
        of_type("purchase").alias("purchases"),
    )
    asked = req.where(F.col("method").isin("users", "events")).select("request_id", "method", "target_events")
    return asked.join(counts, "request_id", "left").na.fill(0, counts.columns[1:]).orderBy("request_id")


# Retired definitions -----------------------------------------------------------

def event_ratio_funnel(spark: SparkSession, root: str) -> DataFrame:
    return retired.event_ratio_funnel(prepared_events(spark, root))


def session_abandonment(spark: SparkSession, root: str) -> DataFrame:
    return retired.session_abandonment(prepared_events(spark, root))


def session_decision_speed(spark: SparkSession, root: str) -> DataFrame:
    return retired.session_decision_speed(prepared_events(spark, root))


def sampling_comparison(spark: SparkSession, root: str) -> DataFrame:
    return retired.sampling_comparison(raw_events(spark, root), sampling_requests(spark, root), materialize)


# Approximate variants ----------------------------------------------------------

def approx_log_summary(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_log_summary(raw_events(spark, root))


def approx_cardinality_profile(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_cardinality_profile(raw_events(spark, root), prepared_events(spark, root))


def approx_decision_speed(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_decision_speed(prepared_events(spark, root))


def approx_repurchase_timing(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_repurchase_timing(prepared_events(spark, root))


def approx_product_prices(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_product_prices(raw_events(spark, root))


# Streaming ---------------------------------------------------------------------

def _run_live(spark: SparkSession, root: str, wanted: tuple[str, ...]) -> str:
    from basketlens.streaming.live import start_live_preparation

    base = new_run_folder(spark, "live")
    query = start_live_preparation(
        spark,
        f"{root}/shop_events.parquet",
        table=f"{base}/prepared_events",
        checkpoint=f"{base}/checkpoint",
        results=f"{base}/results" if wanted else None,
        wanted=wanted,
    )
    query.awaitTermination()
    return base


def streaming_prepared_events(spark: SparkSession, root: str) -> DataFrame:
    from basketlens.streaming.live import read_prepared

    base = _run_live(spark, root, ())
    return read_prepared(spark, f"{base}/prepared_events")


def streaming_revenue_at_stake(spark: SparkSession, root: str) -> DataFrame:
    from basketlens.streaming.live import latest_result

    base = _run_live(spark, root, ("revenue_at_stake",))
    return latest_result(spark, f"{base}/results/revenue_at_stake").orderBy(
        F.desc("revenue_at_stake"), "category_main"
    )


def streaming_global_funnel(spark: SparkSession, root: str) -> DataFrame:
    from basketlens.streaming.live import latest_result

    base = _run_live(spark, root, ("global_funnel",))
    return latest_result(spark, f"{base}/results/global_funnel")


def streaming_hourly_intensity(spark: SparkSession, root: str) -> DataFrame:
    from basketlens.streaming.live import latest_result

    base = _run_live(spark, root, ("hourly_intensity",))
    return latest_result(spark, f"{base}/results/hourly_intensity").orderBy("hour")


def notebook_analysis(spark: SparkSession, root: str) -> DataFrame:
    from basketlens.plans.notebook import notebook_analysis as run

    return run(spark, root)
