"""Keeping prepared events and headline results current as the log arrives.

The raw log is read as a file stream (``readStream``) with the nine-column
schema; every micro-batch goes through ``foreachBatch``:

1. The batch is prepared exactly like the batch job (time parsing, copies
   dropped, positive prices).
2. Rows already in the stored prepared table are removed by a null-safe
   anti-join.  The table is partitioned by date and only the dates present in
   the batch are read, so the check costs a few days of data even though a
   copy may arrive long after its original.  The same anti-join makes a
   re-executed batch (after a crash) append nothing twice.
3. The new rows are appended (no state store, no unbounded in-memory state).
4. Result tables are republished from partial counts, of which only those are
   renewed that the batch touched: hour-of-day counts per date, and units per
   bucket of sessions.  All events of a session lie in one bucket, so a bucket's units
   are complete; the more buckets, the fewer events a small batch has to read again.

Progress lives in the checkpoint folder, so a stopped query resumes where it
stopped and neither loses nor repeats a row.  Each publication is a new version
of its table, and ``latest_result`` reads the newest complete one, so half a
version left by a stop is never read.  A running query removes its own old versions.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.columns import MONEY_TYPE, ratio
from basketlens.operators.funnel import funnel_from_units
from basketlens.operators.prepare import prepare_events
from basketlens.operators.timing import hourly_counts, intensity_from_counts
from basketlens.operators.units import events_near, unit_flags, unit_summary
from basketlens.schema import CART, PREPARED_COLUMNS, PREPARED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, UNIT
from basketlens.sources.tables import CSV_OPTIONS, Publisher, latest_version, rows_together

BUCKET = "session_bucket"
RESULTS = ("revenue_at_stake", "global_funnel", "hourly_intensity")


def _stream_path(source: str) -> str:
    """A file-stream path for ``source``: a folder as is; a single file as a
    glob that matches only that file (file sources need a folder or a glob)."""
    if os.path.isdir(source) or not os.path.basename(source):
        return source
    folder, name = os.path.split(source)
    return os.path.join(folder, f"{name[:-1]}[{name[-1]}]")


def raw_event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw log as a stream: Parquet files (or CSV files when ``source``
    ends in .csv), read in arrival order with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = _stream_path(source)
    if source.endswith(".csv"):
        # A file is read as a whole, so fields may hold line breaks.
        return reader.options(header=True, multiLine=True, enforceSchema=False, **CSV_OPTIONS).csv(path).select(*RAW_COLUMNS)
    return reader.parquet(path).select(*RAW_COLUMNS)


def read_prepared(spark: SparkSession, table: str) -> DataFrame:
    return _read_bucketed(spark, table).select(*PREPARED_COLUMNS)


def _read_bucketed(spark: SparkSession, table: str) -> DataFrame:
    """Prepared events with the bucket of their session."""
    return spark.read.schema(T.StructType([*PREPARED_SCHEMA, T.StructField(BUCKET, T.IntegerType())])).parquet(table)


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _on_dates(dates: Sequence[date | None]) -> Column:
    """Whether a row's date is one of ``dates``, where null equals null."""
    known = [d for d in dates if d is not None]
    on = F.coalesce(F.col("date").isin(*known), F.lit(False)) if known else F.lit(False)
    return on | F.col("date").isNull() if None in dates else on


def append_new_prepared(
    spark: SparkSession,
    batch: DataFrame,
    table: str,
    buckets: int,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[list[date | None], list[int]]:
    """Prepare ``batch``, drop rows the stored table already holds, append the
    rest to ``table`` (partitioned by date and session bucket).  Returns the dates and
    buckets of the batch, also of rows stored before, since a stopped run may not have
    counted these.  A first batch of which nothing remains creates an empty table.
    ``store`` goes to ``prepare_events``."""
    bucket = F.pmod(F.xxhash64("user_session"), F.lit(buckets)).cast("int")
    fresh = prepare_events(batch, store=store).withColumn(BUCKET, bucket)
    # Copies touch nothing else, so here Spark leaves out dropping them.
    touched = prepare_events(batch).withColumn(BUCKET, bucket).agg(F.collect_set(F.struct("date")), F.collect_set(BUCKET)).first()
    dates = [r["date"] for r in touched[0]]
    if _table_exists(spark, table):
        stored = read_prepared(spark, table).where(_on_dates(dates))
        same = [fresh[c].eqNullSafe(stored[c]) for c in RAW_COLUMNS]
        fresh = fresh.join(stored, same, "left_anti")
    rows_together(fresh, "date", BUCKET).write.mode("append").partitionBy("date", BUCKET).parquet(table)
    return dates, touched[1]


def latest_result(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete publication under ``folder``."""
    return spark.read.parquet(latest_version(spark, folder))


def _renew(
    publisher: Publisher, events: DataFrame, count: Callable[[DataFrame], DataFrame], touched: Column, folder: str
) -> DataFrame:
    """Partial counts of the ``events`` that a batch touched, with those of the last complete version for
    all else.  Without such a version all events are counted."""
    spark = events.sparkSession
    if _table_exists(spark, folder):
        counts = count(events.where(touched)).unionByName(latest_result(spark, folder).where(~touched))
    else:
        counts = count(events)
    return publisher.write(counts, folder)


def unit_counts(events: DataFrame) -> DataFrame:
    """Units of each session bucket by their flags: their number ``n``."""
    return unit_flags(events, [BUCKET]).groupBy(BUCKET, "has_view", "has_cart", "has_purchase").agg(F.count(F.lit(1)).alias("n"))


def stake_counts(events: DataFrame) -> DataFrame:
    """Abandoned carts of each session bucket by category: their number ``n`` and their exact ``value``."""
    carted = events_near(events.dropna(subset=list(UNIT)), (CART,))
    return (
        unit_summary(carted, [BUCKET])
        .where("has_cart and not has_purchase and category_main is not null")
        .groupBy(BUCKET, "category_main")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast(MONEY_TYPE)).alias("value"))
    )


def funnel_from_counts(counts: DataFrame) -> DataFrame:
    """``global_funnel`` plus abandoned carts and the abandonment rate."""
    return funnel_from_units(counts, times="n").select(
        "*",
        (F.col("reached_cart") - F.col("purchased")).alias("abandoned"),
        (F.lit(100.0) - F.col("cart_to_purchase")).alias("abandon_rate"),
    )


def stake_from_counts(counts: DataFrame) -> DataFrame:
    """``revenue_at_stake`` out of ``stake_counts``."""
    return (
        counts.groupBy("category_main")
        .agg(F.sum("n").alias("carts"), F.sum("value").cast("double").alias("revenue_at_stake"))
        .withColumn("avg_ticket", ratio("revenue_at_stake", "carts"))
    )


def _batch_handler(
    spark: SparkSession, table: str, results: str | None, wanted: tuple[str, ...], buckets: int
) -> Callable[[DataFrame, int], None]:
    publisher = Publisher(spark)
    folder = lambda name: os.path.join(results, name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keep = lambda df: publisher.write(df, f"{table}_repeated")
        dates, touched = append_new_prepared(spark, batch, table, buckets, keep)
        if not results:
            return
        events = _read_bucketed(spark, table)
        if "hourly_intensity" in wanted:
            on = _on_dates(dates)
            hours = _renew(publisher, events, lambda ev: hourly_counts(ev, ("date",)), on, folder("_hourly_counts"))
            publisher.write(intensity_from_counts(hours), folder("hourly_intensity"))
        inside = F.col(BUCKET).isin(*touched)
        if "revenue_at_stake" in wanted:
            carts = _renew(publisher, events, stake_counts, inside, folder("_stake_counts"))
            publisher.write(stake_from_counts(carts), folder("revenue_at_stake"))
        if "global_funnel" in wanted:
            units = _renew(publisher, events, unit_counts, inside, folder("_flag_counts"))
            publisher.write(funnel_from_counts(units), folder("global_funnel"))

    return handle


def start_live_preparation(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    results: str | None = None,
    wanted: tuple[str, ...] = RESULTS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    buckets: int = 16,
) -> StreamingQuery:
    """Start the stream from ``source`` into the prepared ``table``,
    republishing the ``wanted`` results under ``results`` after each batch.
    ``checkpoint`` keeps progress; a restart with the same folders resumes.
    A table keeps the number of ``buckets`` it began with; a log with many
    sessions in each batch needs more than there are sessions to read little again."""
    stream = raw_event_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_batch_handler(spark, table, results, wanted, buckets)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
