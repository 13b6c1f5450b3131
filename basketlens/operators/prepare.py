"""Cleaning the raw log into prepared events, the input of every analysis.

Order matters: times are parsed first (so copies that differ only in the layout
of their time text become equal), then repeated rows are dropped, then rows
without a positive price.  Derived columns come last.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import parse_event_time
from basketlens.schema import PREPARED_COLUMNS, RAW_COLUMNS

#: As many hashes of repeated rows are sent to all tasks; a log with more is shuffled whole.
MOST_REPEATED = 5_000_000
#: About as many hashes are compared in one task, in some 100 MB.
HASHES_PER_TASK = 2_000_000


def normalize_time(raw: DataFrame) -> DataFrame:
    """event_time text -> zone-less UTC timestamp; unreadable text becomes NULL
    and the row stays."""
    return raw.withColumn("event_time", parse_event_time("event_time"))


def repeated_hashes(rows: DataFrame, per_task: int = HASHES_PER_TASK) -> DataFrame:
    """``_hash`` of the rows that occurs more than once, each a single time.

    The number of tasks follows the number of rows, so a task's memory does not.
    Few hashes repeat, so they are sorted there and not counted before the shuffle."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // per_task))
    nth = F.row_number().over(Window.partitionBy("_hash").orderBy("_hash"))
    hashes = rows.select(F.xxhash64(*rows.columns).alias("_hash")).repartition(tasks, "_hash")
    return hashes.withColumn("_nth", nth).where("_nth = 2").select("_hash")


def split_repeated(
    rows: DataFrame, store: Callable[[DataFrame], DataFrame], most: int = MOST_REPEATED
) -> tuple[DataFrame, DataFrame]:
    """Rows that occur once, and those that may occur several times.

    Equal rows have equal hashes.  So only hashes are shuffled to find the repeated
    ones, and a row with a hash of its own stays where it is.  Different rows that
    share a hash count as repeated, so the second part still has to be compared
    in full.  ``store`` keeps the repeated hashes, which are read twice.  If there
    are more than ``most``, the second part is the whole table."""
    marked = rows.withColumn("_hash", F.xxhash64(*rows.columns))
    repeated = store(repeated_hashes(rows))
    if repeated.count() > most:
        return rows.where(F.lit(False)), rows
    known = F.broadcast(repeated)
    once = marked.join(known, "_hash", "left_anti")
    return once.drop("_hash"), marked.join(known, "_hash", "left_semi").drop("_hash")


def drop_duplicate_events(
    df: DataFrame, cluster_by: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Keep one row of each set of rows equal in all nine columns (NULLs and
    NaNs compare equal).

    ``cluster_by`` optionally names a subset of the columns to hash-partition by
    first.  The de-duplication then runs inside those partitions, and a later
    grouping on the same columns (for instance the unit key) reuses them, so
    cleaning and grouping cost one shuffle instead of two.
    """
    if cluster_by:
        df = df.repartition(*[F.col(c) for c in cluster_by])
    return df.dropDuplicates([*by, *RAW_COLUMNS])


def keep_priced_events(df: DataFrame) -> DataFrame:
    """Keep rows with price > 0; zero, negative, NaN and NULL prices go."""
    p = F.col("price")
    return df.where((p > 0) & ~F.isnan(p))


def add_time_features(df: DataFrame) -> DataFrame:
    """hour (0-23, UTC), day_of_week (full English name) and date; NULL time
    gives NULL for all three."""
    t = F.col("event_time")
    return df.withColumns(
        {
            "hour": F.hour(t).cast("int"),
            "day_of_week": F.date_format(t, "EEEE"),
            "date": F.to_date(t),
        }
    )


def add_category_main(df: DataFrame) -> DataFrame:
    """category_main: category_code up to its first '.', the whole code when it
    has none, NULL when NULL."""
    return df.withColumn("category_main", F.substring_index(F.col("category_code"), ".", 1))


def prepare_events(
    raw: DataFrame,
    cluster_by: Sequence[str] = (),
    by: Sequence[str] = (),
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Raw log (nine columns, time as text) -> prepared events (thirteen columns).

    ``cluster_by`` is passed to ``drop_duplicate_events``.  ``by`` names extra
    columns that tag independent logs (for example several samples) held in
    one DataFrame: they are kept in front, and rows are only duplicates within
    the same tag.  With ``store``, which keeps a small table, only rows that may
    be copies are shuffled (see ``split_repeated``).  That reads the log three times,
    and pays where all its columns or its counts are needed.
    """

    def drop_copies(rows: DataFrame) -> DataFrame:
        if store is None:
            return drop_duplicate_events(rows, cluster_by, by)
        once, repeated = split_repeated(keep_priced_events(rows), store)
        return once.unionByName(drop_duplicate_events(repeated, cluster_by, by))

    return (
        raw.select(*by, *RAW_COLUMNS)
        .transform(normalize_time)
        .transform(drop_copies)
        .transform(keep_priced_events)
        .transform(add_time_features)
        .transform(add_category_main)
        .select(*by, *PREPARED_COLUMNS)
    )
