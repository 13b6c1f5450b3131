"""Dashboard filters: hour range, category and brand lists, buyer segment.

Filters act on events, before units exist, so a filter that cuts off a
purchase makes its cart look abandoned.  Buyer segments always come from the
whole unfiltered log.

Many saved filter sets are applied in one pass: each set is expanded to the
hours it covers, and events meet their filter sets through an equi-join on
the hour (the expanded table has at most 24 rows per set and is broadcast by
Spark's size check).  Category, brand and segment tests then run on the joined
rows.  Every analysis accepts ``by=["filter_id"]`` and so runs for all sets in
one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import non_empty_or_all
from basketlens.operators.retention import buyer_segments, purchases
from basketlens.schema import PREPARED_COLUMNS

FILTER_KEY = "filter_id"

#: As many buyers are sent to all tasks with their segments; with more, events are shuffled by user.
MOST_BUYERS = 10_000_000


def filter_events(
    ev: DataFrame,
    hours: tuple[int, int] = (0, 23),
    categories: Sequence[str] = (),
    brands: Sequence[str] = (),
) -> DataFrame:
    """One filter set given as arguments: inclusive hour range (NULL hours never
    pass) and category and brand lists (empty means no test; NULL never
    matches a non-empty list)."""
    lo, hi = hours
    cond = F.col("hour").between(lo, hi)
    if categories:
        cond = cond & F.col("category_main").isin(*categories)
    if brands:
        cond = cond & F.col("brand").isin(*brands)
    return ev.where(F.coalesce(cond, F.lit(False)))


def filter_segment(ev: DataFrame, segment: str, segments: DataFrame) -> DataFrame:
    """Events of buyers labelled ``segment`` in ``segments`` (user_id, segment);
    'all' keeps everything, non-buyers included."""
    if segment == "all":
        return ev
    chosen = segments.where(F.col("segment") == segment).select("user_id")
    return ev.join(chosen, "user_id", "left_semi")


def apply_filter_sets(labelled: DataFrame, filters: DataFrame) -> DataFrame:
    """Rows of ``labelled`` that pass each filter set, tagged with ``filter_id``.

    Rows have ``hour``, ``category_main``, ``brand`` and the buyer's ``_user_segment``."""
    hours = filters.where(F.col("hour_from") <= F.col("hour_to")).select(
        FILTER_KEY,
        "categories",
        "brands",
        F.col("segment").alias("_segment"),
        F.explode(F.sequence("hour_from", "hour_to")).alias("hour"),
    )
    segment_ok = (F.col("_segment") == "all") | (
        F.col("_user_segment").isNotNull() & (F.col("_user_segment") == F.col("_segment"))
    )
    return (
        labelled.join(hours, "hour")
        .where(
            non_empty_or_all(F.col("categories"), F.col("category_main"))
            & non_empty_or_all(F.col("brands"), F.col("brand"))
            & segment_ok
        )
        .select(FILTER_KEY, *labelled.columns)
    )


def with_user_segment(ev: DataFrame, most: int = MOST_BUYERS) -> DataFrame:
    """Events with the buyer segment of their user, null for users who bought nothing.

    Few users buy, so their segments go to the events, which stay where they are."""
    segments = buyer_segments(ev).withColumnRenamed("segment", "_user_segment")
    if purchases(ev).agg(F.approx_count_distinct("user_id")).first()[0] <= most:
        segments = F.broadcast(segments)
    return ev.join(segments, "user_id", "left")


def segment_filtered_events(ev: DataFrame, filters: DataFrame) -> DataFrame:
    """For every filter set, the prepared events that pass it, tagged with
    ``filter_id``."""
    return apply_filter_sets(with_user_segment(ev), filters).select(FILTER_KEY, *PREPARED_COLUMNS)


def every_filter(filters: DataFrame, per_filter: DataFrame, counts: Sequence[str] = ()) -> DataFrame:
    """One row per filter set: ``per_filter`` left-joined to the filter ids,
    with the ``counts`` columns set to 0 where a set kept nothing."""
    out = filters.select(FILTER_KEY).join(per_filter, FILTER_KEY, "left")
    for c in counts:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return out
