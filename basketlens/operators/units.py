"""The unit grain: one product looked at within one session.

Funnels count units rather than events because repeated views would inflate an
event-count denominator.  One grouping by unit yields everything the funnel,
abandonment and decision-time operators need, so those operators share it
instead of grouping the events again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import first_non_null_by_time, is_type
from basketlens.schema import CART, PURCHASE, UNIT, VIEW

#: Bits of the bitmap that tells which units to look at: 16 MB.
BITS = 1 << 27


def _with_keys(ev: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return ev.where(cond)


def flag_aggregates() -> list:
    return [
        F.bool_or(is_type(VIEW)).alias("has_view"),
        F.bool_or(is_type(CART)).alias("has_cart"),
        F.bool_or(is_type(PURCHASE)).alias("has_purchase"),
    ]


def unit_flags(ev: DataFrame, by: Sequence[str] = (), unit: Sequence[str] = UNIT) -> DataFrame:
    """One row per unit with has_view, has_cart and has_purchase.

    A flag is true when the unit has an event of exactly that type; event order,
    repeats and time do not matter.  Events lacking a unit key are ignored.
    ``by`` adds leading grouping columns (for example a filter id).
    """
    keys = [*by, *unit]
    return _with_keys(ev, unit).groupBy(*keys).agg(*flag_aggregates())


def events_of_open_carts(ev: DataFrame, keys: Sequence[str] = UNIT) -> DataFrame:
    """All events of the groups of equal ``keys`` that have a cart event and no purchase.

    Few groups do, so what is costly, such as medians, need not be found for the others."""
    has = lambda event_type: F.max(is_type(event_type)).over(Window.partitionBy(*keys))
    flagged = ev.withColumns({"_carted": has(CART), "_bought": has(PURCHASE)})
    return flagged.where("_carted and not _bought").drop("_carted", "_bought")


def events_near(ev: DataFrame, event_types: Sequence[str], keys: Sequence[str] = UNIT) -> DataFrame:
    """All events of the units that have an event of one of ``event_types``, and a few of others.

    Few units are carted or bought.  A bitmap of their hashes goes to all tasks and each
    event tests one bit, so most events need not be shuffled to find these units.  The
    bitmap has ``BITS`` bits however many units there are; when it fills up, more events pass."""
    code = F.pmod(F.xxhash64(*keys), F.lit(BITS)) + 1
    at = F.bitmap_bit_position(code)
    marked = ev.where(F.col("event_type").isin(*event_types))
    bits = marked.groupBy(F.bitmap_bucket_number(code).alias("_bucket")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (
        ev.withColumn("_bucket", F.bitmap_bucket_number(code))
        .join(F.broadcast(bits), "_bucket")
        .where(F.getbit(byte, (at % 8).cast("int")) == 1)
        .select(*ev.columns)
    )


def unit_summary(ev: DataFrame, by: Sequence[str] = (), unit: Sequence[str] = UNIT) -> DataFrame:
    """One row per unit with the three flags, the median price of all its
    events, its first non-null category_main, and the earliest view and
    purchase times.  The shared input of funnel, abandonment and timing."""
    keys = [*by, *unit]
    t = F.col("event_time")
    return (
        _with_keys(ev, unit)
        .groupBy(*keys)
        .agg(
            *flag_aggregates(),
            F.median("price").alias("price"),
            first_non_null_by_time("category_main").alias("category_main"),
            F.min(F.when(is_type(VIEW), t)).alias("first_view"),
            F.min(F.when(is_type(PURCHASE), t)).alias("first_purchase"),
        )
    )
