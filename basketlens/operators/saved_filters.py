"""Analyses of all saved filter sets at once, with a bit for each set.

An event carries one number that tells which sets it passes.  ``bit_or`` over the
events of a unit tells in which sets the unit was viewed, carted and bought, so
funnels of all sets come from one row per unit.  Only where a result needs the
prices or times of single events are these repeated for each set, and then
only the events of units that count there: abandoned carts, or units viewed and bought.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import is_type
from basketlens.operators import abandonment, brands, filters, funnel, kpis, pricing, retention, timing
from basketlens.operators.units import events_near, unit_summary
from basketlens.schema import CART, PURCHASE, UNIT, VIEW

BY = [filters.FILTER_KEY]
#: A bigint has 64 bits, one of them the sign.
_SETS = 63

Store = Callable[[DataFrame], DataFrame]


class FilterBlock:
    """Up to 63 saved filter sets and the bit of each."""

    def __init__(self, sets: Sequence[Row]):
        self.sets = sets

    def _number(self, passes: Callable[[Row], bool]) -> Column:
        return F.lit(sum(1 << k for k, s in enumerate(self.sets) if passes(s))).cast("bigint")

    def _listed(self, values: Callable[[Row], Iterable[str]], column: str) -> Column:
        """Sets whose list holds the column's value, and sets with an empty list."""
        known = sorted({v for s in self.sets for v in values(s)})
        anything = self._number(lambda s: not values(s))
        if not known:
            return anything
        pairs = [(F.lit(v), self._number(lambda s, v=v: not values(s) or v in values(s))) for v in known]
        return F.coalesce(F.try_element_at(F.create_map(*[c for pair in pairs for c in pair]), F.col(column)), anything)

    def bits(self) -> Column:
        """The sets that an event passes; its user's segment is in ``_user_segment``."""
        hours = F.array(*[self._number(lambda s, h=h: s.hour_from <= h <= s.hour_to) for h in range(24)])
        parts = [
            self._listed(lambda s: s.categories, "category_main"),
            self._listed(lambda s: s.brands, "brand"),
            self._listed(lambda s: [] if s.segment == "all" else [s.segment], "_user_segment"),
        ]
        return F.coalesce(reduce(Column.bitwiseAND, parts, F.get(hours, F.col("hour"))), F.lit(0))

    def split(self, rows: DataFrame, bits: str = "bits") -> DataFrame:
        """Each row once for every set in its ``bits``, with ``filter_id`` and the set's own ``bit``."""
        sets = F.array(
            *[F.struct(F.lit(s[filters.FILTER_KEY]).alias("id"), F.lit(1 << k).cast("bigint").alias("bit")) for k, s in enumerate(self.sets)]
        ).cast("array<struct<id: bigint, bit: bigint>>")
        own = F.explode(F.filter(sets, lambda s: F.col(bits).bitwiseAND(s["bit"]) != 0)).alias("_set")
        return rows.select("*", own).select(F.col("_set.id").alias(filters.FILTER_KEY), F.col("_set.bit").alias("bit"), *rows.columns)


def filter_blocks(saved: DataFrame) -> list[FilterBlock]:
    """All saved sets, 63 to a block.  Sets are written by people, so there are few.

    A set with a missing field passes nothing."""
    rows = saved.drop("label").dropna().orderBy(filters.FILTER_KEY).collect()
    return [FilterBlock(rows[k : k + _SETS]) for k in range(0, max(1, len(rows)), _SETS)]


def _analyse(ev: DataFrame, saved: DataFrame, one_block: Callable[[DataFrame, FilterBlock], DataFrame]) -> DataFrame:
    """``one_block`` of the events that pass any set, with their ``bits``, for every block."""
    labelled = filters.with_user_segment(ev)
    results = [one_block(labelled.withColumn("bits", b.bits()).where("bits <> 0"), b) for b in filter_blocks(saved)]
    return reduce(DataFrame.unionByName, results)


def _of_type(event_type: str) -> Column:
    return F.bit_or(F.when(is_type(event_type), F.col("bits")).otherwise(0))


def unit_bits(tagged: DataFrame, unit: Sequence[str] = UNIT) -> DataFrame:
    """One row per unit: the sets that see it, and those that see a view, a cart or a purchase of it."""
    flags = [_of_type(t).alias(f"{t}_bits") for t in (VIEW, CART, PURCHASE)]
    return tagged.dropna(subset=list(unit)).groupBy(*unit).agg(F.bit_or("bits").alias("bits"), *flags)


def _units_of_sets(units: DataFrame, block: FilterBlock, by: Sequence[str] = ()) -> DataFrame:
    """The units of every set with their three flags; equal ones are one row with their number ``n``."""
    equal = units.groupBy(*by, "bits", *[f"{t}_bits" for t in (VIEW, CART, PURCHASE)]).agg(F.count(F.lit(1)).alias("n"))
    flags = [(F.col(f"{t}_bits").bitwiseAND(F.col("bit")) != 0).alias(f"has_{t}") for t in (VIEW, CART, PURCHASE)]
    return block.split(equal).select(*BY, *by, *flags, "n")


def _events_of_units(
    tagged: DataFrame, block: FilterBlock, chosen: Callable[[Column, Column, Column], Column]
) -> DataFrame:
    """Events of chosen units, once for each set in which the unit is chosen and that the event passes.

    ``chosen`` makes these sets of those with a view, a cart and a purchase of the unit.
    It takes no unit that is only viewed, so events of these are left out before the shuffle."""
    unit = Window.partitionBy(*UNIT)
    sets = chosen(*[_of_type(t).over(unit) for t in (VIEW, CART, PURCHASE)])
    near = events_near(tagged.dropna(subset=list(UNIT)), (CART, PURCHASE))
    counted = near.withColumn("_chosen", F.col("bits").bitwiseAND(sets))
    return block.split(counted.where("_chosen <> 0"), "_chosen")


def _abandoned(view: Column, cart: Column, purchase: Column) -> Column:
    return cart.bitwiseAND(F.bitwise_not(purchase))


def _viewed_and_bought(view: Column, cart: Column, purchase: Column) -> Column:
    return view.bitwiseAND(purchase)


def revenue_at_stake(ev: DataFrame, saved: DataFrame) -> DataFrame:
    """``abandonment.revenue_at_stake`` of every saved set."""
    return _analyse(ev, saved, lambda tagged, b: abandonment.revenue_at_stake(_events_of_units(tagged, b, _abandoned), BY))


def brand_mix(ev: DataFrame, saved: DataFrame, category: str, min_carts: int) -> DataFrame:
    """``brands.brand_mix`` of every saved set."""

    def one_block(tagged: DataFrame, block: FilterBlock) -> DataFrame:
        own = tagged.where(F.col("category_main") == category)
        carted = _events_of_units(own, block, lambda view, cart, purchase: cart.bitwiseOR(purchase))
        return brands.brand_mix(carted, category, min_carts, BY)

    return _analyse(ev, saved, one_block)


def _categories(tagged: DataFrame, block: FilterBlock, min_units: int) -> DataFrame:
    units = unit_bits(tagged, [*UNIT, "category_main"])
    return funnel.categories_from_units(_units_of_sets(units, block, ["category_main"]), min_units, by=BY, times="n")


def abandonment_by_category(ev: DataFrame, saved: DataFrame, min_units: int) -> DataFrame:
    """``abandonment.abandonment_by_category`` of every saved set."""
    return _analyse(ev, saved, lambda tagged, b: abandonment.abandonment_from_categories(_categories(tagged, b, min_units), BY))


def price_vs_conversion(ev: DataFrame, saved: DataFrame, min_units: int, store: Store) -> DataFrame:
    """``pricing.price_vs_conversion`` of every saved set.

    Events of a product with the same price and sets are counted before they are dealt to sets."""

    def one_block(tagged: DataFrame, block: FilterBlock) -> DataFrame:
        tagged = store(tagged.select(*UNIT, "event_type", "category_main", "price", "bits"))
        equal = tagged.groupBy("category_main", "product_id", "price", "bits").agg(F.count(F.lit(1)).alias("n"))
        prices = pricing.category_prices(block.split(equal), BY, times="n")
        return pricing.conversion_beside_prices(_categories(tagged, block, min_units), prices, BY)

    return _analyse(ev, saved, one_block)


def decision_speed(ev: DataFrame, saved: DataFrame, store: Store) -> DataFrame:
    """``timing.decision_speed`` of every saved set that has decision times."""

    def one_block(tagged: DataFrame, block: FilterBlock) -> DataFrame:
        timed = tagged.where(F.col("event_time").isNotNull() & F.col("event_type").isin(VIEW, PURCHASE))
        times = timing.decision_times(_events_of_units(timed, block, _viewed_and_bought), BY)
        return timing.speed_from_times(store(times), BY)

    return _analyse(ev, saved, one_block)


def repurchase_timing(ev: DataFrame, saved: DataFrame, store: Store) -> DataFrame:
    """``retention.repurchase_timing`` of every saved set with repeat buyers."""

    def one_block(tagged: DataFrame, block: FilterBlock) -> DataFrame:
        pairs = retention.repurchase_pairs(block.split(retention.purchases(tagged)), BY)
        return retention.timing_from_pairs(store(pairs), BY)

    return _analyse(ev, saved, one_block)


def dashboard_kpis(ev: DataFrame, saved: DataFrame, store: Store) -> DataFrame:
    """The reactive headline figures of every saved set, all null where no event passes."""
    needed = ("user_id", *UNIT, "event_type", "event_time", "category_main", "price", "bits")

    def one_block(tagged: DataFrame, block: FilterBlock) -> DataFrame:
        tagged = store(tagged.select(*needed))
        matched = block.split(tagged.groupBy("bits").agg(F.count(F.lit(1)).alias("n")))
        chosen = lambda *flags: _abandoned(*flags).bitwiseOR(_viewed_and_bought(*flags))
        units = store(unit_summary(_events_of_units(tagged, block, chosen), BY))
        return kpis.kpis_from_parts(
            matched.groupBy(*BY).agg(F.sum("n").alias("matched_events")),
            funnel.funnel_from_units(_units_of_sets(unit_bits(tagged), block), BY, times="n"),
            abandonment.abandoned_units_from_summary(units, BY),
            retention.recurrence(block.split(retention.purchases(tagged)), BY),
            timing.speed_from_times(timing.times_from_summary(units), BY),
        )

    return filters.every_filter(saved, _analyse(ev, saved, one_block), ["matched_events"]).orderBy(*BY)
