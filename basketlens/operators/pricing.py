"""Price distributions and price beside conversion.

Typical category prices weigh each product once: first the median price of
each product, then the mean and median of those per category, so a product
viewed a thousand times does not dominate its category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import join_on_groups, round_half_even
from basketlens.functions.histogram import equal_width_histogram
from basketlens.functions.quantiles import exact_quantiles
from basketlens.operators.funnel import category_funnel
from basketlens.schema import CART, PURCHASE, VIEW

BOX_TYPES = (VIEW, CART, PURCHASE)
PRICE_BINS = 60


def price_by_event_type(ev: DataFrame) -> DataFrame:
    """Per event type as stored: count, mean, median and sample standard
    deviation of price, rounded to 2 decimals."""
    typed = ev.where(F.col("event_type").isNotNull())
    stats = typed.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("price").alias("_mean"),
        F.stddev_samp("price").alias("_std"),
    )
    med = exact_quantiles(typed, "price", {"_median": 0.5}, by=["event_type"]).drop("n")
    return (
        stats.join(med, "event_type", "left")
        .select(
            "event_type",
            "events",
            round_half_even("_mean", 2).alias("mean_price"),
            round_half_even("_median", 2).alias("median_price"),
            round_half_even("_std", 2).alias("std_price"),
        )
        .orderBy("event_type")
    )


def price_box_stats(ev: DataFrame, types: Sequence[str] = BOX_TYPES) -> DataFrame:
    """Box-plot figures of price per event type: exact quartiles, whiskers at
    the furthest prices within 1.5 IQR of the box, and the outlier count.

    Events are read once and collapse to a count per type and price; everything
    else follows from that table, which has a row for each distinct price."""
    prices = (
        ev.where(F.col("event_type").isin(*types) & F.col("price").isNotNull())
        .groupBy("event_type", "price")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    whole = Window.partitionBy("event_type")
    ranked = prices.withColumn("n", F.sum("_n").over(whole)).withColumn(
        "_upto", F.sum("_n").over(whole.orderBy("price").rowsBetween(Window.unboundedPreceding, 0))
    )

    def quantile(p: float) -> Column:
        place = (F.col("n") - 1) * p
        at = lambda rank: F.min(F.when(F.col("_upto") > rank, F.col("price"))).over(whole)
        low, high = at(F.floor(place)), at(F.ceil(place))
        return low + (high - low) * (place - F.floor(place))

    p = F.col("price")
    boxed = (
        ranked.withColumns({"q1": quantile(0.25), "median": quantile(0.5), "q3": quantile(0.75)})
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("_inside", p.between(F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")))
    )
    return (
        boxed.groupBy("event_type", "n", "q1", "median", "q3", "iqr")
        .agg(
            F.min(F.when(F.col("_inside"), p)).alias("whisker_low"),
            F.max(F.when(F.col("_inside"), p)).alias("whisker_high"),
            F.coalesce(F.sum(F.when(~F.col("_inside"), F.col("_n"))), F.lit(0)).alias("outliers"),
        )
        .orderBy("event_type")
    )


def event_price_histogram(ev: DataFrame, bins: int = PRICE_BINS) -> DataFrame:
    """Equal-width histogram of all prepared event prices."""
    return equal_width_histogram(ev, "price", bins).orderBy("bin")


def product_medians(ev: DataFrame, by: Sequence[str] = (), times: str | None = None) -> DataFrame:
    """Median price of each (group, product) over its events.  Where a row stands
    for several equal events, ``times`` names their number."""
    median = F.percentile("price", F.lit(0.5), F.col(times)) if times else F.median("price")
    return ev.groupBy(*by, "product_id").agg(median.alias("price"))


def category_prices(ev: DataFrame, by: Sequence[str] = (), times: str | None = None) -> DataFrame:
    """Per main category: mean and median of its products' median prices
    (2 decimals) and the number of products.  ``times`` as in ``product_medians``."""
    per_product = product_medians(ev.where(F.col("category_main").isNotNull()), [*by, "category_main"], times)
    return (
        per_product.groupBy(*by, "category_main")
        .agg(
            round_half_even(F.avg("price"), 2).alias("mean_price"),
            round_half_even(F.median("price"), 2).alias("median_price"),
            F.count(F.lit(1)).alias("n_products"),
        )
        .orderBy(*by, "category_main")
    )


def price_vs_conversion(ev: DataFrame, min_units: int = 500, by: Sequence[str] = ()) -> DataFrame:
    """Per category with enough units: conversion beside typical product price."""
    return conversion_beside_prices(category_funnel(ev, min_units, by=by), category_prices(ev, by), by)


def conversion_beside_prices(categories: DataFrame, prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``price_vs_conversion`` out of ``category_funnel`` and ``category_prices`` tables."""
    cf = categories.select(*by, "category_main", "units", "purchased", "cart_rate", "conv_rate")
    prices = prices.select(*by, "category_main", "mean_price", "median_price")
    return cf.join(prices, [*by, "category_main"]).orderBy(
        *by, F.desc("conv_rate"), "category_main"
    )


def product_prices(raw: DataFrame) -> DataFrame:
    """Median price of each product over the raw log (zero and negative prices
    included, NULL and NaN left out), with the number of products and the
    median of the product medians on every row."""
    p = F.col("price")
    priced = raw.where(p.isNotNull() & ~F.isnan(p))
    per_product = product_medians(priced)
    overall = exact_quantiles(per_product, "price", {"median_of_medians": 0.5}).withColumnRenamed(
        "n", "n_products"
    )
    return join_on_groups(per_product, overall, ()).select(
        "product_id", "price", "n_products", "median_of_medians"
    )


def product_price_histogram(raw: DataFrame, bins: int = PRICE_BINS) -> DataFrame:
    """Equal-width histogram of product median prices, each product once."""
    return equal_width_histogram(product_prices(raw), "price", bins).orderBy("bin")
