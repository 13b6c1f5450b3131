"""How concentrated purchase revenue is across products and categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import (
    count_where,
    is_type,
    join_on_groups,
    money_sum,
    pct,
    ratio,
    round_half_even,
)
from basketlens.functions.running import ranked_running_total
from basketlens.schema import PURCHASE

PARETO_SHARES = (0.5, 0.8, 0.9)


def product_revenue(ev: DataFrame) -> DataFrame:
    """Exact purchase revenue per product."""
    return (
        ev.where(is_type(PURCHASE))
        .groupBy("product_id")
        .agg(money_sum("price").alias("revenue"))
    )


def revenue_pareto(ev: DataFrame) -> DataFrame:
    """Products by revenue, descending, with rank, share of products and the
    running share of all revenue (ending at 1)."""
    rev = product_revenue(ev)
    totals = rev.groupBy().agg(
        F.count(F.lit(1)).alias("n_products"), money_sum("revenue").alias("_total")
    )
    ranked = ranked_running_total(rev, "revenue", ["product_id"])
    return (
        join_on_groups(ranked, totals, ())
        .select(
            "product_id",
            "revenue",
            F.col("rank").cast("long").alias("rank"),
            "n_products",
            pct("rank", "n_products").alias("pct_products"),
            ratio("running", "_total").alias("cum_share"),
        )
        .orderBy("rank")
    )


def pareto_thresholds(ev: DataFrame, shares: Sequence[float] = PARETO_SHARES) -> DataFrame:
    """Per share: k = products with cumulative share <= share, plus one, and k
    as a percentage of products sold."""
    pareto = revenue_pareto(ev)
    counts = pareto.groupBy().agg(
        F.max("n_products").alias("n_products"),
        *[count_where(F.col("cum_share") <= s).alias(f"_k{i}") for i, s in enumerate(shares)],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(float(s)).alias("share"), (F.col(f"_k{i}") + 1).alias("k"))
                for i, s in enumerate(shares)
            ]
        )
    )
    return (
        counts.where(F.col("n_products") > 0)
        .select("n_products", rows.alias("r"))
        .select("r.share", "r.k", pct("r.k", "n_products").alias("pct_products"))
        .orderBy("share")
    )


def category_revenue_share(ev: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` main categories with most purchase revenue, their share of all
    purchase revenue (1 decimal; uncategorised purchases count in the total)
    and the combined rounded share of the top three."""
    p = ev.where(is_type(PURCHASE))
    total = p.groupBy().agg(money_sum("price").alias("_total"))
    per_cat = (
        p.where(F.col("category_main").isNotNull())
        .groupBy("category_main")
        .agg(money_sum("price").alias("revenue"))
    )
    # One row per category: a bounded table.
    w = Window.orderBy(F.desc("revenue"), "category_main")
    ranked = (
        join_on_groups(per_cat, total, ())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .withColumn("share_pct", round_half_even(pct("revenue", "_total"), 1))
    )
    top3 = F.sum(F.when(F.col("rank") <= 3, F.col("share_pct"))).over(Window.partitionBy())
    return ranked.select(
        "rank", "category_main", "revenue", "share_pct", top3.alias("top3_pct")
    ).orderBy("rank")
