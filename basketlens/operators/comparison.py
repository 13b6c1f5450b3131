"""Products that shoppers compare with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import is_type, pct
from basketlens.schema import VIEW


def compared_products(ev: DataFrame, top: int = 3) -> DataFrame:
    """For each product, the ``top`` others viewed with it in most sessions under the
    same main category, and their share of the product's own sessions."""
    views = (
        ev.where(is_type(VIEW) & F.col("user_session").isNotNull() & F.col("category_main").isNotNull())
        .groupBy("user_session", "product_id")
        .agg(F.collect_set("category_main").alias("categories"))
    )
    placed = views.withColumn("category", F.explode("categories"))
    other = placed.select(
        "user_session", "category", F.col("product_id").alias("alternative_id"), F.col("categories").alias("others")
    )
    # Two products that share several categories in a session meet once, in the first of these.
    meet = F.col("category") == F.array_min(F.array_intersect("categories", "others"))
    pairs = (
        placed.join(other, ["user_session", "category"])
        .where((F.col("product_id") < F.col("alternative_id")) & meet)
        .groupBy("product_id", "alternative_id")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    sides = F.array(
        F.struct("product_id", "alternative_id"),
        F.struct(F.col("alternative_id").alias("product_id"), F.col("product_id").alias("alternative_id")),
    )
    order = Window.partitionBy("product_id").orderBy(F.desc("sessions"), "alternative_id")
    best = (
        pairs.select("sessions", F.inline(sides))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
    )
    own = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("own"))
    return best.join(own, "product_id").select(
        "product_id", "rank", "alternative_id", "sessions", pct("sessions", "own").alias("pct")
    )
