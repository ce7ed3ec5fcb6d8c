"""Products that sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import percent
from orderlens.operators.cleaning import delivered_only
from orderlens.sources.tables import staged


def product_bundles(lines: DataFrame, products_per_share: int = 1_000) -> DataFrame:
    """Every two products found in the same delivered order, with support, confidence and lift.

    A product counts once an order. Orders with one product count among all orders but are not
    joined. The products of a very large order are dealt out in shares of about `products_per_share`,
    each of which meets all of them in a task of its own.
    """
    bought = delivered_only(lines).where("order_id is not null and sku is not null").select("order_id", "sku").distinct()
    bought = staged(bought, "baskets")
    baskets = bought.groupBy("order_id").agg(F.count("*").alias("products"))
    orders = baskets.count()
    several = baskets.where("products > 1").select("order_id", F.expr(f"1 + products div {products_per_share}").alias("shares"))
    together = bought.join(several, "order_id")
    some = together.select("order_id", F.col("sku").alias("sku_a"), F.expr("pmod(xxhash64(sku), shares)").alias("share"))
    others = together.select("order_id", F.col("sku").alias("sku_b"), F.explode(F.expr("sequence(0L, shares - 1)")).alias("share"))
    pairs = some.join(others, ["order_id", "share"]).where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("shared_orders"))

    with_product = bought.groupBy("sku").agg(F.count("*").alias("orders"))
    pairs = pairs.join(with_product.toDF("sku_a", "orders_a"), "sku_a").join(with_product.toDF("sku_b", "orders_b"), "sku_b")
    shared = F.col("shared_orders")
    return pairs.select(
        "sku_a",
        "sku_b",
        "shared_orders",
        percent(shared, F.lit(orders)).alias("support_percent"),
        percent(shared, F.col("orders_a")).alias("confidence_a_b"),
        percent(shared, F.col("orders_b")).alias("confidence_b_a"),
        (shared.cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )
