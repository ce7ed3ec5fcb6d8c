"""What customers do after their first purchase, and what they may buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import is_known_date, month_number, period_of
from orderlens.functions.money import percent, revenue_or_zero
from orderlens.operators.cleaning import delivered_only


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Retention, revenue and repeat purchases of the customers who first bought in the same
    month, for every month from then to the latest of any purchase.

    Purchases are delivered lines with a customer and a date. Repeat customers come from the month
    of each customer's second order, lifetime value from the months' revenue, both added up over the
    cohort's months. So every customer is counted once, not once a month.
    """
    bought = delivered_only(lines).where(F.col("customer_id").isNotNull() & is_known_date("order_date"))
    bought = bought.select("customer_id", "order_id", "amount", month_number("order_date").alias("month"))
    orders = bought.groupBy("customer_id", "order_id").agg(F.min("month").alias("month"))
    # at most one entry for each month in which the customer placed a new order
    months = orders.groupBy("customer_id", "month").agg(F.count("*").alias("orders"))
    placed = F.array_sort(F.collect_list(F.struct("month", "orders")))
    customers = months.groupBy("customer_id").agg(placed.alias("placed")).select(
        "customer_id",
        F.col("placed")[0]["month"].alias("cohort"),
        F.when(F.col("placed")[0]["orders"] > 1, F.col("placed")[0]["month"]).otherwise(F.get("placed", F.lit(1))["month"]).alias("second"),
    )
    spent = bought.groupBy("customer_id", "month").agg(revenue_or_zero().alias("revenue"))
    active = spent.join(customers, "customer_id").groupBy("cohort", "month")
    active = active.agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    repeats = customers.where("second is not null").groupBy("cohort", F.col("second").alias("month")).agg(F.count("*").alias("repeats"))
    sizes = customers.groupBy("cohort").agg(F.count("*").alias("customers"))
    latest = bought.agg(F.max("month").alias("latest"))
    grid = sizes.crossJoin(F.broadcast(latest)).withColumn("month", F.explode(F.sequence("cohort", "latest")))
    so_far = Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    followed = grid.join(active, ["cohort", "month"], "left").join(repeats, ["cohort", "month"], "left")
    followed = followed.fillna(0, ["active_customers", "revenue", "repeats"])
    return followed.select(
        period_of(F.col("cohort")).alias("cohort"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
        "customers",
        "active_customers",
        percent(F.col("active_customers"), F.col("customers")).alias("retention_percent"),
        "revenue",
        (F.sum("revenue").over(so_far) / F.col("customers")).alias("lifetime_value"),
        percent(F.sum("repeats").over(so_far), F.col("customers")).alias("repeat_percent"),
    )


def similar_products(bought: DataFrame) -> DataFrame:
    """(sku, other, similarity) in both directions for products with shared buyers: customers who
    bought both, divided by those who bought either. `bought` has distinct (customer_id, sku)."""
    pairs = bought.toDF("customer_id", "sku").join(bought.toDF("customer_id", "other"), "customer_id").where("sku < other")
    both = pairs.groupBy("sku", "other").agg(F.count("*").alias("both"))
    buyers = bought.groupBy("sku").agg(F.count("*").alias("buyers"))
    known = both.join(buyers, "sku").join(buyers.toDF("other", "other_buyers"), "other")
    found = known.select("sku", "other", (F.col("both") / (F.col("buyers") + F.col("other_buyers") - F.col("both"))).alias("similarity"))
    return found.unionByName(found.select(F.col("other").alias("sku"), F.col("sku").alias("other"), "similarity"))


def product_recommendations(lines: DataFrame, n: int = 10, buyers_per_share: int = 100_000) -> DataFrame:
    """Per customer, the `n` products they haven't bought that are most similar to one they have.

    A customer with b products needs only the n + b - 1 products most similar to each: those ahead of
    a recommended one are either bought or recommended too. So long lists of weakly similar products
    are never joined. The buyers of a popular product are dealt out in shares of about
    `buyers_per_share`, each of which meets its own copy of the product's list.
    """
    bought = delivered_only(lines).where("customer_id is not null and sku is not null").select("customer_id", "sku").distinct()
    baskets = bought.groupBy("customer_id").agg(F.count("*").alias("basket"))
    ranked = Window.partitionBy("sku").orderBy(F.desc("similarity"), "other")
    longest = baskets.agg(F.max("basket").alias("longest"))
    lists = similar_products(bought).withColumn("place", F.row_number().over(ranked))
    lists = lists.crossJoin(F.broadcast(longest)).where(F.col("place") < F.col("longest") + n).drop("longest")

    shares = bought.groupBy("sku").agg((F.count("*") / buyers_per_share).cast("int").alias("shares"))
    popular = shares.where("shares > 0")
    dealt = bought.join(popular, "sku", "left").withColumn("share", F.pmod(F.xxhash64("customer_id"), F.coalesce("shares", F.lit(0)) + 1))
    copies = lists.join(popular, "sku", "left").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("shares", F.lit(0)).cast("long"))))

    asked = dealt.select("customer_id", "sku", "share").join(baskets, "customer_id")
    met = asked.join(copies.drop("shares"), ["sku", "share"]).where(F.col("place") < F.col("basket") + n)
    # the greatest similarity, then the first of the bought products that have it
    best = F.min(F.struct((-F.col("similarity")).alias("below"), F.col("sku").alias("because_sku"))).alias("best")
    candidates = met.groupBy("customer_id", F.col("other").alias("sku")).agg(best).join(bought, ["customer_id", "sku"], "left_anti")
    order = Window.partitionBy("customer_id").orderBy("best.below", "sku")
    top = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return top.select("customer_id", "rank", "sku", (-F.col("best.below")).alias("score"), "best.because_sku")
