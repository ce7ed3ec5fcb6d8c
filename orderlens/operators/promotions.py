"""What promotions bring in and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import percent, revenue_or_zero


def promotion_effectiveness(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Revenue, discounts, delivery and returns per promotion, and of the lines without any
    (promotion_id null).

    `lines` has one row per line_index with status_group and amount. A line with several promotions
    counts once under each; discounts on unknown lines are ignored, and a missing discount is 0.
    """
    granted = discounts.groupBy("line_index", "promotion_id").agg(F.max(F.nanvl("discount", F.lit(None).cast("double"))).alias("discount"))
    delivered = F.col("status_group") == "DELIVERED"
    totals = lines.join(granted, "line_index", "left").groupBy("promotion_id").agg(
        F.count("*").alias("lines"),
        F.count_if(delivered).alias("delivered_lines"),
        revenue_or_zero(F.when(delivered, F.col("amount"))).alias("delivered_revenue"),
        revenue_or_zero(F.when(delivered, F.col("discount"))).alias("discount_total"),
        F.count_if(F.col("status_group") == "RETURNED").alias("returned_lines"),
    )
    return totals.select(
        "promotion_id",
        "lines",
        "delivered_lines",
        "delivered_revenue",
        "discount_total",
        percent(F.col("discount_total"), F.col("delivered_revenue") + F.col("discount_total")).alias("discount_percent"),
        F.try_divide("delivered_revenue", F.col("delivered_lines").cast("double")).alias("avg_line_value"),
        percent(F.col("delivered_lines"), F.col("lines")).alias("delivery_rate"),
        percent(F.col("returned_lines"), F.col("lines")).alias("return_rate"),
    )
