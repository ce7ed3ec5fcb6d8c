"""Headline KPIs over cleaned lines: revenue, distinct counts, status rates, B2B, targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import mean_amount, percent, revenue, revenue_or_zero
from orderlens.functions.quantiles import exact_quantiles
from orderlens.operators.cleaning import DELIVERED, delivered_only
from orderlens.sources.tables import collect_bounded

RATE_GROUPS = (("delivery_rate", "DELIVERED"), ("cancellation_rate", "CANCELLED"), ("return_rate", "RETURNED"))


def revenue_kpis(lines: DataFrame) -> DataFrame:
    """Delivered revenue, lines, units, mean and exact median amount (one row)."""
    delivered = delivered_only(lines)
    median = exact_quantiles(delivered, [0.5], "amount")["amount"][0]
    return delivered.agg(
        revenue_or_zero().alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("total_units_sold"),
        mean_amount().alias("average_order_value"),
        F.lit(median).cast("double").alias("median_order_value"),
    )


def distinct_kpis(lines: DataFrame) -> DataFrame:
    """Exact distinct SKUs, order numbers, states and cities (cities by name alone)."""
    return lines.agg(
        F.count_distinct("sku").alias("unique_products"),
        F.count_distinct("order_id").alias("unique_customers"),
        F.count_distinct("ship_state").alias("unique_states"),
        F.count_distinct("ship_city").alias("unique_cities"),
    )


def approx_distinct_kpis(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of the same counts; fixed-size sketches per partition,
    merged without shuffling values. rsd 0.01 keeps estimates well within 5 %."""
    return lines.agg(
        F.approx_count_distinct("sku", rsd).cast("bigint").alias("unique_products"),
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("unique_customers"),
        F.approx_count_distinct("ship_state", rsd).cast("bigint").alias("unique_states"),
        F.approx_count_distinct("ship_city", rsd).cast("bigint").alias("unique_cities"),
    )


def rate_columns(total=None):
    total = F.count(F.lit(1)) if total is None else total
    return [percent(F.count_if(F.col("status_group") == F.lit(g)), total).alias(name) for name, g in RATE_GROUPS]


def status_rates(lines: DataFrame) -> DataFrame:
    """Delivery, cancellation and return rates in percent of all lines."""
    return lines.agg(*rate_columns())


def b2b_kpis(lines: DataFrame) -> DataFrame:
    """B2B lines of any status, their delivered revenue and their share of all lines."""
    delivered_b2b = (F.col("status_group") == F.lit(DELIVERED)) & F.col("b2b")
    return lines.agg(
        F.count_if("b2b").alias("b2b_orders"),
        revenue_or_zero(F.when(delivered_b2b, F.col("amount"))).alias("b2b_revenue"),
        percent(F.count_if("b2b"), F.count(F.lit(1))).alias("b2b_share_percent"),
    )


def kpi_scorecard(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Each target row with its measured rate and whether it is met."""
    rows = collect_bounded(targets.select("metric", "target_percent", "direction"))
    if rows is None:
        raise ValueError("the target table is a settings table and must stay small")
    rates = lines.agg(*rate_columns()).first()
    schema = "metric STRING, value DOUBLE, target_percent DOUBLE, direction STRING, met BOOLEAN"
    out = []
    for metric, target, direction in rows:
        value = rates[metric] if metric in rates.asDict() else None
        if value is None or target is None:
            met = None
        elif direction == "at_least":
            met = value >= target
        elif direction == "below":
            met = value < target
        else:
            met = None
        out.append((metric, value, target, direction, met))
    return lines.sparkSession.createDataFrame(out, schema)


def slice_kpis(sliced: DataFrame) -> DataFrame:
    """Headline cards of a dashboard slice (the slice already applied)."""
    delivered = F.col("status_group") == F.lit(DELIVERED)
    return sliced.agg(
        revenue_or_zero(F.when(delivered, F.col("amount"))).alias("total_revenue"),
        F.count_if(delivered).alias("total_orders"),
        mean_amount(F.when(delivered, F.col("amount"))).alias("avg_order_value"),
        percent(F.count_if(delivered), F.count(F.lit(1))).alias("delivery_rate"),
        F.count_distinct("sku").alias("unique_products"),
        F.count_distinct("ship_state").alias("unique_states"),
        F.count_distinct("ship_city").alias("unique_cities"),
    )
