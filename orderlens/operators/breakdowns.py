"""Per-dimension sales breakdowns and line distributions over cleaned lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import percent, sales_stats
from orderlens.operators.cleaning import Bracket, bracket_ordinal, delivered_only


def breakdown(lines: DataFrame, by: str) -> DataFrame:
    """Delivered revenue, mean amount and count per value of `by` (UNKNOWN included)."""
    if by not in lines.columns:
        raise ValueError(f"column {by!r} is required for this breakdown")
    return delivered_only(lines).groupBy(by).agg(*sales_stats())


def fulfilment_breakdown(lines: DataFrame) -> DataFrame:
    return breakdown(lines, "fulfilment")


def channel_breakdown(lines: DataFrame) -> DataFrame:
    return breakdown(lines, "sales_channel")


def service_level_breakdown(lines: DataFrame) -> DataFrame:
    return breakdown(lines, "ship_service_level")


def operational_breakdowns(lines: DataFrame, dimensions: Sequence[str] = ("fulfilment", "sales_channel", "ship_service_level")) -> DataFrame:
    """All operational breakdowns from one scan: one grouping set per dimension, in
    long form (dimension, value, measures)."""
    delivered = delivered_only(lines)
    grouped = delivered.groupingSets([[d] for d in dimensions], *dimensions).agg(
        *sales_stats(), F.grouping_id().alias("_gid")
    )
    n = len(dimensions)
    pieces = []
    for i, d in enumerate(dimensions):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        pieces.append(
            grouped.where(F.col("_gid") == gid).select(
                F.lit(d).alias("dimension"), F.col(d).alias("value"), "total_revenue", "avg_order_value", "order_count"
            )
        )
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def status_distribution(lines: DataFrame) -> DataFrame:
    """Lines and percent share per status group, rank 1 for the most lines."""
    counts = lines.groupBy("status_group").agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.desc("lines"), "status_group"))
    return counts.select("status_group", "lines", percent(F.col("lines"), total).alias("percent"), rank.cast("int").alias("rank"))


def bracket_counts(lines: DataFrame, brackets: Sequence[Bracket]) -> DataFrame:
    """Lines per revenue bracket, rank 1 for the most lines (ties by bracket order)."""
    counts = (
        lines.where(F.col("revenue_category").isNotNull())
        .groupBy("revenue_category")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("ordinal", bracket_ordinal(brackets, "revenue_category").cast("int"))
    )
    rank = F.row_number().over(Window.orderBy(F.desc("lines"), "ordinal"))
    return counts.select("revenue_category", "lines", "ordinal", rank.cast("int").alias("rank"))
