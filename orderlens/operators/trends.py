"""Time-based sales views over cleaned lines: months, weekdays, quarters, growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import revenue, sales_stats
from orderlens.operators.cleaning import delivered_only

# Full English weekday names, Monday first (weekday_number 1 to 7).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def period_of(date_col: str = "order_date"):
    return F.date_format(F.col(date_col), "yyyy-MM")


def weekday_number(date_col: str = "order_date"):
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(F.col(date_col)) + 1).cast("int")


def dated_delivered(lines: DataFrame) -> DataFrame:
    return delivered_only(lines).where(F.col("order_date").isNotNull())


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Delivered revenue, mean amount and count per yyyy-MM month that has sales."""
    return dated_delivered(lines).groupBy(period_of().alias("period")).agg(*sales_stats())


def monthly_trend_by(lines: DataFrame, key: str) -> DataFrame:
    """Delivered revenue, mean amount and count per key and month with sales; lines
    with a NULL key are left out. One partially aggregated shuffle on (key, month)."""
    dated = dated_delivered(lines).where(F.col(key).isNotNull())
    return dated.groupBy(key, period_of().alias("period")).agg(*sales_stats())


def monthly_growth(lines: DataFrame) -> DataFrame:
    """Percent change against the latest earlier month with sales; NULL for the first
    month and after a zero month. The window runs over one row per month."""
    months = monthly_trend(lines).select("period", "total_revenue")
    prev = F.lag("total_revenue").over(Window.orderBy("period"))
    growth = F.when(prev != 0, (F.col("total_revenue") / prev - 1) * 100)
    return months.withColumn("growth_percent", growth)


def latest_growth(lines: DataFrame) -> DataFrame:
    """Growth of the latest month, when there are at least two months."""
    g = monthly_growth(lines)
    return (
        g.agg(
            F.count(F.lit(1)).alias("_months"),
            F.max("period").alias("latest_period"),
            F.max_by("growth_percent", "period").alias("growth_percent"),
        )
        .where(F.col("_months") > 1)
        .select("latest_period", "growth_percent")
    )


def best_worst_month(lines: DataFrame) -> DataFrame:
    """Highest and lowest revenue month (earliest wins ties), with line counts."""
    months = dated_delivered(lines).groupBy(period_of().alias("period")).agg(
        revenue().alias("rev"), F.count(F.lit(1)).alias("cnt")
    )
    row = F.struct("period", "rev", "cnt")
    best = F.min_by(row, F.struct(-F.col("rev"), F.col("period")))
    worst = F.min_by(row, F.struct(F.col("rev"), F.col("period")))
    return (
        months.agg(best.alias("b"), worst.alias("w"))
        .where(F.col("b").isNotNull())
        .select(
            F.col("b.period").alias("best_period"),
            F.col("b.rev").alias("best_revenue"),
            F.col("b.cnt").alias("best_order_count"),
            F.col("w.period").alias("worst_period"),
            F.col("w.rev").alias("worst_revenue"),
            F.col("w.cnt").alias("worst_order_count"),
        )
    )


def _weekdays(spark) -> DataFrame:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return spark.range(1, 8).select(
        F.col("id").cast("int").alias("weekday_number"),
        F.element_at(names, F.col("id").cast("int")).alias("day_of_week"),
    )


def weekday_sales(lines: DataFrame) -> DataFrame:
    """Seven rows, Monday first; a weekday without sales keeps NULL measures."""
    by_day = dated_delivered(lines).groupBy(weekday_number().alias("weekday_number")).agg(*sales_stats())
    return (
        _weekdays(lines.sparkSession)
        .join(F.broadcast(by_day), "weekday_number", "left")
        .select("weekday_number", "day_of_week", "total_revenue", "avg_order_value", "order_count")
    )


def best_weekday(lines: DataFrame) -> DataFrame:
    """The weekday with the most delivered revenue; the earlier weekday wins ties."""
    by_day = dated_delivered(lines).groupBy(weekday_number().alias("weekday_number")).agg(revenue().alias("total_revenue"))
    top = by_day.orderBy(F.desc("total_revenue"), "weekday_number").limit(1)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return top.select("weekday_number", F.element_at(names, F.col("weekday_number")).alias("day_of_week"), "total_revenue")


def quarterly_revenue(lines: DataFrame) -> DataFrame:
    """Delivered revenue per quarter number, the same quarter of all years pooled."""
    return dated_delivered(lines).groupBy(F.quarter("order_date").alias("quarter")).agg(revenue().alias("total_revenue"))
