"""Aggregate expressions shared by the sales reports.

Money is summed through a wide DECIMAL so totals do not depend on partitioning or
on the order in which executors merge partial sums; the result is a DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.text import as_column

MONEY = "decimal(38,6)"
LARGEST_EXACT = 1e20


def revenue(c: str | Column = "amount") -> Column:
    """Sum of amounts as DOUBLE, NULL when there are none: exact for amounts under 1e20 in
    size, to which the larger ones are added as DOUBLE."""
    col = as_column(c).cast("double")
    usual = F.abs(col) < F.lit(LARGEST_EXACT)
    exact = F.sum(F.when(usual, col).cast(MONEY)).cast("double")
    extreme = F.sum(F.when(~usual, col))
    return F.when(extreme.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + extreme)


def revenue_or_zero(c: str | Column = "amount") -> Column:
    return F.coalesce(revenue(c), F.lit(0.0))


def mean_amount(c: str | Column = "amount") -> Column:
    """Exact total divided by the number of non-null amounts; NULL without amounts."""
    col = as_column(c)
    return F.try_divide(revenue(col), F.count(col).cast("double"))


def sales_stats(c: str | Column = "amount") -> list[Column]:
    """total_revenue, avg_order_value and order_count (lines with an amount)."""
    col = as_column(c)
    return [
        revenue(col).alias("total_revenue"),
        mean_amount(col).alias("avg_order_value"),
        F.count(col).alias("order_count"),
    ]


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole, NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
