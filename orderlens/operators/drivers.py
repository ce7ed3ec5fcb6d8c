"""What drives cancellations, and what makes revenue rise or fall."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import is_known_date, month_number, period_of
from orderlens.functions.money import percent, revenue_or_zero
from orderlens.operators.cleaning import delivered_only
from orderlens.sources.tables import staged

ATTRIBUTES = ("fulfilment", "sales_channel", "ship_service_level", "category", "size", "ship_state")


def cancellation_drivers(lines: DataFrame, attributes: Sequence[str] = ATTRIBUTES, least: int = 5, deviations: float = 3.0) -> DataFrame:
    """Cancellation rates of all lines that share one attribute's value, or the values of two.

    A single value is compared with all lines, a pair with the worse of its two values alone, so that
    a pair stands out only for what the combination adds. `driver` marks segments with at least
    `least` cancelled lines and more than `deviations` standard deviations above what that rate lets
    expect. Missing values count as UNKNOWN.

    Lines are first counted per combination of all attributes; only these counts are summed up for
    the many segments.
    """
    known = [F.coalesce(name, F.lit("UNKNOWN")).alias(name) for name in attributes]
    cancelled = F.count_if(F.col("status_group") == "CANCELLED")
    counts = lines.groupBy(*known).agg(F.count("*").alias("lines"), cancelled.alias("cancelled_lines"))
    sets = [list(chosen) for size in range(3) for chosen in combinations(attributes, size)]
    totals = counts.groupingSets(sets, *attributes).agg(F.sum("lines").alias("lines"), F.sum("cancelled_lines").alias("cancelled_lines"))
    # a column outside a segment's grouping set is null
    parts = F.array(*(F.when(F.col(name).isNotNull(), F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value"))) for name in attributes))
    segments = totals.select(
        F.array_compact(parts).alias("parts"), "lines", "cancelled_lines", percent(F.col("cancelled_lines"), F.col("lines")).alias("cancellation_rate")
    )
    segments = staged(segments, "segments")

    # a segment's parents lack one of its parts; the segment without parts is all lines
    parents = F.transform("parts", lambda part: F.filter("parts", lambda other: other != part))
    wider = segments.select(F.col("parts").alias("parent"), F.col("cancellation_rate").alias("parent_rate"))
    compared = segments.withColumn("parent", F.explode(parents)).join(wider, "parent")
    compared = compared.groupBy("parts", "lines", "cancelled_lines", "cancellation_rate").agg(F.max("parent_rate").alias("base_rate"))
    share, n = F.col("base_rate") / 100, F.col("lines")
    above = F.col("cancelled_lines") - n * share > deviations * F.sqrt(n * share * (1 - share))
    first, second = F.col("parts")[0], F.get("parts", F.lit(1))
    return compared.select(
        first["attribute"].alias("attribute_1"),
        first["value"].alias("value_1"),
        second["attribute"].alias("attribute_2"),
        second["value"].alias("value_2"),
        "lines",
        "cancelled_lines",
        "cancellation_rate",
        "base_rate",
        ((F.col("cancelled_lines") >= least) & above).alias("driver"),
    )


def revenue_change_drivers(lines: DataFrame) -> DataFrame:
    """Each category's change of delivered revenue from month to month, split into its causes.

    Products sold in both months change by units at the old price (volume_effect) and by price at the
    new units (price_effect); the others are new or lost. The four add up to the change. A product is
    a category and SKU. The first month has none before it and no row, and neither have months in
    which a category sold nothing then and the month before.
    """
    sold = delivered_only(lines).where(is_known_date("order_date"))
    sold = sold.groupBy("category", "sku", month_number("order_date").alias("month"))
    sold = sold.agg(F.sum("qty").alias("units"), revenue_or_zero().alias("revenue"))
    # every month's figures count for that month and, as the ones before, for the next
    nothing = F.lit(None)
    now = F.struct("month", "units", "revenue", nothing.cast("long").alias("old_units"), nothing.cast("double").alias("old_revenue"))
    later = F.struct(
        (F.col("month") + 1).alias("month"),
        nothing.cast("long").alias("units"),
        nothing.cast("double").alias("revenue"),
        F.col("units").alias("old_units"),
        F.col("revenue").alias("old_revenue"),
    )
    sides = sold.select("category", "sku", F.explode(F.array(now, later)).alias("side")).select("category", "sku", "side.*")
    figures = ("units", "revenue", "old_units", "old_revenue")
    products = sides.groupBy("category", "sku", "month").agg(*(F.max(name).alias(name) for name in figures))

    both = F.col("units").isNotNull() & F.col("old_units").isNotNull()
    at_old_price = F.col("units") * F.col("old_revenue") / F.col("old_units")
    total = lambda condition, amount: F.coalesce(F.sum(F.when(condition, amount)), F.lit(0.0))
    changes = products.groupBy("category", "month").agg(
        total(F.lit(True), F.col("revenue")).alias("revenue"),
        total(F.lit(True), F.col("old_revenue")).alias("previous_revenue"),
        total(both, at_old_price - F.col("old_revenue")).alias("volume_effect"),
        total(both, F.col("revenue") - at_old_price).alias("price_effect"),
        total(F.col("old_units").isNull(), F.col("revenue")).alias("new_products"),
        total(F.col("units").isNull(), -F.col("old_revenue")).alias("lost_products"),
    )
    # one row per category and month; the last month's figures also stand as those before a month to come
    every = Window.partitionBy()
    ends = changes.withColumns({"first": F.min("month").over(every), "end": F.max("month").over(every)})
    return ends.where("month > first and month < end").select(period_of(F.col("month")).alias("period"), *changes.drop("month").columns)
