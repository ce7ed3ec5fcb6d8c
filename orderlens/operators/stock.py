"""How many units of each product to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import is_known_date
from orderlens.sources.tables import staged


def stock_plan(lines: DataFrame, lead_days: int = 14, service_percent: float = 95) -> DataFrame:
    """Per SKU and calendar month, the stock that covers demand until new stock arrives.

    `lines` has one row per order line, at its latest version. Demand is the units of lines that are
    not cancelled, summed over every `lead_days` days in a row between the first and last day of any
    sale. Such a window belongs to the month in which it starts, years pooled. stock_level covers
    the demand of at least `service_percent` percent of the month's windows.

    Lines are summed per SKU and day first. Only windows with demand become rows; the others are
    known from the calendar.
    """
    wanted = lines.where(is_known_date("order_date") & ~F.col("status_group").eqNullSafe("CANCELLED"))
    daily = staged(wanted.groupBy("sku", F.col("order_date").alias("day")).agg(F.sum("qty").alias("units")), "daily-units")

    span = daily.agg(F.min("day").alias("first"), F.date_sub(F.max("day"), lead_days - 1).alias("last")).where("first <= last")
    starts = span.select(F.explode(F.sequence("first", "last")).alias("start")).withColumn("month", F.month("start"))
    months = starts.groupBy("month").agg(F.count("*").alias("windows"))

    touched = daily.withColumn("start", F.explode(F.sequence(F.date_sub("day", lead_days - 1), F.col("day"))))
    demand = touched.groupBy("sku", "start").agg(F.sum("units").alias("units")).join(starts, "start")
    demand = demand.groupBy("sku", "month", "units").agg(F.count("*").alias("times"))
    # each SKU has every month, if only with a demand of 0
    idle = daily.select("sku").distinct().select("sku", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    known = demand.unionByName(idle.withColumns({"units": F.lit(0).cast("long"), "times": F.lit(0).cast("long")})).join(months, "month")

    # the largest demand that, with all above it, is too frequent to be left uncovered
    from_above = Window.partitionBy("sku", "month").orderBy(F.desc("units"))
    uncovered = F.col("windows") - F.ceil(F.col("windows") * service_percent / 100)
    levels = known.withColumn("needed", F.when(F.sum("times").over(from_above) > uncovered, F.col("units")).otherwise(0))
    return levels.groupBy("sku", "month").agg(
        (F.sum(F.col("units") * F.col("times")) / F.max("windows")).alias("mean_units"),
        F.max("units").alias("peak_units"),
        F.max("needed").alias("stock_level"),
    )
