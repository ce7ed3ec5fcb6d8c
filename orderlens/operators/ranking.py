"""Top-k rankings, shares and revenue concentration over delivered lines.

Top-k uses `orderBy(...).limit(n)`, which Spark runs as a per-partition top-n with a
final merge (TakeOrderedAndProject), so no task ever sorts a whole group. Ranks are
numbered after the limit, over at most n rows. Concentration over a fraction of all
SKUs uses an exact order statistic of the SKU totals instead of a global ranking.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import mean_amount, percent, revenue
from orderlens.functions.quantiles import column_ranges, order_statistics
from orderlens.operators.cleaning import delivered_only


def _ranked(df: DataFrame, order: list, n: int, rank_name: str = "rank") -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def totals_by(lines: DataFrame, key: str, with_stats: bool = False, count_name: str = "order_count", mean_name: str = "avg_order_value") -> DataFrame:
    """Delivered revenue per key; optionally the mean amount and the number of amounts."""
    aggs = [revenue().alias("total_revenue")]
    if with_stats:
        aggs += [mean_amount().alias(mean_name), F.count("amount").alias(count_name)]
    return delivered_only(lines).groupBy(key).agg(*aggs)


def top_by_revenue(lines: DataFrame, key: str, n: int = 10, with_stats: bool = False, count_name: str = "order_count", mean_name: str = "avg_order_value") -> DataFrame:
    if n < 1:
        raise ValueError("n must be positive")
    totals = totals_by(lines, key, with_stats, count_name, mean_name)
    ranked = _ranked(totals, [F.desc("total_revenue"), F.asc(key)], n)
    extra = [mean_name, count_name] if with_stats else []
    return ranked.select("rank", key, "total_revenue", *extra)


def top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """Top n SKUs by delivered revenue with mean price and line count."""
    return top_by_revenue(lines, "sku", n, True, "units_sold", "avg_price").select("rank", "sku", "total_revenue", "avg_price", "units_sold")


def bottom_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """The last n places of the SKU ranking (revenue descending, sku ascending), with
    their place in the full ranking."""
    if n < 1:
        raise ValueError("n must be positive")
    totals = totals_by(lines, "sku", True, "units_sold", "avg_price")
    skus = totals.count()
    order = [F.asc("total_revenue"), F.desc("sku")]
    bottom = totals.orderBy(*order).limit(n)
    position = (F.lit(skus) - F.row_number().over(Window.orderBy(*order)) + 1).cast("bigint")
    return bottom.select(position.alias("position"), "sku", "total_revenue", "avg_price", "units_sold")


def top_categories(lines: DataFrame, n: int = 10) -> DataFrame:
    return top_by_revenue(lines, "category", n)


def top_sizes(lines: DataFrame, n: int = 10) -> DataFrame:
    return top_by_revenue(lines, "size", n)


def top_states(lines: DataFrame, n: int = 10) -> DataFrame:
    return top_by_revenue(lines, "ship_state", n, True)


def top_cities(lines: DataFrame, n: int = 10) -> DataFrame:
    """Cities by name alone: one name in several states is one city."""
    return top_by_revenue(lines, "ship_city", n)


def top_k_revenue(totals: DataFrame, k: int, n: int) -> float:
    """Exact sum of the k largest `total_revenue` values among n rows.

    The k-th largest value t is found by distributed selection; the sum is that of all
    values above t plus t for each remaining place (ties at t are interchangeable).
    """
    if k <= 0 or n == 0:
        return 0.0
    if k >= n:
        return totals.agg(revenue("total_revenue")).first()[0] or 0.0
    ranges = column_ranges(totals, ["total_revenue"])
    t = order_statistics(totals, {"total_revenue": [n - k]}, ranges)["total_revenue"][n - k]
    above = totals.where(F.col("total_revenue") > F.lit(t)).agg(
        F.count(F.lit(1)).alias("c"), revenue("total_revenue").alias("s")
    ).first()
    return (above["s"] or 0.0) + (k - above["c"]) * t


def product_concentration(lines: DataFrame, fractions=(0.01, 0.05)) -> DataFrame:
    """Percent of delivered revenue earned by the top floor(n * f) SKUs."""
    totals = totals_by(lines, "sku").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        agg = totals.agg(F.count(F.lit(1)).alias("n"), revenue("total_revenue").alias("t")).first()
        n, total = agg["n"], agg["t"] or 0.0
        out = [n]
        for f in fractions:
            k = math.floor(n * f)
            top = top_k_revenue(totals, k, n) if k > 0 else 0.0
            share = top * 100.0 / total if total > 0 and k > 0 else 0.0
            out += [k, share]
    finally:
        totals.unpersist()
    schema = "sku_count BIGINT, top_1_percent_skus BIGINT, top_1_percent_share DOUBLE, top_5_percent_skus BIGINT, top_5_percent_share DOUBLE"
    return lines.sparkSession.createDataFrame([tuple(out)], schema)


def state_concentration(lines: DataFrame, counts=(3, 5)) -> DataFrame:
    """Percent of delivered revenue from the top 3 and top 5 states (or all if fewer).
    The ranking window runs over one row per state."""
    totals = totals_by(lines, "ship_state")
    rank = F.row_number().over(Window.orderBy(F.desc("total_revenue"), F.asc("ship_state")))
    ranked = totals.withColumn("rank", rank)
    agg = ranked.agg(
        revenue("total_revenue").alias("t"),
        *[revenue(F.when(F.col("rank") <= k, F.col("total_revenue"))).alias(f"s{k}") for k in counts],
    )
    cols = []
    for k in counts:
        share = F.when(F.col("t") > 0, percent(F.coalesce(F.col(f"s{k}"), F.lit(0.0)), F.col("t"))).otherwise(F.lit(0.0))
        cols.append(share.alias(f"top_{k}_share"))
    return agg.select(*cols)


def category_share(lines: DataFrame, top_n: int | None = None) -> DataFrame:
    """Revenue share per category, renormalized within the top_n kept (all when None)."""
    totals = totals_by(lines, "category")
    order = [F.desc("total_revenue"), F.asc("category")]
    kept = totals.orderBy(*order).limit(top_n) if top_n else totals
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    whole = F.sum("total_revenue").over(Window.partitionBy())
    return kept.select(
        "category",
        rank.alias("rank"),
        "total_revenue",
        percent(F.col("total_revenue"), whole).alias("share_percent"),
    )


def fulfilment_share(lines: DataFrame) -> DataFrame:
    """Revenue share per fulfilment method."""
    totals = totals_by(lines, "fulfilment")
    whole = F.sum("total_revenue").over(Window.partitionBy())
    return totals.select("fulfilment", "total_revenue", percent(F.col("total_revenue"), whole).alias("share_percent"))
