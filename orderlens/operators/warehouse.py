"""The flat export as linked tables of orders, products and order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import is_known_date
from orderlens.functions.money import revenue_or_zero
from orderlens.sources.tables import staged

ORDER_DETAILS = ("order_date", "customer_id", "sales_channel", "fulfilment", "ship_service_level", "ship_city", "ship_state")
PRODUCT_DETAILS = ("category", "size")
LINE_FIGURES = ("order_id", "sku", "status_group", "qty", "amount", "exported_at")


def latest_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """The cleaned lines at their latest version, one per line_index, with the named columns."""
    version = F.struct("exported_at", *(name for name in columns if name != "exported_at"))
    return lines.groupBy("line_index").agg(F.max(version).alias("latest")).select("line_index", *(f"latest.{name}" for name in columns))


def usual_values(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key, the value that most of its rows have in each column; the smallest of several, null if
    there is none.

    Values are counted in Spark first, so a key with very many rows or values is never in one task.
    """
    counted = rows.groupingSets([[key, name] for name in columns], key, *columns).agg(F.count("*").alias("times"))
    # a grouping set leaves all other columns null
    order = lambda name: F.when(F.col(name).isNotNull(), F.struct((-F.col("times")).alias("below"), F.col(name).alias("value")))
    return counted.groupBy(key).agg(*(F.min(order(name))["value"].alias(name) for name in columns))


def write_sales_warehouse(lines: DataFrame, folder: str) -> None:
    """Writes the tables `orders`, `products` and `lines` as Parquet to a new folder.

    Every line has one row, at its latest version, and its order_id and sku each have exactly one row
    in the other tables. An order's or product's details are those that most of its lines agree on,
    so a gap in one line is closed by the others.
    """
    found = latest_lines(lines, *LINE_FIGURES, *ORDER_DETAILS, *PRODUCT_DETAILS)
    texts = [name for name in ORDER_DETAILS + PRODUCT_DETAILS if name not in ("order_date", "customer_id")]
    missing = {name: F.nullif(F.col(name), F.lit("UNKNOWN")) for name in texts}
    missing["order_date"] = F.when(is_known_date("order_date"), F.col("order_date"))
    known = staged(found.withColumns(missing), "latest-lines")

    delivered = F.col("status_group") == "DELIVERED"
    totals = known.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.sum("qty").alias("units"),
        F.count_if(delivered).alias("delivered_lines"),
        revenue_or_zero(F.when(delivered, F.col("amount"))).alias("delivered_revenue"),
    )
    usual_values(known, "order_id", ORDER_DETAILS).join(totals, "order_id").write.parquet(f"{folder}/orders")
    usual_values(known, "sku", PRODUCT_DETAILS).write.parquet(f"{folder}/products")
    known.select("line_index", *LINE_FIGURES).write.parquet(f"{folder}/lines")


def read_warehouse_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}")
