"""Reports on cleaned lines: what they read, and extreme or missing input."""

import os
import re

from pyspark.sql import functions as F

from orderlens.functions.money import revenue
from orderlens.functions.quantiles import order_statistics
from orderlens.plans import dashboard, profiles, sales_reports


def _columns_read(df) -> int:
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().executedPlan().toString())
    return max(len(schema.split(",")) for schema in schemas)


def test_reports_read_only_what_they_use(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    assert _columns_read(dashboard.date_bounds(spark, small_dir)) <= 3
    assert _columns_read(sales_reports.monthly_trend(spark, small_dir)) <= 5


def test_extreme_amounts_stop_neither_ranks_nor_sums(spark):
    values = [float(v) for v in range(1, 2001)] + [float("inf"), -1e300, -1e40]
    df = spark.createDataFrame([(v,) for v in values], "amount double")
    found = order_statistics(df, {"amount": [2, 1000, 1500]}, finish_rows=10, buckets=16)["amount"]
    assert found == {2: 1.0, 1000: 999.0, 1500: 1499.0}
    total = df.where("amount > -1e41 and amount < 1e9").agg(revenue("amount").alias("r")).first()["r"]
    assert total == sum(range(1, 2001)) - 1e40


def test_export_without_a_category(spark, small_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(small_dir, "order_lines.parquet")).drop("category")
    lines.withColumn("amount", F.when(F.col("line_index") % 50 == 0, "1e999").otherwise(F.col("amount"))).write.parquet(str(tmp_path / "order_lines.parquet"))
    for name in ("status_map", "revenue_brackets", "kpi_targets"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    present = {r["column_name"]: r["present"] for r in profiles.check_required_columns(spark, str(tmp_path)).collect()}
    assert not present["category"] and present["sku"]
    assert sales_reports.monthly_trend(spark, str(tmp_path)).count() > 10
