"""Storing and reloading the cleaned table, and exporting slices as CSV."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from orderlens.functions.parsing import parse_decimal, parse_iso_date

# Declared types of the cleaned table's columns, by name.
CLEANED_TYPES = {
    "line_index": LongType(),
    "order_id": StringType(),
    "order_date": DateType(),
    "status": StringType(),
    "status_group": StringType(),
    "fulfilment": StringType(),
    "sales_channel": StringType(),
    "ship_service_level": StringType(),
    "sku": StringType(),
    "category": StringType(),
    "size": StringType(),
    "ship_city": StringType(),
    "ship_state": StringType(),
    "qty": LongType(),
    "amount": DoubleType(),
    "total_value": DoubleType(),
    "revenue_category": StringType(),
    "b2b": BooleanType(),
    "customer_id": LongType(),
    "exported_at": TimestampNTZType(),
    "category_extracted": StringType(),
}

# CSV options shared by writers and readers: header, quotes escaped by doubling, line
# breaks and padding kept, empty text kept distinct from NULL, timestamps to the microsecond.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

EMPTY_MARK = "\ue000"


def write_cleaned(lines: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes the cleaned table, replacing any earlier output at `path` as a whole.
    Parquet output is partitioned by order year and month."""
    if fmt == "csv":
        lines.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        return
    dated = lines.withColumns({"year": F.year("order_date"), "month": F.month("order_date")})
    dated.write.mode("overwrite").partitionBy("year", "month").parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _typed(c: str, source_type) -> F.Column:
    target = CLEANED_TYPES.get(c)
    col = F.col(c)
    if target is None or source_type == target:
        return col.alias(c)
    if isinstance(target, DateType):
        return parse_iso_date(col).alias(c)
    if isinstance(target, DoubleType):
        return parse_decimal(col).alias(c)
    if isinstance(target, LongType):
        return F.when(col.cast("string").rlike(r"^[+-]?[0-9]+$"), col.cast("string").try_cast("bigint")).alias(c)
    if isinstance(target, BooleanType):
        text = F.lower(col.cast("string"))
        return F.when(text == "true", True).when(text == "false", False).alias(c)
    return col.cast("string").try_cast(target).alias(c)


PARTITION_COLUMNS = ("year", "month")


def reload_cleaned(spark: SparkSession, path: str, fmt: str = "parquet", keep_partitions: bool = False) -> DataFrame:
    """Reads stored cleaned lines back by column name: dates re-parsed, unreadable
    numbers NULL, columns the store lacks simply absent. `keep_partitions` keeps the
    order year and month partition columns of a Parquet store, so date filters can
    prune partitions."""
    if not _exists(spark, path):
        raise FileNotFoundError(f"no cleaned table at {path}")
    declared = StructType([StructField(c, t, True) for c, t in CLEANED_TYPES.items() if c != "category_extracted"])
    if not spark.read.schema(declared).format(fmt).load(path).inputFiles():
        return spark.createDataFrame([], declared)  # an empty table has no files to tell its columns
    if fmt == "csv":
        # the reader takes an empty text for NULL unless it has a mark of its own (a private-use character)
        options = CSV_OPTIONS | {"emptyValue": EMPTY_MARK}
        header = spark.read.options(**options).csv(path).columns
        schema = StructType([StructField(c, StringType(), True) for c in header])
        df = spark.read.options(**options).schema(schema).csv(path).replace(EMPTY_MARK, "")
    else:
        df = spark.read.parquet(path)
    cols = [c for c in CLEANED_TYPES if c in df.columns]
    parts = [c for c in PARTITION_COLUMNS if keep_partitions and c in df.columns]
    return df.select(*[_typed(c, df.schema[c].dataType) for c in cols], *parts)


def export_csv(lines: DataFrame, root: str, export_date) -> str:
    """Writes the lines as UTF-8 CSV with a header into `root/order_lines_<date>`,
    from the executors; returns the folder."""
    folder = os.path.join(root, f"order_lines_{export_date.isoformat()}")
    lines.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)
    return folder
