"""Reading raw order-line exports with a declared schema.

Exports arrive as Parquet with text columns or as headed CSV. Either way the
columns are read by a declared schema (never inferred), headers are normalized to
lower snake case, and the null tokens become real NULLs. Nothing else changes:
padding, case and odd spellings stay for the cleaning job to judge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from orderlens.functions.text import null_if_token, snake_case

RAW_COLUMNS = [
    ("line_index", LongType()),
    ("order_id", StringType()),
    ("order_date", StringType()),
    ("status", StringType()),
    ("fulfilment", StringType()),
    ("sales_channel", StringType()),
    ("ship_service_level", StringType()),
    ("style", StringType()),
    ("sku", StringType()),
    ("category", StringType()),
    ("size", StringType()),
    ("asin", StringType()),
    ("courier_status", StringType()),
    ("qty", StringType()),
    ("currency", StringType()),
    ("amount", StringType()),
    ("ship_city", StringType()),
    ("ship_state", StringType()),
    ("ship_postal_code", StringType()),
    ("ship_country", StringType()),
    ("promotion_ids", StringType()),
    ("b2b", StringType()),
    ("unnamed_22", StringType()),
    ("customer_id", LongType()),
    ("exported_at", TimestampNTZType()),
]

RAW_SCHEMA = StructType([StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_CSV_SCHEMA = StructType([StructField(n, StringType(), True) for n, _ in RAW_COLUMNS])


def normalize_headers(df: DataFrame) -> DataFrame:
    """Renames every column to lower snake case."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def null_tokens_to_null(df: DataFrame) -> DataFrame:
    """Turns the null tokens of every text column into NULL; other columns unchanged."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*[null_if_token(c).alias(c) if c in text else F.col(c) for c in df.columns])


def conform(df: DataFrame, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Declared names, order and types; a text-typed source column is cast by name, and a
    column that the export lacks is null."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = df.schema[f.name].dataType
        if src == f.dataType:
            cols.append(F.col(f.name))
        elif isinstance(src, TimestampType):
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_raw_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Raw export stored as Parquet."""
    df = normalize_headers(spark.read.parquet(path))
    return null_tokens_to_null(conform(df))


def present_columns(spark: SparkSession, path: str) -> DataFrame:
    """The columns that an export stored as Parquet really has, null tokens as NULL."""
    return null_tokens_to_null(normalize_headers(spark.read.parquet(path)))


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw export as headed CSV: every field read as text (`""` is an escaped quote),
    then typed by the declared schema after the null tokens became NULL."""
    header = spark.read.option("header", True).option("escape", '"').csv(path)
    names = [snake_case(c) for c in header.columns]
    text = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", None)
        .option("emptyValue", "")
        .schema(StructType([StructField(n, StringType(), True) for n in names]))
        .csv(path)
    )
    return conform(null_tokens_to_null(text))


def read_raw_order_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw export as the cleaning job receives it: declared columns, null tokens as NULL."""
    if fmt == "csv":
        return read_raw_csv(spark, path)
    return read_raw_parquet(spark, path)
