"""Profiles of a table: shape, missing values, duplicates, frequent values, required columns.

Each profile is one aggregate over the table (never a job per column); per-column
results are unpacked from that single row with `inline`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from orderlens.functions.money import mean_amount, percent
from orderlens.sources.tables import bounded_tasks


def simple_type(dt) -> str:
    """SQL simple type name; timestamps without time zone are reported as timestamp."""
    if isinstance(dt, TimestampNTZType):
        return "timestamp"
    return dt.simpleString()


def profile_shape(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type, and the table's row and column counts."""
    cols = df.columns
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(simple_type(df.schema[c].dataType)).alias("data_type")) for i, c in enumerate(cols)]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.inline(F.array(*entries)), "row_count", F.lit(len(cols)).alias("column_count")
    )


def profile_missing(df: DataFrame) -> DataFrame:
    """Null count and percent per column, rank 1 for the highest percent (ties by position)."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)]
    long = one.select("_rows", F.inline(F.array(*entries)))
    long = long.withColumn("null_percent", percent(F.col("null_count"), F.col("_rows")))
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("null_percent"), "position")).cast("int")
    return long.select("column_name", "null_count", "null_percent", rank.alias("rank"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, distinct rows (every column equal, nulls equal) and the difference."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    counts = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))
    with bounded_tasks(df.sparkSession, df.count()):
        found = counts.collect()
    return df.sparkSession.createDataFrame(found, counts.schema)


def top_values(df: DataFrame, columns: Sequence[str] | None = None, n: int = 10) -> DataFrame:
    """The n most frequent non-null values of each column (ties by value), ranked.

    Values are counted with one partially aggregated shuffle; the per-column rank filter
    becomes a window group limit, so each partition forwards at most n rows per column."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)][:5]
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("p")).select("p.*")
    counts = pairs.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("value")))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n).select("column_name", "rank", "value", "frequency")


DEFAULT_REQUIRED = ("order_id", "order_date", "status", "sku", "category", "qty", "amount", "ship_state")


def check_required_columns(df: DataFrame, required: Sequence[str] = DEFAULT_REQUIRED) -> DataFrame:
    """Per required name (first occurrence only): presence, non-null count, and whether all are present."""
    names = list(dict.fromkeys(required))
    present = {c for c in df.columns}
    all_present = all(c in present for c in names)
    entries = []
    for c in names:
        non_null = F.count(F.col(c)) if c in present else F.lit(None).cast("bigint")
        entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(c in present).alias("present"), non_null.alias("non_null")))
    return df.agg(F.array(*entries).alias("a")).select(F.inline("a"), F.lit(all_present).alias("all_present"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, nulls, and for bigint and double columns mean, sample deviation,
    min and max; the row count and duplicate rows repeat on every row."""
    cols = df.columns
    numeric = {c for c in cols if isinstance(df.schema[c].dataType, (LongType, DoubleType))}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        if c in numeric:
            x = F.col(c).cast("double")
            aggs += [
                mean_amount(x).alias(f"_m{i}"),
                F.stddev_samp(x).alias(f"_s{i}"),
                F.min(x).alias(f"_lo{i}"),
                F.max(x).alias(f"_hi{i}"),
            ]
    row = df.agg(*aggs).first()
    dup = duplicate_count(df).first()["duplicate_rows"]
    rows = row["_rows"]
    out = []
    for i, c in enumerate(cols):
        nulls = row[f"_n{i}"]
        mean = std = lo = hi = None
        if c in numeric:
            mean, std, lo, hi = row[f"_m{i}"], row[f"_s{i}"], row[f"_lo{i}"], row[f"_hi{i}"]
            if rows - nulls < 2 or (std is not None and math.isnan(std)):
                std = None
        pct = 100.0 * nulls / rows if rows else None
        out.append((c, i + 1, simple_type(df.schema[c].dataType), nulls, pct, mean, std, lo, hi, rows, dup))
    schema = (
        "column_name STRING, position INT, data_type STRING, null_count BIGINT, null_percent DOUBLE, mean DOUBLE, "
        "std DOUBLE, min DOUBLE, max DOUBLE, row_count BIGINT, duplicate_rows BIGINT"
    )
    return df.sparkSession.createDataFrame(out, schema)
