"""Profiles of the raw export and of the cleaned table, and a file integrity manifest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import profiling
from orderlens.plans.cleaned_sql import CLEANED_LINES_SQL as _W
from orderlens.plans.cleaned_sql import RAW_LINES_SQL
from orderlens.plans.common import cleaned_lines, raw_lines
from orderlens.sources.checksums import file_checksums as checksums_of
from orderlens.sources.raw import RAW_COLUMNS, present_columns
from orderlens.sources.tables import scratch_dir, table_path

_RAW = f"WITH {RAW_LINES_SQL.strip()} "


def profile_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and each column's name, position and type of the raw export."""
    return profiling.profile_shape(raw_lines(spark, base_dir))


PROFILE_SHAPE_SQL = _RAW + " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, {i + 1} AS position, '{'timestamp' if n == 'exported_at' else t.simpleString()}' AS data_type, "
    f"(SELECT count(*) FROM raw_lines) AS row_count, {len(RAW_COLUMNS)} AS column_count"
    for i, (n, t) in enumerate(RAW_COLUMNS)
)


def profile_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count and percent per raw column, columns with gaps first."""
    return profiling.profile_missing(raw_lines(spark, base_dir))


PROFILE_MISSING_SQL = _RAW + ", m AS (" + " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, {i + 1} AS position, count_if({n} IS NULL) AS null_count, count_if({n} IS NULL) * 100.0 / nullif(count(*), 0) AS null_percent FROM raw_lines"
    for i, (n, _) in enumerate(RAW_COLUMNS)
) + ") SELECT column_name, null_count, null_percent, CAST(row_number() OVER (ORDER BY null_percent DESC NULLS LAST, position) AS INTEGER) AS rank FROM m"


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of the raw export."""
    return profiling.duplicate_count(raw_lines(spark, base_dir))


DUPLICATE_COUNT_SQL = _RAW + "SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_lines)) AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_lines)) AS duplicate_rows FROM raw_lines"


TOP_VALUE_COLUMNS = ("order_id", "order_date", "status", "fulfilment", "sales_channel")


def top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent values of the first five text columns of the raw export."""
    return profiling.top_values(raw_lines(spark, base_dir), TOP_VALUE_COLUMNS)


TOP_VALUES_SQL = _RAW + ", c AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS frequency FROM raw_lines WHERE {c} IS NOT NULL GROUP BY {c}" for c in TOP_VALUE_COLUMNS
) + """), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value COLLATE "C") AS INTEGER) AS rank FROM c)
SELECT column_name, rank, value, frequency FROM r WHERE rank <= 10"""


def check_required_columns(spark: SparkSession, base_dir: str, required=profiling.DEFAULT_REQUIRED) -> DataFrame:
    """Presence and non-null counts of the required columns of the raw export."""
    return profiling.check_required_columns(present_columns(spark, table_path(base_dir, "order_lines")), required)


CHECK_REQUIRED_COLUMNS_SQL = _RAW + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, true AS present, count({c}) AS non_null, true AS all_present FROM raw_lines" for c in profiling.DEFAULT_REQUIRED
)


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-column profile of the cleaned table; also written as JSON to a fresh folder."""
    profile = profiling.column_profile(cleaned_lines(spark, base_dir))
    profile.coalesce(1).write.mode("overwrite").json(os.path.join(scratch_dir(spark, "column-profile"), "profile"))
    return profile


def _column_profile_sql() -> str:
    from orderlens.operators.cleaning import CLEANED_COLUMNS
    from orderlens.sources.cleaned_store import CLEANED_TYPES

    parts = []
    for i, c in enumerate(CLEANED_COLUMNS):
        t = CLEANED_TYPES[c]
        name = "timestamp" if c == "exported_at" else t.simpleString()
        if name in ("bigint", "double"):
            x = f"CAST({c} AS DOUBLE)"
            stats = f"CAST(sum(CAST({x} AS DECIMAL(38,6))) AS DOUBLE) / nullif(count({c}), 0) AS mean, CASE WHEN count({c}) > 1 THEN stddev_samp({x}) END AS std, min({x}) AS min, max({x}) AS max"
        else:
            stats = "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max"
        parts.append(
            f"SELECT '{c}' AS column_name, {i + 1} AS position, '{name}' AS data_type, count_if({c} IS NULL) AS null_count, "
            f"count_if({c} IS NULL) * 100.0 / nullif(count(*), 0) AS null_percent, {stats}, count(*) AS row_count, "
            f"(SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)) FROM cleaned) AS duplicate_rows FROM cleaned"
        )
    return _W + " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()


def file_checksums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and MD5 of every data file of the stored `order_lines` table."""
    return checksums_of(spark, table_path(base_dir, "order_lines"))
