"""The cleaning job: raw export in, cleaned table and JSON cleaning report out."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import cleaning, validation
from orderlens.operators.cleaning import CleanedLines
from orderlens.operators.profiling import duplicate_count, profile_missing, simple_type
from orderlens.plans.cleaned_sql import CLEANED_ORDER_LINES_SQL, RAW_LINES_SQL, READ_RAW_ORDER_LINES_SQL, _date, _given, _num, _std
from orderlens.plans.common import cleaned, exported_lines, raw_lines
from orderlens.sources.cleaned_store import reload_cleaned, write_cleaned
from orderlens.sources.tables import read_table, scratch_dir


def cleaning_report(result: CleanedLines) -> dict:
    """The report document: exploration profile of the raw export (shape, column types,
    missing values, duplicates), the audit, dropped columns and lines per status group.
    Every part is a small aggregate; no table rows reach the driver.

    The shape comes from the schema and the audit's row count, and when the run compared
    whole rows its removed duplicates are the export's repeated rows, so the export is
    scanned once for the counts and once for missing values."""
    raw = result.raw
    audit = result.audit().first().asDict()
    missing = profile_missing(raw).orderBy("rank").collect()
    if result.stats.get("whole_row_dedupe"):
        duplicate_rows = audit["duplicates_removed"]
    else:
        duplicate_rows = duplicate_count(raw).first()["duplicate_rows"]
    groups = result.lines.groupBy("status_group").count().orderBy(F.desc("count"), "status_group").collect()
    return {
        "exploration": {
            "rows": audit["rows_in"],
            "columns": len(raw.columns),
            "column_types": {f.name: simple_type(f.dataType) for f in raw.schema.fields},
            "missing": [{"column": r["column_name"], "null_count": r["null_count"], "null_percent": r["null_percent"]} for r in missing],
            "duplicate_rows": duplicate_rows,
        },
        "audit": audit,
        "dropped_columns": list(result.stats["dropped_columns"]),
        "status_counts": {r["status_group"]: r["count"] for r in groups},
    }


def write_report(spark: SparkSession, report: dict, path: str) -> None:
    """Writes one JSON document (one line) into the folder `path`, replacing it."""
    text = json.dumps(report, default=str, sort_keys=True)
    spark.createDataFrame([(text,)], "value STRING").coalesce(1).write.mode("overwrite").text(path)


def run_cleaning_job(spark: SparkSession, base_dir: str, output_dir: str, fmt: str = "parquet") -> CleanedLines:
    """Cleans the folder's export and writes `output_dir/lines` (Parquet partitioned by
    order year and month, or CSV) and `output_dir/cleaning_report` (JSON). Both are
    replaced whole, so a rerun after a stop leaves exactly one copy."""
    result = cleaned(spark, base_dir)
    write_cleaned(result.lines, os.path.join(output_dir, "lines"), fmt)
    write_report(spark, cleaning_report(result), os.path.join(output_dir, "cleaning_report"))
    return result


def clean_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the cleaning job into a fresh folder and returns the stored lines."""
    out = scratch_dir(spark, "cleaned")
    run_cleaning_job(spark, base_dir, out)
    return reload_cleaned(spark, os.path.join(out, "lines"))


def reload_cleaned_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the cleaned table as headed CSV and reads it back by column name."""
    out = scratch_dir(spark, "cleaned-csv")
    run_cleaning_job(spark, base_dir, out, fmt="csv")
    return reload_cleaned(spark, os.path.join(out, "lines"), fmt="csv")


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row audit of cleaning the folder's export, also written as JSON into a fresh folder."""
    audit = cleaned(spark, base_dir).audit()
    write_report(spark, audit.first().asDict(), os.path.join(scratch_dir(spark, "cleaning-audit"), "audit"))
    return audit


def write_cleaning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the cleaning report as JSON into a fresh folder and returns it read back."""
    out = scratch_dir(spark, "cleaning-report")
    result = cleaned(spark, base_dir)
    path = os.path.join(out, "cleaning_report")
    write_report(spark, cleaning_report(result), path)
    return spark.read.json(path)


def fill_missing_values(
    spark: SparkSession, base_dir: str, numeric_strategy: str = "median", categorical_strategy: str = "mode", threshold: float = 0.5
) -> DataFrame:
    """The raw export with its gaps filled, and beside it, as JSON in a fresh folder, a report of
    the dropped columns and of what filled the others."""
    rows = raw_lines(spark, base_dir)
    filled = cleaning.fill_missing_values(
        rows, numeric_strategy=numeric_strategy, categorical_strategy=categorical_strategy, threshold=threshold
    )
    report = {"dropped_columns": filled.dropped, "fill_values": filled.fills}
    write_report(spark, report, os.path.join(scratch_dir(spark, "filled-lines"), "fill_report"))
    return filled.lines.select(*FILLED_COLUMNS)


FILLED_COLUMNS = (
    ["line_index", "order_date", "order_id", "style", "sku", "category", "size", "asin", "status", "courier_status"]
    + ["fulfilment", "sales_channel", "ship_service_level", "currency", "ship_city", "ship_state", "ship_postal_code"]
    + ["ship_country", "promotion_ids", "b2b", "unnamed_22", "qty", "amount", "customer_id", "exported_at"]
)


def _filled_sql() -> str:
    columns = []
    for c in FILLED_COLUMNS:
        fill = f"(SELECT {c} FROM numbers WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
        if c in ("qty", "amount"):
            fill = f"(SELECT quantile_cont({c}, 0.5) FROM numbers)"
        if c in ("line_index", "order_date", "customer_id", "exported_at"):
            columns.append(c)
        else:
            columns.append(f"CASE WHEN (SELECT count({c}) < 0.5 * count(*) FROM numbers) THEN NULL ELSE coalesce({c}, {fill}) END AS {c}")
    numbers = f"numbers AS (SELECT * REPLACE ({_num('qty')} AS qty, {_num('amount')} AS amount) FROM raw_lines)"
    return f"WITH {RAW_LINES_SQL.strip()}, {numbers} SELECT {', '.join(columns)} FROM numbers"


FILL_MISSING_VALUES_SQL = _filled_sql()


def validate_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Splits the export into a quarantine table and accepted lines, in a fresh folder, and
    returns the quarantined lines with their problems."""
    tables = scratch_dir(spark, "validated-lines")
    rows = exported_lines(spark, base_dir)
    validation.write_validated(validation.line_problems(rows, read_table(spark, base_dir, "status_map")), tables)
    found = validation.read_quarantine(spark, tables)
    return found.select("line_index", "exported_at", "problems", "order_date", "amount", "qty", "status")


VALIDATE_ORDER_LINES_SQL = f"""
WITH once AS (SELECT DISTINCT line_index, exported_at, order_date, amount, qty, status FROM order_lines),
checked AS (
  SELECT *, list_filter([
    CASE WHEN {_given('order_date')} AND coalesce({_date('order_date')}, DATE '1970-01-01') = DATE '1970-01-01' THEN 'date' END,
    CASE WHEN {_given('amount')} AND {_num('amount')} IS NULL THEN 'amount' END,
    CASE WHEN {_given('qty')} AND {_num('qty')} IS NULL THEN 'quantity' END,
    CASE WHEN {_given('status')} AND {_std('status')} NOT IN (SELECT raw_status FROM status_map) THEN 'status' END
  ], lambda p: p IS NOT NULL) AS problems
  FROM once)
SELECT line_index, exported_at, problems, order_date, amount, qty, status FROM checked WHERE len(problems) > 0"""


def read_raw_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw export with declared types and null tokens as NULL."""
    return raw_lines(spark, base_dir)


CLEAN_ORDER_LINES_SQL = CLEANED_ORDER_LINES_SQL
RELOAD_CLEANED_TABLE_SQL = CLEANED_ORDER_LINES_SQL
RAW_ORDER_LINES_SQL = READ_RAW_ORDER_LINES_SQL

CLEANING_AUDIT_SQL = CLEANED_ORDER_LINES_SQL.replace(
    "SELECT * FROM cleaned",
    """SELECT (SELECT count(*) FROM order_lines) AS rows_in,
       (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM typed) AS duplicates_removed,
       (SELECT count(*) FROM typed) AS rows_out,
       (SELECT count_if(order_date IS NULL) FROM typed) AS invalid_dates,
       (SELECT count_if(amount IS NULL) FROM typed) AS invalid_amounts,
       (SELECT median FROM fill) AS amount_median,
       (SELECT cap FROM cap) AS amount_cap,
       (SELECT max(amount) FROM filled) AS max_amount_before_cap,
       (SELECT max(amount) FROM capped) AS max_amount_after_cap,
       (SELECT count_if(f.amount > c.cap) FROM filled f, cap c) AS capped_rows,
       (SELECT CAST(coalesce(sum(qty), 0) AS BIGINT) FROM typed) AS total_units,
       (SELECT count_if(b2b) FROM typed) AS b2b_rows""",
)
