"""Checking exported lines before they are cleaned, and setting aside those with problems."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.parsing import parse_decimal, parse_order_date
from orderlens.functions.text import null_if_token, standardize_text
from orderlens.sources.snapshots import read_latest, write_next

PLACEHOLDER_DATE = dt.date(1970, 1, 1)


def line_problems(rows: DataFrame, status_map: DataFrame) -> DataFrame:
    """Each row of the export once, unchanged, with `problems`: which of its date, amount,
    quantity and status are given but unusable as they stand.

    A date is unusable if it doesn't parse or is the placeholder, an amount or quantity if it
    isn't a decimal number, and a status if `status_map` lacks its cleaned text.
    """
    known = status_map.select(F.col("raw_status").alias("_known")).distinct()
    status = standardize_text(null_if_token("status"))
    checked = rows.distinct().join(known, status == F.col("_known"), "left")

    def problem(name: str, column: str, usable: Column) -> Column:
        return F.when(null_if_token(column).isNotNull() & ~F.coalesce(usable, F.lit(False)), F.lit(name))

    problems = F.array_compact(
        F.array(
            problem("date", "order_date", parse_order_date("order_date") != F.lit(PLACEHOLDER_DATE)),
            problem("amount", "amount", parse_decimal("amount").isNotNull()),
            problem("quantity", "qty", parse_decimal("qty").isNotNull()),
            problem("status", "status", F.col("_known").isNotNull()),
        )
    )
    return checked.select(*rows.columns, problems.alias("problems"))


def write_validated(checked: DataFrame, table_dir: str) -> str:
    """Writes rows with problems to a quarantine table and the others to a table of accepted
    lines. Both belong to one write, so readers see both or, if it was stopped, neither."""
    return write_next(checked.withColumn("accepted", F.size("problems") == 0), table_dir, ["accepted"])


def _validated(spark: SparkSession, table_dir: str) -> DataFrame:
    found = read_latest(spark, table_dir)
    if found is None:
        raise FileNotFoundError(f"no finished validation under {table_dir}")
    return found


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """The lines set aside by the latest finished validation, with their problems."""
    return _validated(spark, table_dir).where("accepted = 'false'").drop("accepted")


def read_accepted(spark: SparkSession, table_dir: str) -> DataFrame:
    """The lines that the latest finished validation accepted, as exported."""
    return _validated(spark, table_dir).where("accepted = 'true'").drop("accepted", "problems")
