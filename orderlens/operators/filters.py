"""Dashboard slices and the values their filters offer."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.cleaning import CLEANED_COLUMNS

FILTER_DIMENSIONS = ("status_group", "category", "ship_state")
ALL = "All"


@dataclass(frozen=True)
class Slice:
    """A dashboard slice. Dates apply only when both are given (both ends included, lines
    without a date drop out); a dimension set to None, '' or 'All' is not filtered."""

    date_from: dt.date | str | None = None
    date_to: dt.date | str | None = None
    status_group: str | None = None
    category: str | None = None
    state: str | None = None


def _active(value) -> bool:
    return value is not None and value != "" and value != ALL


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def apply_slice(lines: DataFrame, s: Slice | None = None) -> DataFrame:
    """The lines of a slice. On a table partitioned by order year and month, the date
    range also bounds those columns, which Spark does not derive from a date test,
    so only the partitions in range are read."""
    s = s or Slice()
    out = lines
    if s.date_from is not None and s.date_to is not None and "order_date" in lines.columns:
        lo, hi = _as_date(s.date_from), _as_date(s.date_to)
        out = out.where(F.col("order_date").between(F.lit(lo), F.lit(hi)))
        if "year" in lines.columns:
            out = out.where(F.col("year").between(lo.year, hi.year))
            if "month" in lines.columns:
                ym = F.col("year") * 12 + F.col("month")
                out = out.where(ym.between(lo.year * 12 + lo.month, hi.year * 12 + hi.month))
    for column, value in (("status_group", s.status_group), ("category", s.category), ("ship_state", s.state)):
        if _active(value) and column in lines.columns:
            out = out.where(F.col(column) == F.lit(value))
    return out


def filter_options(lines: DataFrame, dimensions=FILTER_DIMENSIONS) -> DataFrame:
    """Sorted distinct non-null values per filter dimension, with their 1-based position.
    Values are deduplicated per dimension before the per-dimension window."""
    present = [d for d in dimensions if d in lines.columns]
    pairs = lines.select(F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in present])).alias("p")).select("p.*")
    distinct = pairs.where(F.col("value").isNotNull()).distinct()
    pos = F.row_number().over(Window.partitionBy("dimension").orderBy("value")).cast("int")
    return distinct.withColumn("position", pos)


def date_bounds(lines: DataFrame) -> DataFrame:
    """Earliest and latest order date and the number of dated lines."""
    return lines.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"), F.count("order_date").alias("dated_lines"))


PREVIEW_COLUMNS = ("line_index", "order_id", "order_date", "status_group", "sku", "category", "ship_state", "qty", "amount")


def preview_rows(sliced: DataFrame, n: int = 100, columns=PREVIEW_COLUMNS) -> DataFrame:
    """The first n lines ordered by every cleaned column (ascending, nulls first), numbered."""
    order = [F.col(c).asc_nulls_first() for c in CLEANED_COLUMNS if c in sliced.columns]
    first = sliced.orderBy(*order).limit(n)
    numbered = first.withColumn("row_number", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("row_number", *[c for c in columns if c in sliced.columns])
