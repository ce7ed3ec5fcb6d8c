"""Months as numbers, and dates that stand for a missing one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.text import as_column

PLACEHOLDER_DATE = dt.date(1970, 1, 1)


def is_known_date(c: str | Column) -> Column:
    """False for a null date and for the placeholder of a missing one."""
    return F.coalesce(as_column(c) != F.lit(PLACEHOLDER_DATE), F.lit(False))


def month_number(c: str | Column) -> Column:
    """Months since the year 0, so that months that follow each other differ by 1."""
    return F.year(c) * 12 + F.month(c) - 1


def period_of(month: Column) -> Column:
    """A month's number as yyyy-MM."""
    return F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1)
