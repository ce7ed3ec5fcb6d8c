"""Typed parsing of exported text: order dates, decimal numbers, quantities, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.text import as_column

# A decimal number as a CSV number parser reads it: optional sign, digits with an
# optional fraction, optional exponent. Thousands separators and words are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Day-month-two-digit-year order dates, day and month padded or not.
DAY_MONTH_YEAR_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{2})$"

# Two-digit years from this value up belong to the 1900s, below it to the 2000s.
CENTURY_PIVOT = 69


def parse_decimal(c: str | Column) -> Column:
    """DOUBLE when the text reads as a decimal number, else NULL (`1,234.50`, `NaN`, `abc`)."""
    text = as_column(c).cast("string")
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_order_date(c: str | Column) -> Column:
    """DATE from `d-m-yy` text; 69-99 mean 19yy, 00-68 mean 20yy. Other text,
    including ISO dates and impossible days such as `31-02-22`, gives NULL."""
    text = as_column(c).cast("string")
    # The `yy` pattern reads every two-digit year as 20yy; years from the pivot up move
    # back one century. 20yy and 19yy agree on leap years for yy from 69 to 99, so a
    # date valid in one century is valid in the other.
    parsed = F.try_to_date(text, "d-M-yy")
    shifted = F.when(F.year(parsed) >= 2000 + CENTURY_PIVOT, F.add_months(parsed, -1200)).otherwise(parsed)
    return F.when(text.rlike(DAY_MONTH_YEAR_PATTERN), shifted)


def parse_quantity(c: str | Column) -> Column:
    """BIGINT units: the number floored; null, unreadable or below 1 gives 1."""
    value = parse_decimal(c)
    floored = F.when(value.between(-9.0e18, 9.0e18), F.floor(value))
    return F.greatest(F.coalesce(floored, F.lit(1)), F.lit(1)).cast("bigint")


def parse_flag(c: str | Column) -> Column:
    """True only when the upper-cased text is exactly TRUE; `1`, `yes` and null are false."""
    return F.coalesce(F.upper(as_column(c).cast("string")) == F.lit("TRUE"), F.lit(False))


def parse_iso_date(c: str | Column) -> Column:
    """DATE from a stored date or `yyyy-MM-dd` text; anything else gives NULL."""
    col = as_column(c)
    return F.try_to_date(col.cast("string"), "yyyy-MM-dd")
