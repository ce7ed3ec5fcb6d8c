"""Typed parsing and text standardization of exported values, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from orderlens.functions.parsing import parse_decimal, parse_flag, parse_order_date, parse_quantity
from orderlens.functions.text import null_if_token, snake_case, standardize_text


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_order_dates(spark):
    got = _one(spark, ["1-5-22", "01-05-22", "31-02-22", "2022-05-01", "01-01-70", "15-06-68", "15-06-69", None, "junk"], parse_order_date)
    assert got == [
        dt.date(2022, 5, 1),
        dt.date(2022, 5, 1),
        None,
        None,
        dt.date(1970, 1, 1),
        dt.date(2068, 6, 15),
        dt.date(1969, 6, 15),
        None,
        None,
    ]


def test_decimals(spark):
    got = _one(spark, ["1234.50", "1,234.50", "NaN", "n/a", "", "-12.5", "1e3", ".5", "1d", None], parse_decimal)
    assert got == [1234.5, None, None, None, None, -12.5, 1000.0, 0.5, None, None]


def test_quantities(spark):
    got = _one(spark, ["1", "2.0", "2.9", "0", "-3", None, "abc", "15"], parse_quantity)
    assert got == [1, 2, 2, 1, 1, 1, 1, 15]


def test_flags(spark):
    got = _one(spark, ["True", "TRUE", "true", "False", "1", "yes", None, " TRUE"], parse_flag)
    assert got == [True, True, True, False, False, False, False, False]


def test_standardize_strips_unicode_space(spark):
    got = _one(spark, ["  shipped\t", " Delivered ", "nan", "None", "", None, "ß"], standardize_text)
    assert got[:6] == ["SHIPPED", "DELIVERED", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_null_tokens_are_exact(spark):
    got = _one(spark, ["NA", "na", " NA", "NULL", "", "N/A", "value"], null_if_token)
    assert got == [None, "na", " NA", None, None, None, "value"]


def test_snake_case_headers():
    assert snake_case("Sales Channel ") == "sales_channel"
    assert snake_case("ship-service-level") == "ship_service_level"
    assert snake_case("Unnamed: 22") == "unnamed_22"
    assert snake_case("Order ID") == "order_id"
    assert snake_case("B2B") == "b2b"
    assert snake_case("lineIndex") == "line_index"


def test_order_date_edges(spark):
    values = ["29-02-72", "29-02-70", "29-02-00", "29-02-68", "0-1-22", "1-13-22", "001-01-22", "+1-1-22", "31-12-99", "1-1-69"]
    got = _one(spark, values, parse_order_date)
    assert got == [
        dt.date(1972, 2, 29),
        None,
        dt.date(2000, 2, 29),
        dt.date(2068, 2, 29),
        None,
        None,
        None,
        None,
        dt.date(1999, 12, 31),
        dt.date(1969, 1, 1),
    ]


def test_standardize_strips_every_unicode_space_at_the_edges(spark):
    values = ["\u3000\u00a0cancelled\u2009", "\u2002a  b\u202f", "\u2028\u205f\t", "\x1cx\x1c", "\u0085kurta\u1680"]
    got = _one(spark, values, standardize_text)
    # inner spaces stay; separators outside the Unicode White_Space property stay too
    assert got == ["CANCELLED", "A  B", "UNKNOWN", "\x1cX\x1c", "KURTA"]
