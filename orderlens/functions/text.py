"""Text-level column expressions: null tokens, white space and standardization."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values a CSV reader with default settings treats as missing (exact match,
# case and white space significant). The empty string is one of them.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters with the Unicode White_Space property, as one regex class that both
# Java regex and RE2 understand.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as one string, for trimming without a regular expression.
UNICODE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Cleaned text that means "no value"; it becomes UNKNOWN.
MISSING_TEXT = ("", "NAN", "NONE")
UNKNOWN = "UNKNOWN"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column, tokens=NULL_TOKENS) -> Column:
    """The value, or NULL when it equals one of the null tokens exactly."""
    col = as_column(c)
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def strip_unicode_space(c: str | Column) -> Column:
    """Removes Unicode white space at both ends (tabs, no-break spaces included).

    `trim` with an explicit character set walks in from each end and stops at the
    first other character; a regex would be tried at every position of the text."""
    return F.trim(as_column(c), F.lit(UNICODE_SPACE_CHARS))


def standardize_text(c: str | Column) -> Column:
    """Upper-cased, edge-stripped text; null, empty, NAN and NONE become UNKNOWN."""
    cleaned = strip_unicode_space(F.upper(as_column(c).cast("string")))
    return F.when(cleaned.isNull() | cleaned.isin(*MISSING_TEXT), F.lit(UNKNOWN)).otherwise(cleaned)


def snake_case(name: str) -> str:
    """Header normalization: `Sales Channel ` -> `sales_channel`, `ship-city` -> `ship_city`,
    `Unnamed: 22` -> `unnamed_22`, `B2B` -> `b2b`, `lineIndex` -> `line_index`."""
    s = re.sub(r"[^0-9a-zA-Z]+", "_", name.strip())
    s = re.sub(r"([a-z])([A-Z])", r"\1_\2", s)
    return s.strip("_").lower()
