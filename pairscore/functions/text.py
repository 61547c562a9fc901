"""Column expressions for cleaning, splitting and classifying text tokens.

All of them are built-in Spark expressions, so they run inside the JVM and
stay in whole-stage code generation (the higher-order array functions fall
back to interpreted evaluation inside the same stage, never to Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, trimmed from both ends of corpus values and list lines.
# A run is tried from its first character only, so that long runs take linear time.
CONTROL_EDGES = r"^[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z"
# A run of white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
# A maximal run of characters that are not white space (same six characters as above).
NON_WHITESPACE_RUN = r"[^ \t\n\x0B\f\r]+"
# An optionally signed run of ASCII digits.
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
# A decimal floating-point number with optional sign and exponent, or a signed infinity.
DECIMAL_FLOAT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z|^[+-]?Infinity\z"
# Trailing tab characters, which a tab-separated reader drops as empty fields.
TRAILING_TABS = r"(?<!\t)\t++\z"


def strip_control(col: Column) -> Column:
    """Remove characters U+0000..U+0020 from both ends of a string."""
    return F.regexp_replace(col, CONTROL_EDGES, "")


def whitespace_tokens(col: Column) -> Column:
    """Split a string into its non-empty white-space separated tokens."""
    return F.filter(F.split(strip_control(col), WHITESPACE_RUN), lambda t: t != "")


def text_tokens(col: Column) -> Column:
    """Maximal runs of non-white-space characters, case and punctuation kept."""
    return F.regexp_extract_all(col, F.lit(NON_WHITESPACE_RUN), 0)


def to_long(col: Column) -> Column:
    """Read an optionally signed decimal integer that fits 64 bits, else null.

    The pattern guard matters: a bare cast also accepts surrounding control
    characters and fractional forms, which are not integers here.
    """
    return F.when(col.rlike(SIGNED_INTEGER), col.try_cast("bigint"))


def to_int(col: Column) -> Column:
    """Read an optionally signed decimal integer that fits 32 bits, else null."""
    return F.when(col.rlike(SIGNED_INTEGER), col.try_cast("int"))


def to_double(col: Column) -> Column:
    """Read a decimal floating-point number or a signed infinity, else null.

    NaN, empty text and suffixed forms such as ``1d`` give null. A negative
    zero is returned as a positive zero so that equal scores compare and hash
    alike.
    """
    value = F.when(col.rlike(DECIMAL_FLOAT), col.try_cast("double"))
    return F.when(value == 0.0, F.lit(0.0)).otherwise(value)


def tab_fields(line: Column) -> Column:
    """Split a line at tabs, dropping trailing empty fields."""
    return F.split(F.regexp_replace(line, TRAILING_TABS, ""), "\t")


def field(fields: Column, index: int) -> Column:
    """1-based field of a split line, or null when the line is too short."""
    return F.get(fields, index - 1)


def last_field(fields: Column) -> Column:
    """Last field of a split line."""
    return F.get(fields, F.size(fields) - 1)
