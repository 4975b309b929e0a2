"""Delimited-line helpers: splitting, positional access, strict numeric and date parsing.

All are built-in expressions, so parsing stays inside whole-stage code generation. Checks use
regular expressions plus ``try_cast`` so that malformed text becomes null instead of failing the
task (ANSI mode makes a plain ``cast`` raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"
# A decimal with at most two fraction digits, as money is written in the export files.
MONEY_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# yyyy-MM-dd HH:mm:ss with an optional dot and fraction digits.
ORDER_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_fields(col: str | Column) -> Column:
    """Split at every comma, quotes ignored, trailing empty fields kept."""
    return F.split(_c(col), ",", -1)


def field_at(fields: str | Column, i: int) -> Column:
    """Element ``i`` (zero-based) of an array, null when the array is shorter."""
    return F.get(_c(fields), i)


def strip_carriage_return(col: str | Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(_c(col), r"\r\z", "")


def is_blank(col: str | Column) -> Column:
    return F.regexp_like(_c(col), F.lit(r"^\s*$"))


def parse_long(col: str | Column) -> Column:
    """Optional minus sign and digits within 64-bit range, else null."""
    c = _c(col)
    return F.when(F.regexp_like(c, F.lit(INTEGER_TEXT)), c.try_cast("bigint"))


def parse_int(col: str | Column) -> Column:
    """Optional minus sign and digits within 32-bit range, else null."""
    c = _c(col)
    return F.when(F.regexp_like(c, F.lit(INTEGER_TEXT)), c.try_cast("int"))


def parse_money(col: str | Column) -> Column:
    """A decimal with at most two fraction digits as DECIMAL(18,2), else null."""
    c = _c(col)
    return F.when(F.regexp_like(c, F.lit(MONEY_TEXT)), c.try_cast("decimal(18,2)"))


def parse_order_time(col: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.fraction]`` as TIMESTAMP_NTZ; null otherwise or for impossible
    dates."""
    c = _c(col)
    return F.when(F.regexp_like(c, F.lit(ORDER_TIME_TEXT)), c.try_cast("timestamp_ntz"))


def calendar_date(col: str | Column) -> Column:
    """Date part of a timestamp without any zone shift."""
    return F.to_date(_c(col))


def choose_greater(a: str | Column, b: str | Column) -> Column:
    """``a`` when strictly greater than ``b``, else ``b``; null when either is null."""
    a, b = _c(a), _c(b)
    return F.when(a.isNull() | b.isNull(), F.lit(None)).when(a > b, a).otherwise(b)


def format_label(text: str | Column, value: str | Column) -> Column:
    """``'<text>, <value>'``; a null text is written as ``null``."""
    return F.concat(F.coalesce(_c(text), F.lit("null")), F.lit(", "), _c(value).cast("string"))


def fold_sum(arr: str | Column, zero: Column) -> Column:
    """Sum of an array's elements starting from ``zero`` (its type is the result type)."""
    return F.aggregate(_c(arr), zero, lambda acc, x: acc + x)


def utc_wall_clock(col: str | Column) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock time without zone, whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _c(col).cast("timestamp_ntz"))


def utc_date(col: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(utc_wall_clock(col))
