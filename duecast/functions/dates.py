"""Arithmetic on dates stored as ``YYYYMMDD`` or ``YYYYMM`` integers.

The source systems never validate these values, so they are not parsed as calendar dates:
30 February is treated as a normal February date, and month 13 follows month 12.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, try_to_date, when


def _drop_last_two_digits(value: Column) -> Column:
    return call_function("div", value, lit(100))


def month_of(date: Column) -> Column:
    """Truncate a ``YYYYMMDD`` date to ``YYYYMM``."""
    return _drop_last_two_digits(date)


def month_number(month: Column) -> Column:
    """Convert ``YYYYMM`` to ``12 * YYYY + MM``, so that consecutive months differ by 1."""
    return _drop_last_two_digits(month) * 12 + month % 100


def pack_date(year_col: str, *part_cols: str) -> Column:
    """Build ``YYYYMM`` or ``YYYYMMDD`` from separate columns; return null if any part is null."""
    packed = col(year_col).cast("bigint")
    for part_col in part_cols:
        packed = packed * 100 + col(part_col)
    return packed


def is_calendar_date(date: Column) -> Column:
    """Check whether a ``YYYYMMDD`` value is a valid calendar date; return null for null input."""
    has_eight_digits = date.between(10000101, 99991231)
    parsed = when(has_eight_digits, try_to_date(date.cast("string"), "yyyyMMdd"))
    return when(date.isNotNull(), parsed.isNotNull())
