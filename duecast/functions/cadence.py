"""Billing cadence: whether a loan's cut-off dates are a constant number of months apart."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, size, transform, when

from duecast.functions.dates import month_number, month_of

VARIABLE = "Variable"


def months_between_dates(start_date: Column, end_date: Column) -> Column:
    """Return the calendar months between two ``YYYYMMDD`` dates; 0 within the same month."""
    return month_number(month_of(end_date)) - month_number(month_of(start_date))


def month_gaps(dates: Column) -> Column:
    """Return the gaps in months between consecutive dates in an ascending array."""
    next_dates = F.slice(dates, 2, size(dates))
    return transform(next_dates, lambda date, i: months_between_dates(dates[i], date))


def constant_gap(distinct_gaps: Column, has_undated: Column) -> Column:
    """Return the gap if there is exactly one distinct gap and no undated bill, otherwise null."""
    return when(~has_undated & (size(distinct_gaps) == 1), distinct_gaps[0])


def cadence_label(dates: Column, has_undated: Column, gap: Column) -> Column:
    """Return the gap as a string, or ``Variable`` if there is no constant gap.

    The result is null with fewer than two dates, counting all undated bills as one date.
    """
    is_comparable = size(dates) + has_undated.cast("int") > 1
    return when(is_comparable, coalesce(gap.cast("string"), lit(VARIABLE)))
