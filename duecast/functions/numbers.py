"""Numeric helpers that safely handle missing, infinite and empty input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, try_divide, when


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Use before comparisons, as Spark orders NaN above every number."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite; return null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(col_name: str) -> Column:
    return when(is_finite(col_name), col(col_name))


def finite_or_zero(col_name: str) -> Column:
    return finite_or_null(col_name).otherwise(0.0)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def row_weight(df: DataFrame) -> Column:
    """Return each row's weight: the ``copies`` column if ``df`` is pre-aggregated, otherwise 1."""
    return col("copies") if "copies" in df.columns else lit(1)


def weighted_count_if(df: DataFrame, condition: Column) -> Column:
    """Count the rows matching ``condition``, weighted by ``row_weight``."""
    return sum_or_zero(when(condition, row_weight(df)))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
