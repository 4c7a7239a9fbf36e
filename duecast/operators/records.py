"""Deduplication by key and as-of lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, desc_nulls_last, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, including null keys. ``order_by`` must be a total order.

    Spark plans ``row_number() = 1`` as a window group limit on both sides of the shuffle, so each
    map task emits only one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    date_columns: Sequence[str],
    seq_column: str = "seq",
) -> DataFrame:
    """Return the latest row per key. Null dates sort last, and ties go to the earliest arrival."""
    return first_per_key(df, keys, [*map(desc_nulls_last, date_columns), seq_column])


def timeline(
    versions: DataFrame,
    keys: Sequence[str],
    month: str,
    columns: Sequence[str],
    name: str,
) -> DataFrame:
    """Collect each key's versions into an array for use with ``get_latest_version_before``.

    ``versions`` must have one row per key and month, so the number of months bounds the array size.
    Joining a timeline gives an as-of join with no row fan-out.
    """
    return versions.groupBy(*keys).agg(
        collect_list(struct(month, *columns)).alias(name)
    )


def get_latest_version_before(
    timeline_column: str, month: str, before: Column
) -> Column:
    """Return the latest ``timeline`` entry with a month earlier than ``before``, or null."""
    return array_max(F.filter(timeline_column, lambda version: version[month] < before))
