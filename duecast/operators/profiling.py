"""Count-based data profiling metrics.

Metrics share the schema ``measure``, ``item``, ``n``, so they can be unioned into one profile.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    when,
)

from duecast.functions.numbers import is_finite, sum_or_zero
from duecast.sources.scratch import create_local_dataframe

# The ``item`` value used for table-level measures.
ALL = "all"
# In a pre-aggregated table, the number of source rows that each row represents.
ROW_WEIGHT_COLUMN = "_copies"
NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def row_weight(table: DataFrame) -> Column:
    """Return ``ROW_WEIGHT_COLUMN`` if present, else 1. A source ``copies`` column is ignored."""
    return col(ROW_WEIGHT_COLUMN) if ROW_WEIGHT_COLUMN in table.columns else lit(1)


def totals(table: DataFrame, /, **aggregates: Column) -> DataFrame:
    """Return one row per table-level aggregate, with item ``all``, even for an empty table."""
    wide_df = table.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    return wide_df.unpivot([], list(aggregates), "measure", "n").select(
        "measure", lit(ALL).alias("item"), "n"
    )


def fill_missing_totals(counts: DataFrame, *measures: str) -> DataFrame:
    """Add a zero row for each of the table-level ``measures`` missing from ``counts``."""
    measures_df = create_local_dataframe(
        counts.sparkSession, "measure string", measure=measures
    )
    zeros = measures_df.withColumns({"item": lit(ALL), "n": lit(0)})
    return (
        counts.unionByName(zeros).groupBy("measure", "item").agg(F.sum("n").alias("n"))
    )


def value_counts(table: DataFrame, /, **items: Column) -> DataFrame:
    """Count rows per non-null value of each named expression in a single scan."""
    return _count_items(
        _unpivot_items(
            table.withColumn(ROW_WEIGHT_COLUMN, row_weight(table)),
            items,
            [ROW_WEIGHT_COLUMN],
        )
    )


def distinct_counts(table: DataFrame, id_column: str, /, **items: Column) -> DataFrame:
    """Count distinct IDs per non-null value of each named expression. Null counts as one ID."""
    return _count_items(_unpivot_items(table, items, [id_column]).distinct())


def count_duplicate_rows(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count duplicates on ``columns``, excluding first occurrences and treating nulls as equal."""
    counts = table.groupBy(*columns).agg(count("*").alias("_copies"))
    return totals(counts, repeated_rows=sum_or_zero(col("_copies") - 1))


def null_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null counts as the measure ``nulls``, with one item per column."""
    weight = row_weight(table)
    wide_df = table.agg(
        *(sum_or_zero(when(isnull(c), weight)).alias(c) for c in columns)
    )
    return wide_df.unpivot([], list(columns), "item", "n").select(
        lit("nulls").alias("measure"), "item", "n"
    )


def count_key_conflicts(
    table: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return a one-row summary of exact duplicates and keys with conflicting ``columns``."""
    versions = table.groupBy(*columns).agg(count("*").alias("_copies"))
    per_key = versions.groupBy(*keys).agg(
        F.sum("_copies").alias("_rows"), count("*").alias("_versions")
    )
    return per_key.agg(
        sum_or_zero("_rows").alias("n_rows"),
        sum_or_zero(col("_rows") - col("_versions")).alias("repeated_rows"),
        count("*").alias("n_keys"),
        count_if(col("_rows") > 1).alias("repeated_keys"),
        count_if(col("_versions") > 1).alias("conflicting_keys"),
    )


def numeric_columns(table: DataFrame) -> list[str]:
    return [name for name, dtype in table.dtypes if dtype in NUMERIC_TYPES]


def unpivot_finite_values(
    table: DataFrame, column_numbers: Mapping[str, int]
) -> DataFrame:
    """Unpivot the given columns to ``column_no`` and ``value``, keeping only finite values."""
    doubles = array([col(name).cast("double") for name in column_numbers])
    column_no = lit(list(column_numbers.values()))[col("place")]
    return (
        table.select(posexplode(doubles).alias("place", "value"))
        .filter(is_finite("value"))
        .select(column_no.alias("column_no"), "value")
    )


def _unpivot_items(
    table: DataFrame, items: Mapping[str, Column], ids: list[str]
) -> DataFrame:
    wide_df = table.select(
        *ids, *(item.cast("string").alias(name) for name, item in items.items())
    )
    return wide_df.unpivot(ids, list(items), "measure", "item").filter(
        col("item").isNotNull()
    )


def _count_items(items: DataFrame) -> DataFrame:
    return items.groupBy("measure", "item").agg(F.sum(row_weight(items)).alias("n"))
