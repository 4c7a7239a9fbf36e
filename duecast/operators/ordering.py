"""Row numbers and running aggregates for data too large to sort in a single task.

A window function shuffles an entire group to one task. These operators instead range-partition the
rows, compute within each partition, and combine the result with that of the preceding partitions.
Range boundaries are sampled, so the partitions are materialized to keep them stable across steps.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from duecast.sources.scratch import materialize, create_local_dataframe


class NumberedRows(NamedTuple):
    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> NumberedRows:
    """Add a zero-based row number and count the rows. ``order_by`` must define a total order."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        ),
        "numbered",
    )
    # Collects only one row per partition, regardless of data size.
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0, *accumulate(size for _, _, size in partition_stats)]
    shifts_df = create_local_dataframe(
        df.sparkSession,
        "_range int, _shift bigint",
        _range=[partition_id for partition_id, _, _ in partition_stats],
        _shift=[
            offset - min_id for (_, min_id, _), offset in zip(partition_stats, offsets)
        ],
    )
    numbered_df = partitioned_df.join(broadcast(shifts_df), "_range").select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )
    return NumberedRows(numbered_df, offsets[-1])


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``running_<column>`` (including the current row) and ``total_<column>`` per key.

    Keys and summed columns must not be null, and ``order_by`` must define a total order per key.
    """
    partitioned_df = _range_partition(df, [*keys, *order_by])
    range_key = [*keys, "_range"]
    subtotals_df = partitioned_df.groupBy(range_key).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    key_window = Window.partitionBy(*keys)
    running_window = key_window.orderBy("_range")
    offsets_df = subtotals_df.select(
        *range_key,
        *(
            (F.sum(name).over(running_window) - col(name)).alias(f"running_{name}")
            for name in columns
        ),
        *(F.sum(name).over(key_window).alias(f"total_{name}") for name in columns),
    )
    partition_window = _cumulative_window(range_key, order_by)
    totals_df = partitioned_df.join(offsets_df, range_key).withColumns(
        {
            f"running_{name}": col(f"running_{name}")
            + F.sum(name).over(partition_window)
            for name in columns
        }
    )
    return totals_df.drop("_range")


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    column: str,
    output_col: str,
) -> DataFrame:
    """Add the running maximum of ``column`` (including the current row) per non-null key.

    Only a partition's first and last keys can span other partitions, so the broadcast table of
    preceding maxima has at most one row per partition, regardless of key cardinality.
    """
    partitioned_df = _range_partition(df, [*keys, *order_by])
    range_key = [*keys, "_range"]
    first_key = F.min(
        struct(*keys, lit(None).cast(df.schema[column].dataType).alias(column))
    )
    last_key_with_max = F.max(struct(*keys, column))
    key_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_window = key_window.rangeBetween(Window.unboundedPreceding, -1)
    preceding_max_df = (
        partitioned_df.groupBy("_range")
        .agg(array(first_key, last_key_with_max).alias("ends"))
        .select("_range", inline("ends"))
        .select(*range_key, F.max(column).over(preceding_window).alias("_carried"))
        .dropna()
        .distinct()
    )
    cumulative_max = greatest(
        "_carried", F.max(column).over(_cumulative_window(range_key, order_by))
    )
    joined_df = partitioned_df.join(broadcast(preceding_max_df), range_key, "left")
    return joined_df.select(*df.columns, cumulative_max.alias(output_col))


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    return materialize(partitioned_df, "ranges")


def _cumulative_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
