"""Summary statistics with exact quantiles, without sorting or collecting an entire column."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    percentile_approx,
    stddev_samp,
    when,
)

from duecast.operators.ordering import running_totals
from duecast.sources.scratch import materialize

SKETCH_ACCURACY = 2_000


def compute_summary_stats(
    values: DataFrame, quantiles: Mapping[str, float], accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Compute each column's count, mean, standard deviation, min, exact quantiles and max.

    ``values`` holds the columns of one or more tables, unpivoted to ``column_no`` and a finite
    ``value``. ``quantiles`` maps output names to ascending fractions, each interpolated at
    position ``fraction * (n - 1)``.

    The first pass brackets each quantile with a sketch. The second counts rows per value after
    clamping values outside the brackets to their bounds, so only about ``6 / accuracy`` of the
    values per quantile are shuffled and ranked. The brackets take one row per column, so the
    broadcast size is bounded by the number of columns.
    """
    margin = 3 / accuracy
    probs = [
        min(max(p + eps, 0.0), 1.0)
        for p in quantiles.values()
        for eps in (-margin, margin)
    ]
    moments = values.groupBy("column_no").agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std_dev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        percentile_approx("value", probs, accuracy).alias("edges"),
    )
    moments = materialize(moments, "moments")

    # Skip clamping for small columns, where the margin may not cover both interpolation points.
    clamped = when(col("n") >= 2 * accuracy, _clamp_to_brackets(len(quantiles)))
    counts = (
        values.join(broadcast(moments), "column_no")
        .groupBy("column_no", clamped.otherwise(col("value")).alias("value"))
        .agg(count("*").alias("copies"))
    )
    exact_quantiles = (
        running_totals(counts, ["column_no"], ["value"], ["copies"])
        .groupBy("column_no")
        .agg(
            *(
                _interpolate(fraction).alias(name)
                for name, fraction in quantiles.items()
            )
        )
    )
    summary = moments.join(exact_quantiles, "column_no")
    return summary.select(
        "column_no", "n", "mean", "std_dev", "min_value", *quantiles, "max_value"
    )


def _clamp_to_brackets(n_brackets: int) -> Column:
    """Clamp values outside all brackets to a bracket bound, preserving sort order."""
    value, bounds = col("value"), col("edges")
    candidates = (
        when(value <= bounds[2 * i + 1], greatest(value, bounds[2 * i]))
        for i in range(n_brackets)
    )
    return coalesce(*candidates, bounds[2 * n_brackets - 1])


def _interpolate(fraction: float) -> Column:
    position = (col("total_copies") - 1) * fraction
    lower = F.min(when(col("running_copies") > floor(position), col("value")))
    upper = F.min(when(col("running_copies") > ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))
