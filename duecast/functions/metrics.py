"""Binary classification metrics, with class 1 as the positive class."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from duecast.functions.numbers import weighted_count_if, ratio_or_zero

# The cells of the confusion matrix as (label, prediction).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def confusion_counts(df: DataFrame) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates over ``label`` and ``prediction``."""
    label = col("label")
    prediction = col("prediction")
    return [
        weighted_count_if(df, (label == actual) & (prediction == predicted)).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def precision() -> Column:
    return ratio_or_zero(col("tp"), col("tp") + col("fp"))


def recall() -> Column:
    return ratio_or_zero(col("tp"), col("tp") + col("fn"))


def f1() -> Column:
    """Return F1 for class 1, or 0 if undefined. MLlib's default ``f1`` averages both classes."""
    return ratio_or_zero(2 * col("tp"), 2 * col("tp") + col("fp") + col("fn"))
