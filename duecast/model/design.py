"""The design matrix used for model training.

All features are categorical, so many rows have identical values. Rows are aggregated into patterns,
one per distinct combination of categories, with row and positive label counts. Counts are stored
per group, such as a fold or a month, so one design matrix can be reused for any subset of groups.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, lit

from duecast.functions.numbers import row_weight, weighted_count_if, sum_or_zero
from duecast.model.categories import build_vocabulary, one_hot_slots
from duecast.sources.scratch import materialize

MIN_PATTERNS_PER_TASK = 5_000
MAX_PATTERNS_PER_TASK = 1_000_000
MERGE_FAN_IN = 8

# Takes a batch's slots (patterns x features) and its logits, rows and positives (patterns x
# models); returns the batch's partial sum, with one row per model.
Statistic = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class NotEnoughLabelsError(ValueError):
    """Raised when the training data has too few rows of either class."""


@dataclass(frozen=True)
class DesignMatrix:
    """Aggregated, one-hot encoded training data.

    ``patterns`` has three array columns: ``slots`` and the per-group ``rows`` and ``positives``.
    """

    patterns: DataFrame
    n_partitions: int
    vocabulary: DataFrame
    n_slots: int
    n_features: int
    rows: np.ndarray
    positives: np.ndarray

    def label_counts(self, groups: Sequence[int]) -> tuple[int, int]:
        """Return the negative and positive row counts for the given groups."""
        positives = int(self.positives[list(groups)].sum())
        return int(self.rows[list(groups)].sum()) - positives, positives

    def require_labels(self, min_count: int) -> None:
        negatives, positives = self.label_counts(range(len(self.rows)))
        if min(negatives, positives) < min_count:
            raise NotEnoughLabelsError(
                f"Training needs at least {min_count} of each label, but has {negatives} rows"
                f" labelled 0 and {positives} labelled 1"
            )

    def most_frequent_slots(self, n: int) -> list[int]:
        if self.n_slots <= n:
            return list(range(self.n_slots))
        top_df = self.vocabulary.orderBy(desc("n_rows"), "slot").limit(n)
        return [row.slot for row in top_df.select("slot").collect()]

    def total(
        self, statistic: Statistic, weights: np.ndarray, groups: Sequence[Sequence[int]]
    ) -> np.ndarray:
        """Sum a statistic over the patterns for several models in one pass, as a flat array.

        Model ``m`` uses ``weights[m]`` (intercept last) and the rows in ``groups[m]``. Partial
        sums are combined by tree aggregation, about ``MERGE_FAN_IN`` at a time. The task closures
        depend only on NumPy and Arrow, so executors do not need to import duecast. PySpark
        automatically broadcasts closures that capture large weight arrays.
        """
        group_mask = np.array(
            [np.isin(range(len(self.rows)), ids) for ids in groups], float
        ).T
        slot_weights = np.ascontiguousarray(weights.T)
        widths = (self.n_features, len(self.rows), len(self.rows))

        def compute_partial_sum(batch):
            slots, rows, positives = (
                column.flatten().to_numpy().reshape(len(batch), width)
                for column, width in zip(batch.columns, widths)
            )
            logits = (
                sum(slot_weights[indices] for indices in slots.T) + slot_weights[-1]
            )
            return statistic(slots, logits, rows @ group_mask, positives @ group_mask)

        def sum_partials(partials):
            total = sum(partials)
            if isinstance(total, np.ndarray):
                yield pa.record_batch({"total": [total.tobytes()]})

        def sum_patterns(batches):
            return sum_partials(map(compute_partial_sum, batches))

        def merge_totals(batches):
            return sum_partials(
                np.frombuffer(cell.as_py()) for batch in batches for cell in batch[0]
            )

        totals_df = self.patterns.mapInArrow(sum_patterns, "total binary")
        n_partitions = self.n_partitions
        while n_partitions > MERGE_FAN_IN:
            n_partitions = math.ceil(n_partitions / MERGE_FAN_IN)
            totals_df = totals_df.repartition(n_partitions).mapInArrow(
                merge_totals, "total binary"
            )
        return sum(
            np.frombuffer(partial.as_py()) for partial in totals_df.toArrow()["total"]
        )


@contextmanager
def open_design(
    rows: DataFrame, features: Sequence[str], groups: Sequence[Column] | None = None
) -> Iterator[DesignMatrix]:
    """Aggregate and encode rows labelled 0 or 1, caching the result until the context exits.

    ``groups`` are mutually exclusive conditions that cover all rows. Defaults to a single group.
    """
    groups = groups or [lit(True)]
    is_positive = col("label") == 1
    counts_df = rows.groupBy(*features).agg(
        array([weighted_count_if(rows, group) for group in groups]).alias("rows"),
        array([weighted_count_if(rows, group & is_positive) for group in groups]).alias(
            "positives"
        ),
        F.sum(row_weight(rows)).alias("copies"),
    )
    counts_df = materialize(counts_df, "patterns")
    n_patterns, group_rows, group_positives = counts_df.agg(
        count("*"),
        array([sum_or_zero(col("rows")[i]) for i in range(len(groups))]),
        array([sum_or_zero(col("positives")[i]) for i in range(len(groups))]),
    ).first()

    vocabulary_df, n_slots = build_vocabulary(counts_df, features)
    n_partitions = _choose_partition_count(
        n_patterns, rows.sparkSession.sparkContext.defaultParallelism
    )
    patterns_df = one_hot_slots(counts_df, vocabulary_df, features).select(
        "slots", "rows", "positives"
    )
    patterns_df = patterns_df.repartition(n_partitions, "slots").persist()
    try:
        yield DesignMatrix(
            patterns_df,
            n_partitions,
            vocabulary_df,
            n_slots,
            len(features),
            np.array(group_rows),
            np.array(group_positives),
        )
    finally:
        patterns_df.unpersist()


def _choose_partition_count(n_patterns: int, n_cores: int) -> int:
    """Target one partition per core, subject to the minimum and maximum patterns per task."""
    parallelism = min(n_cores, n_patterns // MIN_PATTERNS_PER_TASK)
    return max(parallelism, math.ceil(n_patterns / MAX_PATTERNS_PER_TASK), 1)
