"""Model training on labelled rows: single fits, cross-validation and backtesting."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duecast.model.design import DesignMatrix, open_design
from duecast.model.logistic import FitSpec, fit_and_evaluate, fit_weights
from duecast.model.scorecard import INTERCEPT
from duecast.operators.splits import assign_stratified_folds
from duecast.sources.scratch import create_local_dataframe

SEED = 123
N_FOLDS = 5

# Inverse regularisation strengths, ascending and evenly spaced on a log scale.
PENALTY_GRID = tuple(10 ** (-4 + 8 * step / 9) for step in range(10))


@dataclass(frozen=True)
class CrossValidation:
    """Selects the regularisation strength with the best mean accuracy over stratified folds.

    The input must have a unique ``seq``. It is scanned three times, so pass a materialized table.
    """

    grid: Sequence[float] = PENALTY_GRID
    n_folds: int = N_FOLDS
    seed: int = SEED

    def search(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Return the mean validation accuracy for each grid value, flagging the best one."""
        with self._open_folds(df, features) as design:
            accuracies, best_c, _ = self._validate(design)
        return create_local_dataframe(
            df.sparkSession,
            "step int, c double, mean_accuracy double, chosen boolean",
            step=range(len(self.grid)),
            c=self.grid,
            mean_accuracy=accuracies,
            chosen=[c == best_c for c in self.grid],
        )

    def fit(self, df: DataFrame, features: Sequence[str]) -> tuple[DataFrame, float]:
        """Refit on all rows with the best grid value and return the weights and that value."""
        with self._open_folds(df, features) as design:
            _, best_c, initial_weights = self._validate(design)
            return _fit_all_rows(design, best_c, initial_weights), best_c

    def _open_folds(self, df: DataFrame, features: Sequence[str]):
        folds_df = assign_stratified_folds(
            df, ["seq"], "label", self.n_folds, self.seed
        )
        return open_design(
            folds_df, features, [col("fold") == n for n in range(self.n_folds)]
        )

    def _validate(self, design: DesignMatrix) -> tuple[list[float], float, np.ndarray]:
        """Return the mean accuracies, the best grid value and its weights averaged over folds.

        Ties in accuracy are broken in favour of the strongest regularisation.
        """
        design.require_labels(self.n_folds)
        folds = range(self.n_folds)
        trials = list(product(self.grid, folds))
        specs = [
            FitSpec(c, [fold for fold in folds if fold != held_out])
            for c, held_out in trials
        ]
        fitted = fit_and_evaluate(design, specs, [held_out for _, held_out in trials])
        accuracies, best_score = [], (-1.0, 0.0)
        for c, fold_results in zip(self.grid, batched(fitted, self.n_folds)):
            models, results = zip(*fold_results)
            accuracies.append(float(np.mean([result.accuracy for result in results])))
            if (accuracies[-1], -c) > best_score:
                best_score = (accuracies[-1], -c)
                best_c = c
                mean_weights = np.mean(models, axis=0)
        return accuracies, best_c, mean_weights


def fit_classifier(df: DataFrame, features: Sequence[str], c: float = 1.0) -> DataFrame:
    """Fit a logistic regression model and return its weights with each category's row count."""
    with open_design(df, features) as design:
        design.require_labels(1)
        return _fit_all_rows(design, c)


def backtest(df: DataFrame, features: Sequence[str], c: float = 1.0) -> DataFrame:
    """Evaluate each ``period`` after the first with a model trained on all earlier periods.

    The input is scanned twice, so pass a materialized table. Categories absent from the training
    periods keep a weight of exactly 0, so the shared vocabulary does not leak future data.
    """
    periods = sorted(row.period for row in df.select("period").distinct().collect())
    test_groups = range(1, len(periods))
    with open_design(
        df, features, [col("period") == period for period in periods]
    ) as design:
        eligible_groups = [
            group for group in test_groups if all(design.label_counts(range(group)))
        ]
        fitted = fit_and_evaluate(
            design,
            [FitSpec(c, range(group)) for group in eligible_groups],
            eligible_groups,
        )
        results = {group: result for group, (_, result) in zip(eligible_groups, fitted)}
    return create_local_dataframe(
        df.sparkSession,
        "period long, n_train long, n_test long, n_positive long, log_loss double, f1 double",
        period=periods[1:],
        n_train=design.rows.cumsum()[:-1],
        n_test=design.rows[1:],
        n_positive=design.positives[1:],
        log_loss=[
            results[group].log_loss if group in results else None
            for group in test_groups
        ],
        f1=[results[group].f1 if group in results else None for group in test_groups],
    )


def _fit_all_rows(
    design: DesignMatrix, c: float, initial_weights: np.ndarray | None = None
) -> DataFrame:
    weights = fit_weights(design, FitSpec(c, range(len(design.rows))), initial_weights)
    weights_df = create_local_dataframe(
        design.patterns.sparkSession,
        "slot int, weight double",
        slot=range(len(weights)),
        weight=weights,
    )
    joined_df = weights_df.join(design.vocabulary, "slot", "left")
    joined_df = joined_df.fillna(
        {"feature": INTERCEPT, "n_rows": int(design.rows.sum())}
    )
    return joined_df.select("feature", "category", "n_rows", "weight")
