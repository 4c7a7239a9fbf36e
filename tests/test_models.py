"""Tests that check fitted models against the exact objective minimum and held-out labels."""

import math
import subprocess
import sys

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from duecast import Portfolio
from duecast.model import categories, design, logistic, training
from duecast.model.categories import (
    MAX_INLINE_CATEGORIES,
    build_vocabulary,
    one_hot_slots,
)
from duecast.model.design import NotEnoughLabelsError
from duecast.model.scorecard import Scorecard
from duecast.plans import modelling
from duecast.plans.features import FEATURES
from duecast.queries import models, scoring
from tests.plain_model import ReferenceModel, auc, f1, load_feature_rows, labels
from tests.support import portfolio, values


@pytest.mark.parametrize("c", [1e-4, 1.0, 1e4])
def test_fits_and_scores_all_categories_of_high_cardinality_feature(spark, c):
    rng = np.random.default_rng(5)
    n_categories = 4 * max(logistic.MAX_DENSE_SLOTS, MAX_INLINE_CATEGORIES)
    rows = [
        dict.fromkeys(FEATURES, "same")
        | {
            "bank_adjustment": f"note {note_id}" if note_id % 50 else None,
            "product": str(seq % 3),
        }
        | {
            "seq": seq,
            "label": int(rng.random() < 0.2 + 0.2 * (seq % 3) + 0.2 * (note_id % 2)),
        }
        for seq, note_id in enumerate(rng.integers(n_categories, size=3000))
    ]
    reference = ReferenceModel(rows, c)
    train_df = spark.createDataFrame(rows)
    assert len(reference.columns) > logistic.MAX_DENSE_SLOTS
    weights = training.fit_classifier(train_df, FEATURES, c)
    _assert_minimizes_objective(weights, reference, within=1e-6)
    scored_df = Scorecard(weights, FEATURES).score(train_df)
    assert (
        np.abs(
            _collect_column(scored_df, "probability") - reference.probabilities(rows)
        ).mean()
        < 0.005
    )


@pytest.mark.parametrize("inline_bytes", [categories.MAX_INLINE_BYTES, 100_000])
def test_supports_very_long_category_values(spark, monkeypatch, inline_bytes):
    monkeypatch.setattr(categories, "MAX_INLINE_BYTES", inline_bytes)
    rows = _rows_with_notes(["x" * 60_000, "x" * 60_001, "short", None])
    reference = ReferenceModel(rows)
    train_df = spark.createDataFrame(rows)
    weights = training.fit_classifier(train_df, FEATURES)
    _assert_minimizes_objective(weights, reference, within=1e-7)
    scored_df = Scorecard(weights, FEATURES).score(train_df)
    assert _collect_column(scored_df, "probability") == pytest.approx(
        reference.probabilities(rows), abs=1e-4
    )
    columns = ["bank_adjustment"]
    slots = _collect_column(
        one_hot_slots(train_df, build_vocabulary(train_df, columns).rows, columns),
        "slots",
    )
    assert slots[:4].tolist() == [[1], [2], [0], [3]]


def test_fit_fails_on_missing_one_hot_slot(spark, monkeypatch):
    def encode_without_first_slot(*args):
        return one_hot_slots(*args).withColumn(
            "slots", F.slice("slots", 2, len(FEATURES))
        )

    monkeypatch.setattr(design, "one_hot_slots", encode_without_first_slot)
    with pytest.raises(PythonException, match="cannot reshape"):
        training.fit_classifier(
            spark.createDataFrame(_rows_with_notes(["a", "b"])), FEATURES
        )


def test_fit_converges_or_raises_with_truncated_newton_steps(spark, monkeypatch):
    rows = _rows_with_notes(["a", "b", "c", None])
    monkeypatch.setattr(logistic, "MAX_DENSE_SLOTS", 3)
    monkeypatch.setattr(logistic, "MAX_REFINEMENTS", 2)
    weights = training.fit_classifier(spark.createDataFrame(rows), FEATURES)
    _assert_minimizes_objective(weights, ReferenceModel(rows), within=1e-6)

    monkeypatch.setattr(logistic, "MAX_REFINEMENTS", 0)
    monkeypatch.setattr(logistic, "MAX_NEWTON_STEPS", 3)
    with pytest.raises(logistic.NotConvergedError, match="1 of 1 models"):
        training.fit_classifier(spark.createDataFrame(rows), FEATURES)


def test_leakage_counts_test_rows_sharing_loan_or_customer_with_train_set(
    spark, monkeypatch
):
    split = when(col("seq").isin(0, 2, 3, 4, 5), "test").otherwise("train")
    monkeypatch.setattr(
        modelling, "split_by_row", lambda df, _: df.withColumn("split", split)
    )
    loans = [
        {"customer_id": c, "obligation_id": o}
        for c, o in [(1, 1), (1, 2), (2, 3), (3, 4)]
    ]
    tables = portfolio(
        spark,
        loan_outcomes=[loan | {"label": 1} for loan in loans],
        loan_payments=[
            loan | {"cutoff": day} for loan in loans for day in (20230131, 20230228)
        ],
        loan_scores=loans,
    )
    assert values(modelling.measure_split_leakage(tables)) == [
        ("customer", 5, 3, 0.6),
        ("loan", 5, 1, 0.2),
    ]


def test_newton_step_does_not_hang_after_fork(pytestconfig):
    script = """
import subprocess
import numpy as np
from duecast.model.logistic import MAX_DENSE_SLOTS, _block_inverse
subprocess.run("true", preexec_fn=lambda: None)
for n in (110, MAX_DENSE_SLOTS + 1):
    ones = np.ones((4, n))
    _block_inverse(ones, np.ones((4, n, n)), ones, np.arange(n))(ones)
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=pytestconfig.rootdir, timeout=60, check=True
    )


def test_too_few_samples_per_class_raises(spark, folders):
    df = spark.range(50).select(col("id").alias("seq"), lit("x").alias("feature_x"))
    four_positives = df.withColumn("label", (col("seq") < 4).cast("int"))
    with pytest.raises(NotEnoughLabelsError, match="at least 5 of each label"):
        training.CrossValidation().search(four_positives, ["feature_x"])
    with pytest.raises(NotEnoughLabelsError, match="0 labelled 1"):
        training.fit_classifier(df.withColumn("label", lit(0)), ["feature_x"])
    for query in (
        models.holdout_f1,
        models.tree_challenger,
        models.loan_holdout_predictions,
    ):
        with pytest.raises(NotEnoughLabelsError):
            query(spark, folders["empty"])


@pytest.mark.parametrize("data", ["sf0.01", "messy", "empty"])
def test_backtest_trains_only_on_prior_months(spark, folders, data):
    rows = load_feature_rows("point_in_time_features", folders[data])
    results = values(models.out_of_time_backtest(spark, folders[data]))
    assert [result[0] for result in results] == sorted({row["period"] for row in rows})[
        1:
    ]
    for period, *metrics in results:
        train_rows = [row for row in rows if row["period"] < period]
        test_rows = [row for row in rows if row["period"] == period]
        y_true = labels(test_rows)
        p = ReferenceModel(train_rows).probabilities(test_rows)
        log_loss = -np.log(np.where(y_true, p, 1 - p)).mean()
        expected = [
            len(train_rows),
            len(test_rows),
            y_true.sum(),
            log_loss,
            f1(y_true, p > 0.5),
        ]
        assert metrics == pytest.approx(expected, abs=1e-4)


def test_backtest_metrics_are_null_for_single_class_training_data(spark):
    rows = [(1, 0, "a"), (2, 1, "b"), (3, 1, "b")]
    results = training.backtest(
        spark.createDataFrame(rows, ["period", "label", "x"]), ["x"]
    )
    assert values(results, "period", "n_train", "f1") == [(2, 1, None), (3, 2, 1.0)]


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_forest_auc_is_comparable_to_baseline_on_latest_month(spark, folders, data):
    rows = load_feature_rows("point_in_time_features", folders[data])
    period = max(row["period"] for row in rows)
    holdout = [row for row in rows if row["period"] == period]
    baseline = ReferenceModel(
        [row for row in rows if row["period"] < period]
    ).probabilities(holdout)
    result = models.tree_challenger(spark, folders[data])
    assert values(result, "seq", "label") == [
        (row["seq"], row["label"]) for row in holdout
    ]
    y_true = labels(holdout)
    assert (
        auc(y_true, _collect_column(result, "probability"))
        > auc(y_true, baseline) - 0.04
    )


def test_forest_predictions_are_independent_of_holdout_labels_and_partitioning(
    spark, folders
):
    original = Portfolio.from_folder(spark, folders["messy"])
    flipped_label = when(col("period") == 202403, 1 - col("label")).otherwise(
        col("label")
    )
    outcomes = original.outcomes.withColumn("label", flipped_label).repartition(3)
    modified = Portfolio(spark, (original.tables() | {"loan_outcomes": outcomes}).get)
    before = modelling.run_forest_challenger(original)
    after = modelling.run_forest_challenger(modified)
    assert list(_collect_column(after, "label")) == list(
        1 - _collect_column(before, "label")
    )
    assert values(after, "seq", "probability") == values(before, "seq", "probability")


def _rows_with_notes(notes: list[str | None]) -> list[dict]:
    return [
        dict.fromkeys(FEATURES, "same")
        | {
            "seq": seq,
            "label": int(seq % 8 < 3),
            "bank_adjustment": notes[seq % len(notes)],
        }
        for seq in range(24)
    ]


def _collect_column(df, column: str) -> np.ndarray:
    return np.array([value for _, value in values(df, "seq", column)])


def _assert_minimizes_objective(
    weights, reference: ReferenceModel, within: float
) -> None:
    rows = sorted(
        weights.collect(), key=lambda row: reference.columns[row.feature, row.category]
    )
    assert [row.n_rows for row in rows] == reference.x.sum(axis=0).tolist()
    fitted_objective = reference.objective(np.array([row.weight for row in rows]))
    assert fitted_objective == pytest.approx(
        reference.objective(reference.weights), rel=within
    )
