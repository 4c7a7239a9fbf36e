"""Queries for train/test splitting, feature encoding, model training and validation."""

from pyspark.sql import DataFrame, SparkSession

from duecast.model import training
from duecast.model.categories import build_vocabulary
from duecast.plans import modelling
from duecast.plans.features import (
    FEATURES,
    build_weighted_training_features,
    build_labelled_features,
)
from duecast.sources.portfolio import Portfolio


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = training.SEED
) -> DataFrame:
    """Return a reproducible random 80/20 split of the labelled rows, with exact split sizes."""
    return modelling.split_by_row(
        _load_labelled_features(spark, data_dir).select("seq", "id", "label"), seed
    )


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows sharing a loan or customer with the training set, which inflates test F1."""
    return modelling.measure_split_leakage(Portfolio.from_folder(spark, data_dir))


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot vocabulary, with one entry per category seen in training."""
    return build_vocabulary(_load_weighted_features(spark, data_dir), FEATURES).rows


def one_hot_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the scoring loans, ignoring categories not seen in training."""
    return modelling.encode_scoring_rows(Portfolio.from_folder(spark, data_dir))


def penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report five-fold CV accuracy for ten regularization strengths and flag the selected one."""
    return modelling.tune_regularization(_load_labelled_features(spark, data_dir))


def fit_classifier(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Fit a regularized logistic regression on all labelled rows and return its weights."""
    return training.fit_classifier(
        _load_weighted_features(spark, data_dir), FEATURES, c
    )


def holdout_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated classifier's F1 on its training and test splits."""
    return modelling.train_and_validate(
        _load_labelled_features(spark, data_dir)
    ).evaluation


def loan_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict on held-out loans, avoiding the leakage of a row-level split."""
    return modelling.predict_with_loan_holdout(Portfolio.from_folder(spark, data_dir))


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and F1 per outcome month, training only on earlier months."""
    return modelling.run_out_of_time_backtest(Portfolio.from_folder(spark, data_dir))


def tree_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest month with a random forest as a challenger to the logistic model."""
    return modelling.run_forest_challenger(Portfolio.from_folder(spark, data_dir))


def _load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_labelled_features(Portfolio.from_folder(spark, data_dir))


def _load_weighted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_weighted_training_features(Portfolio.from_folder(spark, data_dir))
