"""Monitoring queries for the saved scorecard, upstream models and features."""

from pyspark.sql import DataFrame, SparkSession

from duecast.jobs.saved_model import load_model
from duecast.plans import association, coverage, features, monitoring, scoring
from duecast.sources.portfolio import Portfolio, read_table


def scorecard_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard's F1 on labelled rows, overall and per segment."""
    return scoring.compute_f1_by_segment(_score_training_rows(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard's F1 at each probability threshold and flag the best threshold."""
    return scoring.sweep_thresholds(_score_training_rows(spark, data_dir))


def scorecard_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calibration of the scorecard's predicted probabilities."""
    return scoring.compute_calibration(_score_training_rows(spark, data_dir))


def earlier_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each upstream model's AUC for predicting payment option acceptance."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    return monitoring.compute_upstream_model_auc(portfolio.outcomes, portfolio.scores)


def score_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains in acceptances by payment probability decile."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    return monitoring.compute_decile_gains(portfolio.outcomes, portfolio.scores)


def score_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month loan migration between the upstream models' probability bands."""
    return monitoring.compute_band_migration(read_table(spark, data_dir, "loan_scores"))


def feature_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's predictive power using weight of evidence and information value."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    return monitoring.compute_feature_label_rates(
        features.build_weighted_training_features(portfolio)
    )


def feature_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson's chi-square and Cramer's V to identify redundant features."""
    labelled = features.build_weighted_training_features(
        Portfolio.from_folder(spark, data_dir)
    )
    return association.compute_pairwise_association(labelled, features.FEATURES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training and scoring data."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    latest = features.LatestRecords.of(portfolio).materialized()
    return monitoring.compute_feature_drift(
        features.build_weighted_training_features(portfolio, latest),
        features.build_weighted_scoring_features(portfolio.scoring, latest),
    )


def future_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temporal leakage: training rows that use data from the label month or later."""
    return coverage.audit_temporal_leakage(Portfolio.from_folder(spark, data_dir))


def _score_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    portfolio = Portfolio.from_folder(spark, data_dir)
    return load_model(spark, data_dir).score(
        features.build_weighted_training_features(portfolio)
    )
