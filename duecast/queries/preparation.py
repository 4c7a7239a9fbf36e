"""Queries that build model inputs from the five source tables and report on dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from duecast.jobs.cleaning import run_outcome_cleaning, run_payment_cleaning
from duecast.plans import cleaning, coverage, customers, features, restructurings
from duecast.plans.features import LatestRecords
from duecast.sources.exports import export_table
from duecast.sources.portfolio import Portfolio, read_table
from duecast.sources.scratch import new_scratch_path


def clean_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete outcomes with missing activity filled with zero and categories normalized."""
    return run_outcome_cleaning(read_table(spark, data_dir, "loan_outcomes"))


def monthly_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned payments for loans that are billed monthly with no gaps."""
    return run_payment_cleaning(read_table(spark, data_dir, "loan_payments"))


def latest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's latest complete outcome, which provides the training label."""
    return cleaning.get_latest_outcomes(read_table(spark, data_dir, "loan_outcomes"))


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's latest scores from the three upstream models."""
    return cleaning.latest_scores(read_table(spark, data_dir, "loan_scores"))


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest snapshot, since no single load covers all customers."""
    return cleaning.get_latest_profiles(
        read_table(spark, data_dir, "customer_profiles")
    )


def profile_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the snapshots as an SCD Type 2 history to support point-in-time queries."""
    history = customers.build_profile_history(
        read_table(spark, data_dir, "customer_profiles")
    )
    return export_table(
        history, output_dir or new_scratch_path(spark, "output"), "profile_history"
    )


def loan_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of loan IDs linked by restructurings."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    return restructurings.find_connected_loans(portfolio.outcomes, portfolio.scoring)


def loan_origin_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each loan to its root loan and count the restructurings in between."""
    return restructurings.trace_loan_origins(
        read_table(spark, data_dir, "loan_outcomes")
    )


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each monthly payment to its loan's outcome and scores and its customer's profile."""
    return features.build_training_table(Portfolio.from_folder(spark, data_dir))


def scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each scoring loan to its latest outcome, payment, profile and scores."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    latest = LatestRecords.of(portfolio, needed_for=portfolio.scoring)
    return features.build_scoring_table(portfolio.scoring, latest)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, label and 16 features for each training row."""
    return features.training_features(Portfolio.from_folder(spark, data_dir))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring loan's ID and the same 16 features used in training."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    latest = LatestRecords.of(portfolio, needed_for=portfolio.scoring)
    return features.scoring_features(portfolio.scoring, latest)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build backtest features for each loan and outcome month using only earlier records."""
    return features.point_in_time_features(Portfolio.from_folder(spark, data_dir))


def run_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table before and after cleaning."""
    return coverage.compute_row_counts(Portfolio.from_folder(spark, data_dir))


def training_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans remaining after each filter and join that builds the training table."""
    return coverage.training_funnel(Portfolio.from_folder(spark, data_dir))


def scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scoring loans that are missing an outcome, payment, profile or score."""
    return coverage.compute_scoring_coverage(Portfolio.from_folder(spark, data_dir))
