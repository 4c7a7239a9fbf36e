"""Queries that score loans with a newly trained model or the saved scorecard."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from duecast.jobs.model_refresh import refresh_model
from duecast.jobs.saved_model import (
    export_with_saved_model,
    load_model,
    score_with_saved_model,
    train_and_save,
)
from duecast.jobs.scoring_run import run_scoring
from duecast.plans import scoring
from duecast.sources.portfolio import Portfolio, read_table
from duecast.sources.scratch import new_scratch_path

DEFAULT_RUN_DATE = datetime.date(2024, 2, 5)


def monthly_scoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run the monthly job: train, evaluate, predict acceptance and write the prediction file."""
    target_dir = output_dir or new_scratch_path(spark, "output")
    return run_scoring(
        Portfolio.from_folder(spark, data_dir), target_dir, run_date
    ).predictions


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then score the loans using only the saved model."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    model_dir = output_dir or new_scratch_path(spark, "model")
    train_and_save(portfolio, model_dir)
    scored = score_with_saved_model(portfolio, model_dir)
    return scored.select("seq", "id", "probability", "prediction")


def model_refresh_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain, compare with the saved scorecard on the latest month and publish the best model."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    saved_scorecard = read_table(spark, data_dir, "scorecard")
    return refresh_model(
        portfolio, saved_scorecard, output_dir or new_scratch_path(spark, "model")
    )


def apply_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the loans with the saved scorecard, without retraining."""
    return _score_portfolio(spark, data_dir).select(
        "seq", "id", "logit", "probability", "prediction"
    )


def predictions_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write the scorecard's prediction file for ``run_date`` and read it back."""
    target_dir = output_dir or new_scratch_path(spark, "output")
    portfolio = Portfolio.from_folder(spark, data_dir)
    return export_with_saved_model(portfolio, data_dir, target_dir, run_date)


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that contribute most to each loan's score."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    return scoring.prediction_reasons(portfolio, load_model(spark, data_dir))


def collection_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 customers most likely to accept per office region, each with their top loan."""
    return scoring.collection_worklist(_score_portfolio(spark, data_dir))


def _score_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_with_saved_model(Portfolio.from_folder(spark, data_dir), data_dir)
