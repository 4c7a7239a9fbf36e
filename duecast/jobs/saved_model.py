"""Separate training and scoring jobs that share only a model directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from duecast.model.scorecard import Scorecard
from duecast.model.training import fit_classifier
from duecast.operators.ordering import number_rows
from duecast.plans.features import FEATURES, build_weighted_training_features
from duecast.plans.scoring import score_loans
from duecast.sources.exports import export_predictions
from duecast.sources.portfolio import Portfolio, published_scorecards, read_table
from duecast.sources.schemas import column_types
from duecast.sources.scratch import materialize


def train_and_save(portfolio: Portfolio, model_dir: str, c: float = 1.0) -> None:
    """Fit on all labelled rows and publish the categories and weights as a scorecard."""
    publish_model(
        fit_classifier(build_weighted_training_features(portfolio), FEATURES, c),
        model_dir,
    )


def publish_model(weights: DataFrame, model_dir: str) -> None:
    """Publish ``weights`` as a new scorecard version in ``model_dir``.

    The previous version stays active until the write completes.
    """
    columns = list(column_types("scorecard"))
    if "weight_id" not in weights.columns:
        weights = number_rows(weights, columns, "weight_id").rows
    scorecards = published_scorecards(weights.sparkSession, model_dir)
    scorecard_df = weights.select(weights["weight_id"].cast("bigint"), *columns)
    scorecards.write(scorecard_df, scorecards.next_commit())


def load_model(spark: SparkSession, model_dir: str) -> Scorecard:
    """Load the latest published model, falling back to a manually created ``scorecard.parquet``."""
    return Scorecard(read_table(spark, model_dir, "scorecard"), FEATURES)


def score_with_saved_model(portfolio: Portfolio, model_dir: str) -> DataFrame:
    """Apply the saved model to the loans in the scoring table, without refitting."""
    return score_loans(portfolio, load_model(portfolio.spark, model_dir))


def export_with_saved_model(
    portfolio: Portfolio, model_dir: str, output_dir: str, run_date: datetime.date
) -> DataFrame:
    """Write the dated predictions file using the saved model, and read it back."""
    predictions = score_with_saved_model(portfolio, model_dir).select(
        "id", "prediction"
    )
    return export_predictions(
        materialize(predictions, "predictions"), output_dir, run_date
    )
