"""Train and evaluate the take-up classifier on a portfolio."""

import logging
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    size,
    try_divide,
    when,
)

from duecast.functions import metrics
from duecast.functions.numbers import sum_or_zero
from duecast.model import training
from duecast.model.categories import build_vocabulary, one_hot_slots
from duecast.model.forest import fit_forest
from duecast.model.scorecard import Scorecard
from duecast.model.training import SEED, CrossValidation
from duecast.operators.joins import union_all
from duecast.operators.splits import assign_train_test_split
from duecast.plans import features
from duecast.plans.cleaning import is_labelled
from duecast.plans.features import FEATURES, LatestRecords
from duecast.sources.portfolio import Portfolio
from duecast.sources.schemas import LOAN_KEY
from duecast.sources.scratch import materialize

log = logging.getLogger(__name__)

TEST_FRACTION = Fraction(1, 5)


@dataclass(frozen=True)
class ValidatedModel:
    """A model fitted on the training split, with one row of ``evaluation`` per split."""

    weights: DataFrame
    scorecard: Scorecard
    evaluation: DataFrame


def split_by_row(labelled: DataFrame, seed: int = SEED) -> DataFrame:
    """Hold out exactly 20% of the rows, rounded up. A loan can appear in both splits."""
    return assign_train_test_split(
        materialize(labelled, "training"), ["seq"], TEST_FRACTION, seed
    )


def measure_split_leakage(portfolio: Portfolio, seed: int = SEED) -> DataFrame:
    """Count the test rows whose loan or customer also appears in the training split."""
    labelled = features.build_training_table(portfolio).filter(is_labelled())
    is_test = col("split") == "test"
    loans = (
        split_by_row(labelled.select("seq", *LOAN_KEY), seed)
        .groupBy(LOAN_KEY)
        .agg(
            count_if(is_test).alias("n_test"), bool_or(~is_test).alias("is_trained_on")
        )
    )
    customers = loans.groupBy("customer_id").agg(
        F.sum("n_test").alias("n_test"), bool_or("is_trained_on").alias("is_trained_on")
    )
    leakage = union_all(
        df.agg(
            lit(entity).alias("shared"),
            sum_or_zero("n_test").alias("test_rows"),
            sum_or_zero(when(col("is_trained_on"), col("n_test"))).alias("leaked_rows"),
        )
        for entity, df in {"loan": loans, "customer": customers}.items()
    )
    return leakage.withColumn("leaked_share", try_divide("leaked_rows", "test_rows"))


def train_and_validate(
    labelled: DataFrame, cv: CrossValidation = CrossValidation()
) -> ValidatedModel:
    """Hold out 20% of the rows, tune regularization and fit on the rest, and log F1 per split."""
    df = split_by_row(labelled.select("seq", "label", *FEATURES), cv.seed)
    weights, c = cv.fit(df.filter(col("split") == "train"), FEATURES)
    scorecard = Scorecard(weights, FEATURES)
    split_metrics = (
        scorecard.score(df)
        .groupBy("split")
        .agg(
            count("*").alias("n_rows"), lit(c).alias("c"), *metrics.confusion_counts(df)
        )
        .withColumn("f1", metrics.f1())
        .toArrow()
    )
    for row in split_metrics.to_pylist():
        log.info(
            "F1 on the %(split)s split: %(f1).4f (%(n_rows)d rows, C = %(c).4g)", row
        )
    return ValidatedModel(
        weights, scorecard, df.sparkSession.createDataFrame(split_metrics)
    )


def tune_regularization(
    labelled: DataFrame, cv: CrossValidation = CrossValidation()
) -> DataFrame:
    """Compute cross-validated accuracy for each regularization strength on all labelled rows."""
    df = materialize(labelled.select("seq", "label", *FEATURES), "training")
    return cv.search(df, FEATURES)


def encode_scoring_rows(portfolio: Portfolio) -> DataFrame:
    """One-hot encode the scoring rows using the training vocabulary."""
    latest = LatestRecords.of(portfolio).materialized()
    labelled = features.build_weighted_training_features(portfolio, latest)
    vocabulary, n_slots = build_vocabulary(labelled, FEATURES)
    df = features.scoring_features(portfolio.scoring, latest)
    return one_hot_slots(df, vocabulary, FEATURES).select(
        "seq",
        "id",
        lit(n_slots).alias("n_slots"),
        "slots",
        (len(FEATURES) - size("slots")).alias("n_unseen"),
    )


def predict_with_loan_holdout(
    portfolio: Portfolio, c: float = 1.0, seed: int = SEED
) -> DataFrame:
    """Train with 20% of the loans held out, then score all labelled rows."""
    df = features.build_training_table(portfolio).filter(is_labelled())
    df = materialize(
        df.select("seq", *LOAN_KEY, "label", *features.feature_columns()), "training"
    )
    df = assign_train_test_split(df, LOAN_KEY, TEST_FRACTION, seed, unique=False)
    weights = training.fit_classifier(df.filter(col("split") == "train"), FEATURES, c)
    scored = Scorecard(weights, FEATURES).score(df)
    return scored.select(
        "seq", *LOAN_KEY, "label", "split", "probability", "prediction"
    )


def run_out_of_time_backtest(portfolio: Portfolio, c: float = 1.0) -> DataFrame:
    """For each outcome month, evaluate a model trained only on earlier months."""
    return training.backtest(
        build_labelled_point_in_time_features(portfolio), FEATURES, c
    )


def run_forest_challenger(portfolio: Portfolio) -> DataFrame:
    """Score the latest outcome month with a random forest trained on earlier months."""
    df = build_labelled_point_in_time_features(portfolio)
    latest_period = df.agg(F.max("period")).first()[0]
    forest = fit_forest(df.filter(col("period") < latest_period), FEATURES)
    scored = forest.score(df.filter(col("period") == latest_period))
    return scored.select("seq", "label", "probability", "prediction")


def build_labelled_point_in_time_features(portfolio: Portfolio) -> DataFrame:
    """Return the point-in-time features for rows labelled 0 or 1, materialized for reuse."""
    df = features.point_in_time_features(portfolio).filter(is_labelled())
    return materialize(df.select("seq", "period", "label", *FEATURES), "point-in-time")
