"""Champion/challenger evaluation: publish the better of the current model and a retrained one."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from duecast.functions import metrics
from duecast.jobs.saved_model import publish_model
from duecast.model.scorecard import Scorecard
from duecast.model.training import fit_classifier
from duecast.operators.joins import union_all
from duecast.plans.features import FEATURES
from duecast.plans.modelling import build_labelled_point_in_time_features
from duecast.sources.portfolio import Portfolio, published_scorecards
from duecast.sources.scratch import materialize
from duecast.sources.stored import COMMIT_COLUMN, AppendTable

log = logging.getLogger(__name__)

_COMPARISON_SCHEMA = """
    model string, test_period bigint, n_test bigint, n_positive bigint, tp bigint, fp bigint,
    fn bigint, tn bigint, f1 double, published boolean"""


def refresh_model(
    portfolio: Portfolio, stored_weights: DataFrame, model_dir: str, c: float = 1.0
) -> DataFrame:
    """Compare ``stored_weights`` with a candidate model by F1 on the latest outcome month.

    The candidate is trained on earlier months only and must be strictly better. The best model is
    published without refitting, and the comparison is saved alongside it under the same version.
    An interrupted run leaves the previous scorecard active.
    """
    labelled_df = build_labelled_point_in_time_features(portfolio)
    test_period = labelled_df.agg(F.max("period")).first()[0]
    test_df = labelled_df.filter(col("period") == test_period)
    candidate_weights = fit_classifier(
        labelled_df.filter(col("period") < test_period), FEATURES, c
    )
    models = {"stored": stored_weights, "candidate": candidate_weights}
    metrics_df = union_all(
        Scorecard(weights, FEATURES)
        .score(test_df)
        .agg(
            lit(name).alias("model"),
            lit(test_period).cast("bigint").alias("test_period"),
            count("*").alias("n_test"),
            count_if(col("label") == 1).alias("n_positive"),
            *metrics.confusion_counts(test_df),
        )
        for name, weights in models.items()
    )
    metrics_df = materialize(
        metrics_df.withColumn("f1", metrics.f1()), "model-comparison"
    )
    f1_scores = dict(metrics_df.select("model", "f1").collect())
    best_model = (
        "candidate" if f1_scores["candidate"] > f1_scores["stored"] else "stored"
    )

    version = published_scorecards(portfolio.spark, model_dir).next_commit()
    comparisons = AppendTable(
        portfolio.spark, f"{model_dir}/comparison", _COMPARISON_SCHEMA
    )
    comparisons.write(
        metrics_df.withColumn("published", col("model") == best_model), version
    )
    publish_model(models[best_model], model_dir)
    log.info(
        "Published the %s model; F1 in %d was %s", best_model, test_period, f1_scores
    )
    return comparisons.read([version]).drop(COMMIT_COLUMN)
