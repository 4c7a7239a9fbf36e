"""Score loans with a saved model and evaluate its predictions against known labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    rint,
    row_number,
    when,
)

from duecast.functions import metrics
from duecast.functions.numbers import row_weight, weighted_count_if
from duecast.model.scorecard import Scorecard
from duecast.operators.records import first_per_key
from duecast.plans.features import LatestRecords, scoring_features
from duecast.sources.portfolio import Portfolio
from duecast.sources.scratch import create_local_dataframe

WORKLIST_LENGTH = 100
N_REASONS = 3


def score_loans(portfolio: Portfolio, scorecard: Scorecard) -> DataFrame:
    """Return each scoring row with its customer, features, logit, probability and prediction."""
    latest = LatestRecords.of(portfolio, needed_for=portfolio.scoring)
    return scorecard.score(scoring_features(portfolio.scoring, latest, "customer_id"))


def prediction_reasons(
    portfolio: Portfolio, scorecard: Scorecard, n_reasons: int = N_REASONS
) -> DataFrame:
    """Return the features that contribute most to each loan's score."""
    latest = LatestRecords.of(portfolio, needed_for=portfolio.scoring)
    return scorecard.reasons(scoring_features(portfolio.scoring, latest), n_reasons)


def collection_worklist(scored: DataFrame, top_n: int = WORKLIST_LENGTH) -> DataFrame:
    """Return the ``top_n`` customers per office region, ranked by their highest-scoring loan.

    Both rankings use Spark's window group limit optimization to prune rows before the shuffle.
    For ``top_n`` above 1,000, raise ``spark.sql.optimizer.windowGroupLimitThreshold`` to match.
    """
    sort_order = [desc("logit"), "seq"]
    customers = first_per_key(
        scored.dropna(subset="customer_id"), ["customer_id"], sort_order
    )
    rank_no = row_number().over(Window.partitionBy("office_region").orderBy(sort_order))
    return (
        customers.withColumn("rank_no", rank_no)
        .filter(col("rank_no") <= top_n)
        .select("customer_id", "office_region", "rank_no", "seq", "id", "probability")
    )


def compute_f1_by_segment(scored: DataFrame) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for class 1, overall and per segment."""
    confusion_cols = list(metrics.CONFUSION_CELLS)
    segment_counts = scored.groupBy("segment").agg(*metrics.confusion_counts(scored))
    scoped_counts = segment_counts.withColumn(
        "scope", explode(lit(["all", "segment"]))
    ).withColumn("segment", when(col("scope") == "segment", col("segment")))
    default_total_row = create_local_dataframe(
        scored.sparkSession, "scope string", scope=["all"]
    )
    return (
        scoped_counts.unionByName(default_total_row, allowMissingColumns=True)
        .fillna(0, confusion_cols)
        .groupBy("scope", "segment")
        .agg(*(F.sum(name).alias(name) for name in confusion_cols))
        .withColumns(
            {
                "precision_1": metrics.precision(),
                "recall_1": metrics.recall(),
                "f1": metrics.f1(),
            }
        )
    )


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Compute confusion counts and F1 at each threshold from 1% to 99%, and flag the best F1.

    Each row is counted once, in the bucket of the highest threshold that it exceeds. The confusion
    counts are then cumulative sums over those 100 buckets.
    """
    probability = col("probability")
    pct = col("threshold_pct")
    nearest_pct = rint(probability * 100).cast("int")
    threshold_bucket = when(probability > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    counts = scored.groupBy(threshold_bucket.alias("threshold_pct")).agg(
        weighted_count_if(scored, col("label") == 1).alias("positives"),
        weighted_count_if(scored, col("label") == 0).alias("negatives"),
    )
    thresholds = create_local_dataframe(
        scored.sparkSession, "threshold_pct int", threshold_pct=range(100)
    )
    threshold_window = Window.orderBy(pct)
    above_window = threshold_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    below_window = threshold_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        thresholds.join(counts, "threshold_pct", "full")
        .fillna(0)
        .select(
            pct,
            F.sum("positives").over(above_window).alias("tp"),
            F.sum("negatives").over(above_window).alias("fp"),
            F.sum("positives").over(below_window).alias("fn"),
            F.sum("negatives").over(below_window).alias("tn"),
        )
        .filter(pct >= 1)
        .withColumn("f1", metrics.f1())
        .withColumn("is_best", row_number().over(Window.orderBy(desc("f1"), pct)) == 1)
    )


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compare predicted and observed take-up across ten equal-width probability bins."""
    probability = col("probability")
    from_pct = least(floor(probability * 10), lit(9)).cast("int") * 10
    weight = row_weight(scored)
    metric_exprs = {
        "mean_probability": probability,
        "acceptance_rate": col("label"),
        "brier_score": (probability - col("label")) ** 2,
    }
    return scored.groupBy(from_pct.alias("from_pct")).agg(
        F.sum(weight).alias("n_rows"),
        *(
            (F.sum(expr * weight) / F.sum(weight)).alias(name)
            for name, expr in metric_exprs.items()
        ),
    )
