"""Monitor the features and the three upstream models for predictive power, stability and drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    inline,
    lag,
    lit,
    ln,
    struct,
    try_divide,
    when,
)

from duecast.functions.bands import probability_band
from duecast.functions.dates import month_number
from duecast.functions.numbers import row_weight
from duecast.model.categories import category_counts
from duecast.operators.joins import union_all
from duecast.operators.ordering import number_rows, running_totals
from duecast.operators.records import first_per_key
from duecast.plans.cleaning import (
    all_not_null,
    is_labelled,
    get_latest_outcomes,
    latest_scores,
)
from duecast.plans.features import FEATURES
from duecast.sources.schemas import LOAN_KEY, PROBABILITY_COLUMNS
from duecast.sources.scratch import materialize, create_local_dataframe

WOE_SMOOTHING = 0.5
MIN_DRIFT_SHARE = 0.0001


def compute_upstream_model_auc(outcomes: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and Kolmogorov-Smirnov statistic of each upstream score.

    Both use cumulative label counts over the distinct probabilities, avoiding pairwise comparison.
    """
    label_counts = (
        _join_labels_to_scores(outcomes, scores)
        .unpivot("label", PROBABILITY_COLUMNS, "score_name", "probability")
        .filter(col("probability").between(0, 1))
        .groupBy("score_name", "probability")
        .agg(
            F.sum("label").alias("positives"),
            F.sum(1 - col("label")).alias("negatives"),
        )
    )
    curve = running_totals(
        label_counts, ["score_name"], ["probability"], ["positives", "negatives"]
    )
    negatives_below = col("running_negatives") - col("negatives") / 2
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    positive_cdf = try_divide("running_positives", "total_positives")
    negative_cdf = try_divide("running_negatives", "total_negatives")
    score_metrics = curve.groupBy("score_name").agg(
        F.sum(col("positives") + col("negatives")).alias("n_loans"),
        F.sum("positives").alias("n_positive"),
        try_divide(F.sum(col("positives") * negatives_below), n_pairs).alias("auc"),
        F.max(F.abs(positive_cdf - negative_cdf)).alias("ks"),
    )
    names = create_local_dataframe(
        scores.sparkSession, "score_name string", score_name=PROBABILITY_COLUMNS
    )
    return names.join(score_metrics, "score_name", "left").fillna(
        0, ["n_loans", "n_positive"]
    )


def compute_decile_gains(outcomes: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute the cumulative share of acceptances per decile, ranked by descending ``p_pay``."""
    loans = _join_labels_to_scores(outcomes, scores).filter(col("p_pay").between(0, 1))
    loans, n_loans = number_rows(
        loans.select("seq", "label", "p_pay"), [desc("p_pay"), "seq"], "place"
    )
    decile = (floor(col("place") * 10 / n_loans) + 1).cast("int").alias("decile")
    deciles = loans.groupBy(decile).agg(
        F.count("*").alias("n_loans"),
        F.sum("label").alias("n_positive"),
        avg("p_pay").alias("mean_p_pay"),
        avg("label").alias("acceptance_rate"),
    )
    running_window = Window.orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gain = try_divide(
        F.sum("n_positive").over(running_window), F.sum("n_positive").over(full_window)
    )
    return deciles.withColumn("captured_share", gain)


def compute_band_migration(scores: DataFrame) -> DataFrame:
    """Count loan transitions between probability bands across consecutive months."""
    dated = scores.filter(all_not_null(*LOAN_KEY, "score_cutoff"))
    dated = dated.withColumn("month", month_number(col("score_cutoff")))
    loan_window = Window.partitionBy(LOAN_KEY).orderBy("month")

    def assign_band(probability_col: str) -> Column:
        return coalesce(probability_band(col(probability_col)), lit("none"))

    transitions = [
        struct(
            lit(name).alias("score_name"),
            "score_cutoff",
            assign_band(f"before.{name}").alias("from_band"),
            assign_band(name).alias("to_band"),
        )
        for name in PROBABILITY_COLUMNS
    ]
    return (
        first_per_key(dated, [*LOAN_KEY, "month"], ["seq"])
        .withColumn(
            "before", lag(struct("month", *PROBABILITY_COLUMNS)).over(loan_window)
        )
        .filter(col("month") - col("before.month") == 1)
        .select(inline(array(transitions)))
        .groupBy("score_name", "score_cutoff", "from_band", "to_band")
        .agg(F.count("*").alias("n_loans"))
    )


def compute_feature_label_rates(labelled: DataFrame) -> DataFrame:
    """Compute acceptance rate and weight of evidence per category, and information value per feature."""
    counts = category_counts(
        labelled, FEATURES, n_rows=lit(True), n_positive=col("label") == 1
    )
    positives = col("n_positive") + WOE_SMOOTHING
    negatives = col("n_rows") - col("n_positive") + WOE_SMOOTHING
    return _with_divergence(counts, positives, negatives).select(
        *counts.columns,
        (col("n_positive") / col("n_rows")).alias("acceptance_rate"),
        col("log_ratio").alias("evidence"),
        col("divergence").alias("information_value"),
    )


def compute_feature_drift(labelled: DataFrame, scoring: DataFrame) -> DataFrame:
    """Compute training and scoring category counts and each feature's population stability index."""
    is_training = col("is_training")
    combined = union_all(
        df.select(
            *FEATURES, row_weight(df).alias("copies"), lit(flag).alias("is_training")
        )
        for df, flag in ((labelled, True), (scoring, False))
    )
    counts = category_counts(
        combined, FEATURES, train_rows=is_training, scoring_rows=~is_training
    )
    drift = _with_divergence(
        counts, col("scoring_rows"), col("train_rows"), MIN_DRIFT_SHARE
    )
    return drift.select(
        *counts.columns,
        (col("train_rows") == 0).alias("is_unseen"),
        col("divergence").alias("stability_index"),
    )


def _join_labels_to_scores(outcomes: DataFrame, scores: DataFrame) -> DataFrame:
    labelled = get_latest_outcomes(outcomes).filter(is_labelled())
    return labelled.join(latest_scores(scores).drop("seq"), LOAN_KEY)


def _with_divergence(
    counts: DataFrame, p_count: Column, q_count: Column, min_share: float = 0.0
) -> DataFrame:
    """Compute each feature's symmetric KL divergence between category distributions ``p`` and ``q``.

    Adds ``log_ratio = ln(p / q)`` and the feature's ``divergence = sum((p - q) * log_ratio)``; both
    are null if either count sums to 0. Feature cardinality is unbounded, so the sums are aggregated
    to one row per feature and broadcast instead of being computed over a window.
    """
    counts = materialize(counts, "categories")
    totals = counts.groupBy("feature").agg(
        F.sum(p_count).alias("first_total"), F.sum(q_count).alias("second_total")
    )

    def compute_share(count: Column, total_col: str) -> Column:
        return when(
            col(total_col) > 0, greatest(count / col(total_col), lit(min_share))
        )

    p = compute_share(p_count, "first_total")
    q = compute_share(q_count, "second_total")
    log_ratios = counts.join(broadcast(totals), "feature").withColumn(
        "log_ratio", ln(p / q)
    )
    divergences = log_ratios.groupBy("feature").agg(
        F.sum((p - q) * col("log_ratio")).alias("divergence")
    )
    return log_ratios.join(broadcast(divergences), "feature")
