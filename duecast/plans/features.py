"""Build the training and scoring tables and their 16 categorical features."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, try_subtract

from duecast.concurrency import map_concurrently
from duecast.functions.bands import age_band, payment_status, probability_band
from duecast.functions.dates import month_of, pack_date
from duecast.functions.text import composite_id
from duecast.operators.joins import lookup_join, prefilter
from duecast.operators.records import (
    first_per_key,
    get_latest_version_before,
    latest_per_key,
    timeline,
)
from duecast.plans import cleaning
from duecast.plans.billing import PAYMENT_ATTRIBUTES, get_monthly_loans
from duecast.plans.cleaning import (
    OUTCOME_ATTRIBUTES,
    PROFILE_ATTRIBUTES,
    SCORE_ATTRIBUTES,
    all_not_null,
)
from duecast.sources.portfolio import Portfolio
from duecast.sources.schemas import LOAN_KEY, PROBABILITY_COLUMNS
from duecast.sources.scratch import materialize

HISTORY_TABLES = ["loan_outcomes", "loan_payments", "loan_scores", "customer_profiles"]
ID_COLUMNS = ["customer_id", "original_id", "obligation_id"]
PROFILE_FEATURES = [
    "doc_type",
    "customer_type",
    "party_status",
    "subsegment",
    "office_region",
]
BANDED_PROBABILITIES = {
    "pay_band": "p_pay",
    "arrears_band": "p_arrears",
    "cure_band": "p_cure",
}

# The model treats all features as categorical, including the integer ones.
FEATURES = [
    *OUTCOME_ATTRIBUTES,
    "bank_adjustment",
    *PROFILE_FEATURES,
    *BANDED_PROBABILITIES,
    "payment_status",
    "age_band",
]

_ATTRIBUTES = [
    *OUTCOME_ATTRIBUTES,
    *PAYMENT_ATTRIBUTES,
    *PROFILE_ATTRIBUTES,
    *SCORE_ATTRIBUTES,
]


class LatestRecords(NamedTuple):
    """The latest records of each table: one row per loan, or per customer in ``profiles``."""

    outcomes: DataFrame
    payments: DataFrame
    scores: DataFrame
    profiles: DataFrame

    @classmethod
    def of(
        cls, portfolio: Portfolio, needed_for: DataFrame | None = None
    ) -> "LatestRecords":
        """Return the latest records for all loans, or at least for those in ``needed_for``."""
        history = portfolio.tables(HISTORY_TABLES).values()
        if needed_for is not None:
            history = prefilter(history, needed_for.select(LOAN_KEY), approximate=True)
        outcomes, payments, scores, profiles = history
        return cls(
            outcomes=cleaning.get_latest_outcomes(outcomes).drop("seq"),
            payments=get_monthly_loans(payments).drop("seq"),
            scores=cleaning.latest_scores(scores).drop("seq"),
            profiles=cleaning.get_latest_profiles(profiles).drop("seq"),
        )

    def materialized(self) -> "LatestRecords":
        """Return a materialized copy that can be reused without recomputation."""
        materialize_table = partial(materialize, purpose="latest-records")
        return self._make(
            map_concurrently(self.outcomes.sparkSession, materialize_table, self)
        )


def build_training_loans(latest: LatestRecords) -> DataFrame:
    """Return one row per monthly loan that has an outcome and a score, with its customer profile."""
    monthly_loans = latest.payments.select(*LOAN_KEY, "n_payments")
    loans = latest.outcomes.join(monthly_loans, LOAN_KEY).join(latest.scores, LOAN_KEY)
    return lookup_join(loans, latest.profiles, ["customer_id"])


def build_training_table(
    portfolio: Portfolio, latest: LatestRecords | None = None
) -> DataFrame:
    """Return one row per active payment of the training loans.

    The loan-level tables are joined first, reusing their shared partitioning, so that payments,
    by far the largest table, is joined only once.
    """
    payments = cleaning.filter_active_payments(portfolio.payments)
    loans = build_training_loans(latest or LatestRecords.of(portfolio))
    df = lookup_join(
        payments.select("seq", *LOAN_KEY, *PAYMENT_ATTRIBUTES), loans, LOAN_KEY, "inner"
    )
    return df.select("seq", *ID_COLUMNS, "period", "label", *_ATTRIBUTES)


def build_scoring_table(scoring: DataFrame, latest: LatestRecords) -> DataFrame:
    """Left join the latest loan and customer attributes onto ``scoring``."""
    loans = _join_loan_records(scoring.select(LOAN_KEY).distinct(), latest)
    df = lookup_join(scoring.select("seq", *ID_COLUMNS, "period"), loans, LOAN_KEY)
    df = lookup_join(df, latest.profiles, ["customer_id"])
    return df.select("seq", *ID_COLUMNS, "period", "outcome_period", *_ATTRIBUTES)


def feature_columns() -> list[Column]:
    """Return the 16 feature expressions, in order, for a training or scoring table."""
    derived = {
        band: probability_band(col(p)) for band, p in BANDED_PROBABILITIES.items()
    }
    derived["payment_status"] = payment_status(col("paid_pct"))
    derived["age_band"] = age_band(col("age"))
    return [
        derived[name].alias(name) if name in derived else col(name) for name in FEATURES
    ]


def training_features(
    portfolio: Portfolio, latest: LatestRecords | None = None
) -> DataFrame:
    df = build_training_table(portfolio, latest)
    return df.select(
        "seq", composite_id(*ID_COLUMNS).alias("id"), "label", *feature_columns()
    )


def build_labelled_features(
    portfolio: Portfolio, latest: LatestRecords | None = None
) -> DataFrame:
    """Return the training features for rows labelled 0 or 1."""
    return training_features(portfolio, latest).filter(cleaning.is_labelled())


def scoring_features(
    scoring: DataFrame, latest: LatestRecords, *extra_cols: str
) -> DataFrame:
    """Return the id and features of each ``scoring`` row, plus scoring table ``extra_cols``."""
    df = build_scoring_table(scoring, latest)
    return df.select(
        "seq", composite_id(*ID_COLUMNS).alias("id"), *feature_columns(), *extra_cols
    )


def build_weighted_training_features(
    portfolio: Portfolio, latest: LatestRecords | None = None
) -> DataFrame:
    """Like ``build_labelled_features``, but group a loan's equivalent rows, weighted by ``copies``."""
    payments = (
        cleaning.filter_active_payments(portfolio.payments)
        .groupBy(*LOAN_KEY, "bank_adjustment", payment_status(col("paid_pct")))
        .agg(count("*").alias("copies"), F.min("paid_pct").alias("paid_pct"))
    )
    loans = build_training_loans(latest or LatestRecords.of(portfolio)).filter(
        cleaning.is_labelled()
    )
    return lookup_join(payments, loans, LOAN_KEY, "inner").select(
        "copies", "label", *feature_columns()
    )


def build_weighted_scoring_features(
    scoring: DataFrame, latest: LatestRecords
) -> DataFrame:
    """Like ``scoring_features``, but pre-aggregate to one row per loan, weighted by ``copies``."""
    loans = _join_loan_records(
        scoring.groupBy(LOAN_KEY).agg(count("*").alias("copies")), latest
    )
    return lookup_join(loans, latest.profiles, ["customer_id"]).select(
        "copies", *feature_columns()
    )


def point_in_time_features(portfolio: Portfolio) -> DataFrame:
    """Build features per loan and outcome month, using only records dated before that month.

    Each source is pruned before the shuffle to the months that can match an outcome. Each timeline
    is resolved right after its join to avoid carrying full histories into the next join.
    """
    portfolio.check_schemas(HISTORY_TABLES)
    outcomes = cleaning.clean_outcomes(portfolio.outcomes).filter(
        all_not_null(*LOAN_KEY, "period")
    )
    df = first_per_key(outcomes, [*LOAN_KEY, "period"], ["seq"])
    df = df.select("seq", *LOAN_KEY, "period", "label", *OUTCOME_ATTRIBUTES)
    period_range = outcomes.agg(F.min("period"), F.max("period")).first()

    payments = _build_monthly_timeline(
        cleaning.filter_active_payments(portfolio.payments).withColumn(
            "month", month_of(col("cutoff"))
        ),
        period_range,
        keys=LOAN_KEY,
        dates=["cutoff"],
        columns=["paid_pct", "bank_adjustment"],
        source="payment",
    )
    scores = _build_monthly_timeline(
        portfolio.scores.withColumn("month", col("score_cutoff")),
        period_range,
        keys=LOAN_KEY,
        dates=["score_cutoff"],
        columns=PROBABILITY_COLUMNS,
        source="score",
    )
    snapshots = portfolio.profiles.withColumn(
        "month", pack_date("ingestion_year", "ingestion_month")
    )
    profiles = _build_monthly_timeline(
        snapshots.withColumn("load_month", col("month")),
        period_range,
        keys=["customer_id"],
        dates=["load_month", "ingestion_day"],
        columns=["age", *PROFILE_FEATURES],
        source="profile",
    )
    df = _resolve_as_of_period(df.join(payments, LOAN_KEY, "left"), "payment")
    df = _resolve_as_of_period(df.join(scores, LOAN_KEY, "left"), "score")
    df = _resolve_as_of_period(lookup_join(df, profiles, ["customer_id"]), "profile")
    lineage_cols = ["payment_seq", "score_seq", "profile_seq"]
    return df.select(
        "seq", *LOAN_KEY, "period", "label", *lineage_cols, *feature_columns()
    )


def _join_loan_records(loans: DataFrame, latest: LatestRecords) -> DataFrame:
    outcomes = latest.outcomes.select(
        *LOAN_KEY, col("period").alias("outcome_period"), *OUTCOME_ATTRIBUTES
    )
    for records in (outcomes, latest.payments, latest.scores):
        loans = loans.join(records, LOAN_KEY, "left")
    return loans


def _build_monthly_timeline(
    records: DataFrame,
    period_range: tuple[int | None, int | None],
    keys: list[str],
    dates: list[str],
    columns: list[str],
    source: str,
) -> DataFrame:
    """Collect each key's latest record per month, by ``dates``, into an array named ``source``.

    The result is valid only for as-of lookups within ``period_range``. Records from the last month
    onward can never match and are dropped; all months before the first are collapsed into one.
    """
    min_period, max_period = (lit(period).cast("bigint") for period in period_range)
    history = records.filter(all_not_null(*keys) & (col("month") < max_period))
    history = history.withColumn(
        "month", greatest("month", try_subtract(min_period, lit(1)))
    )
    versions = latest_per_key(history, [*keys, "month"], dates)
    versions = versions.withColumnRenamed("seq", f"{source}_seq")
    return timeline(versions, keys, "month", [f"{source}_seq", *columns], source)


def _resolve_as_of_period(rows: DataFrame, source: str) -> DataFrame:
    """Replace the ``source`` timeline with the columns of its latest record before ``period``."""
    resolved = rows.withColumn(
        source, get_latest_version_before(source, "month", col("period"))
    )
    return resolved.select("*", f"{source}.*").drop(source, "month")
