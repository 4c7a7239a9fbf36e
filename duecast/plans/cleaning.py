"""Data cleaning rules and latest-record selection for loans and customers."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, upper

from duecast.functions.text import normalize_category
from duecast.operators.records import first_per_key, latest_per_key
from duecast.sources.schemas import (
    LOAN_KEY,
    PROBABILITY_COLUMNS,
    SNAPSHOT_DATE_COLUMNS,
    column_types,
)

REQUIRED_OUTCOME_COLUMNS = ["amount", "paid_before_due", "installment", "contacts"]
ACTIVITY_COLUMNS = ["month_paid_pct", "n_agreements", "n_actions"]

# Each source system spells the credit card product name differently.
OUTCOME_PRODUCT_SPELLINGS = {"TARJETAS DE CREDITO": "TARJETA DE CREDITO"}
PAYMENT_PRODUCT_SPELLINGS = {"TARJETA DE CRÉDITO": "TARJETA DE CREDITO"}

OUTCOME_ATTRIBUTES = ["product", "division", "segment", "contacts", "n_options"]
SCORE_ATTRIBUTES = ["score_cutoff", "batch", *PROBABILITY_COLUMNS]
PROFILE_ATTRIBUTES = [
    "doc_type",
    "customer_type",
    "party_status",
    "age",
    "education",
    "profile_segment",
    "subsegment",
    "niche",
    "office_region",
]


def all_not_null(*columns: str) -> Column:
    return reduce(and_, map(isnotnull, columns))


def is_complete_outcome() -> Column:
    return all_not_null(*REQUIRED_OUTCOME_COLUMNS)


def is_labelled() -> Column:
    return col("label").isin(0, 1)


def is_inactive_payment() -> Column:
    """Check that the amounts due and paid are both 0. A null amount yields false, never null."""
    return col("installment").eqNullSafe(0) & col("total_paid").eqNullSafe(0)


def normalized_outcome_categories() -> dict[str, Column]:
    return {
        "product": normalize_category("product", OUTCOME_PRODUCT_SPELLINGS),
        "division": upper("division"),
        "segment": upper("segment"),
    }


def normalized_payment_product() -> Column:
    return normalize_category("product", PAYMENT_PRODUCT_SPELLINGS)


def filter_complete_outcomes(outcomes: DataFrame) -> DataFrame:
    """Drop outcomes missing a required value and fill nulls in the activity columns with 0."""
    return outcomes.filter(is_complete_outcome()).fillna(0, ACTIVITY_COLUMNS)


def clean_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return complete outcomes with normalized categories. Does not deduplicate."""
    return filter_complete_outcomes(outcomes).withColumns(
        normalized_outcome_categories()
    )


def filter_active_payments(payments: DataFrame) -> DataFrame:
    return payments.filter(~is_inactive_payment())


def clean_payments(payments: DataFrame) -> DataFrame:
    """Return active payments with normalized product names. Does not deduplicate."""
    return filter_active_payments(payments).withColumn(
        "product", normalized_payment_product()
    )


def get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return each loan's latest complete outcome; incomplete months fall back to an older label."""
    valid_df = outcomes.filter(is_complete_outcome() & all_not_null(*LOAN_KEY))
    latest = latest_per_key(valid_df, LOAN_KEY, ["period"]).withColumns(
        normalized_outcome_categories()
    )
    return latest.select(
        *LOAN_KEY, "seq", "original_id", "period", "label", *OUTCOME_ATTRIBUTES
    )


def latest_scores(scores: DataFrame) -> DataFrame:
    """Return each loan's latest score row, even if an older one has fewer null probabilities."""
    latest = latest_per_key(
        scores.filter(all_not_null(*LOAN_KEY)), LOAN_KEY, ["score_cutoff"]
    )
    return latest.select(*LOAN_KEY, "seq", *SCORE_ATTRIBUTES)


def first_scores(scores: DataFrame) -> DataFrame:
    """Return the first score row received for each loan key, including keys with null IDs."""
    return first_per_key(scores, LOAN_KEY, ["seq"]).select(*column_types("loan_scores"))


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return each customer's latest snapshot row. Null customer IDs are treated as one key."""
    latest = latest_per_key(profiles, ["customer_id"], SNAPSHOT_DATE_COLUMNS)
    return latest.select(*column_types("customer_profiles"))
