"""Standalone jobs for the two cleaning stages, each logging its output row count."""

import logging

from pyspark.sql import DataFrame

from duecast.functions.numbers import sum_or_zero
from duecast.plans.billing import get_monthly_loans, get_monthly_payments
from duecast.plans.cleaning import ACTIVITY_COLUMNS, OUTCOME_ATTRIBUTES, clean_outcomes
from duecast.plans.features import ID_COLUMNS
from duecast.sources.schemas import LOAN_KEY
from duecast.sources.scratch import materialize

log = logging.getLogger(__name__)


def run_outcome_cleaning(outcomes: DataFrame) -> DataFrame:
    """Clean the outcomes and select the columns used by the rules and the model."""
    amount_cols = ["amount", "paid_before_due", "installment"]
    cleaned = clean_outcomes(outcomes).select(
        "seq",
        *ID_COLUMNS,
        "period",
        "label",
        *OUTCOME_ATTRIBUTES,
        *amount_cols,
        *ACTIVITY_COLUMNS
    )
    log.info("loan_outcomes: kept %d rows", cleaned.count())
    return cleaned


def run_payment_cleaning(payments: DataFrame) -> DataFrame:
    """Return the cleaned payments of loans billed monthly.

    The logged row count is summed from per-loan counts to avoid a second scan of the payments.
    """
    monthly_loans = materialize(
        get_monthly_loans(payments).select(*LOAN_KEY, "n_payments"), "monthly-loans"
    )
    log.info(
        "loan_payments: kept %d rows",
        monthly_loans.agg(sum_or_zero("n_payments")).first()[0],
    )
    return get_monthly_payments(payments, monthly_loans)
