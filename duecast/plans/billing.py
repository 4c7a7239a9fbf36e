"""Loan billing analysis: cadence, the monthly-history rule, gaps and late-arriving records.

Cadence is derived from a loan's distinct cut-off dates, which are partially aggregated before the
shuffle. That set is bounded by the number of calendar dates, regardless of the loan's row count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    bool_or,
    col,
    collect_set,
    count,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from duecast.functions.bands import payment_status
from duecast.functions.cadence import (
    cadence_label,
    constant_gap,
    month_gaps,
    months_between_dates,
)
from duecast.operators.joins import lookup_join
from duecast.operators.ordering import running_max
from duecast.plans.cleaning import (
    filter_active_payments,
    all_not_null,
    clean_payments,
    is_inactive_payment,
)
from duecast.sources.schemas import LOAN_KEY, column_types

PAYMENT_ATTRIBUTES = [
    "cutoff",
    "installment",
    "total_paid",
    "paid_pct",
    "bank_adjustment",
]


def payment_cadence(payments: DataFrame) -> DataFrame:
    """Compute each loan's billing dates and their constant gap in months. Supports streaming."""
    dates = col("cutoffs")
    has_undated = col("has_undated")
    return (
        collect_billing_dates(payments)
        .withColumn("gaps", array_distinct(month_gaps(dates)))
        .withColumn("gap_months", constant_gap(col("gaps"), has_undated))
        .withColumn("cadence", cadence_label(dates, has_undated, col("gap_months")))
        .select(*LOAN_KEY, "cutoffs", "gap_months", "cadence")
    )


def get_monthly_loans(payments: DataFrame) -> DataFrame:
    """Return loans billed every month with no gaps, with ``n_payments`` and the latest payment.

    Inactive rows are dropped first, so an inactive month mid-history disqualifies a loan, as do
    two different dates in one month. Duplicate dates do not.
    """
    sort_key = struct(
        "cutoff",
        bitwise_not("seq"),
        struct("seq", *PAYMENT_ATTRIBUTES).alias("payment"),
    )
    loans = collect_billing_dates(
        payments,
        count("*").alias("n_payments"),
        F.max(sort_key)["payment"].alias("last"),
    )
    return loans.filter(is_monthly()).select(*LOAN_KEY, "n_payments", "last.*")


def is_monthly() -> Column:
    """Check that a loan's dates from ``collect_billing_dates`` are non-null and a month apart."""
    every_month = array_distinct(month_gaps(col("cutoffs"))) == array(
        lit(1).cast("bigint")
    )
    return ~col("has_undated") & every_month


def get_monthly_payments(
    payments: DataFrame, loans: DataFrame | None = None
) -> DataFrame:
    """Return the cleaned payments of monthly loans, including duplicates.

    Pass ``loans`` to reuse an existing ``get_monthly_loans`` result.
    """
    loans = get_monthly_loans(payments) if loans is None else loans
    matched = lookup_join(
        clean_payments(payments), loans.select(LOAN_KEY), LOAN_KEY, "left_semi"
    )
    return matched.select(*column_types("loan_payments"))


def last_payment_status(payments: DataFrame) -> DataFrame:
    """Classify each monthly loan's latest payment as below, equal to or above the installment."""
    latest_payments = get_monthly_loans(payments).drop("n_payments", "bank_adjustment")
    return latest_payments.withColumn("payment_status", payment_status(col("paid_pct")))


def find_billing_gaps(payments: DataFrame) -> DataFrame:
    """Find consecutive billing dates not one month apart and count inactive dates between them."""
    is_inactive = is_inactive_payment()
    cutoff = col("cutoff")
    loans = (
        payments.filter(all_not_null(*LOAN_KEY, "cutoff"))
        .groupBy(LOAN_KEY)
        .agg(
            sort_array(collect_set(when(~is_inactive, cutoff))).alias("billed"),
            collect_set(when(is_inactive, cutoff)).alias("idle"),
        )
    )
    billing_dates = col("billed")
    previous_cutoff = col("previous_cutoff")
    intervals = transform(
        month_gaps(billing_dates),
        lambda gap, i: struct(
            billing_dates[i + 1].alias("cutoff"),
            billing_dates[i].alias("previous_cutoff"),
            gap.alias("gap_months"),
        ),
    )
    inactive_dates = F.filter(
        "idle", lambda date: (date > previous_cutoff) & (date < cutoff)
    )
    return (
        loans.select(
            *LOAN_KEY, "idle", inline(F.filter(intervals, lambda x: x.gap_months != 1))
        )
        .withColumn("idle_cutoffs", size(inactive_dates).cast("bigint"))
        .drop("idle")
    )


def late_payment_rows(payments: DataFrame) -> DataFrame:
    """Find rows that arrived after a newer bill for the same loan, and flag redeliveries."""
    bill_key = [*LOAN_KEY, "cutoff"]
    cutoff = col("cutoff")
    latest = col("newest_cutoff")
    df = payments.filter(all_not_null(*bill_key)).select("seq", *bill_key)
    late_df = running_max(df, LOAN_KEY, ["seq"], "cutoff", "newest_cutoff").filter(
        cutoff < latest
    )
    first_arrivals = df.groupBy(bill_key).agg(F.min("seq").alias("first_seq"))
    return lookup_join(late_df, first_arrivals, bill_key).select(
        *late_df.columns,
        months_between_dates(cutoff, latest).alias("months_late"),
        (col("first_seq") < col("seq")).alias("seen_before"),
    )


def collect_billing_dates(payments: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate active bills per loan to sorted ``cutoffs``, ``has_undated`` and ``aggregates``."""
    return (
        filter_active_payments(payments)
        .filter(all_not_null(*LOAN_KEY))
        .groupBy(LOAN_KEY)
        .agg(
            sort_array(collect_set("cutoff")).alias("cutoffs"),
            bool_or(col("cutoff").isNull()).alias("has_undated"),
            *aggregates,
        )
    )
