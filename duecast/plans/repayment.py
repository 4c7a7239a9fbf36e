"""Analyze month-over-month repayment behaviour.

Each report first deduplicates to one bill per loan and month or date, so a loan's window partition
is bounded by the number of months or dates in its history.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    try_divide,
    when,
)

from duecast.functions.bands import is_underpaid, payment_status
from duecast.functions.cadence import months_between_dates
from duecast.functions.dates import month_number, month_of
from duecast.functions.numbers import finite_or_zero
from duecast.operators.joins import lookup_join
from duecast.operators.ordering import number_rows
from duecast.operators.records import first_per_key, latest_per_key
from duecast.plans.cleaning import filter_active_payments, all_not_null, is_labelled
from duecast.sources.schemas import LOAN_KEY

MIN_STREAK_MONTHS = 3
MIN_OPEN_AMOUNT = 0.005
AGE_BUCKETS = ("unpaid_0", "unpaid_1", "unpaid_2", "unpaid_3_plus")


def get_monthly_bills(payments: DataFrame) -> DataFrame:
    """Return each loan's latest active bill per ``month`` number, with finite ``due`` and ``paid``."""
    bills = filter_active_payments(payments).filter(all_not_null(*LOAN_KEY, "cutoff"))
    bills = bills.withColumn("month", month_number(month_of(col("cutoff"))))
    return latest_per_key(bills, [*LOAN_KEY, "month"], ["cutoff"]).withColumns(
        {"due": finite_or_zero("installment"), "paid": finite_or_zero("total_paid")}
    )


def compute_roll_rates(payments: DataFrame) -> DataFrame:
    """Compute roll rates between underpaid, exactly paid and overpaid across consecutive months."""
    status = payment_status(col("paid_pct"))
    loan_window = _loan_history_window()
    transitions = get_monthly_bills(payments).select(
        month_of(col("cutoff")).alias("bill_month"),
        lag(status).over(loan_window).alias("from_status"),
        status.alias("to_status"),
        (col("month") - lag("month").over(loan_window)).alias("gap"),
    )
    counts = (
        transitions.filter(col("gap") == 1)
        .groupBy("bill_month", "from_status", "to_status")
        .agg(count("*").alias("n_loans"))
    )
    from_status_total = F.sum("n_loans").over(
        Window.partitionBy("bill_month", "from_status")
    )
    return counts.withColumn("share", col("n_loans") / from_status_total)


def short_payment_streaks(
    payments: DataFrame, min_months: int = MIN_STREAK_MONTHS
) -> DataFrame:
    """Find streaks of consecutive underpaid months, with their shortfall and whether still open."""
    loan_window = _loan_history_window()
    return (
        get_monthly_bills(payments)
        .withColumn("is_last", lead("month").over(loan_window).isNull())
        .filter(is_underpaid(col("paid_pct")))
        .withColumn("streak", col("month") - row_number().over(loan_window))
        .groupBy(*LOAN_KEY, "streak")
        .agg(
            min_by("cutoff", "month").alias("first_cutoff"),
            max_by("cutoff", "month").alias("last_cutoff"),
            count("*").cast("int").alias("n_months"),
            F.sum(col("due") - col("paid")).alias("shortfall"),
            bool_or("is_last").alias("is_open"),
        )
        .filter(col("n_months") >= min_months)
        .drop("streak")
    )


def compute_trailing_totals(payments: DataFrame) -> DataFrame:
    """For each bill, sum the amounts due and paid over its calendar month and the previous two."""
    trailing_window = _loan_history_window().rangeBetween(-2, Window.currentRow)
    totals = get_monthly_bills(payments).select(
        "seq",
        *LOAN_KEY,
        "cutoff",
        count("*").over(trailing_window).cast("int").alias("n_bills"),
        count_if(is_underpaid(col("paid_pct")))
        .over(trailing_window)
        .cast("int")
        .alias("n_short"),
        F.sum("due").over(trailing_window).alias("due_3m"),
        F.sum("paid").over(trailing_window).alias("paid_3m"),
    )
    return totals.withColumn("paid_ratio", try_divide("paid_3m", "due_3m"))


def compute_share_of_customer(payments: DataFrame) -> DataFrame:
    """Compute each bill's share and rank by amount due within its customer and month.

    A corporate customer's bills may not fit in one task, so this avoids a per-customer window.
    Bills are numbered globally, and rank is derived from the offset to the group's first row.
    """
    group_keys = ["customer_id", "month"]
    bills = get_monthly_bills(payments).select(
        "seq", *LOAN_KEY, "cutoff", "month", "due"
    )
    bills = number_rows(
        bills, [*group_keys, desc("due"), "obligation_id"], "place"
    ).rows
    customer_totals = bills.groupBy(group_keys).agg(
        count("*").alias("customer_loans"),
        F.sum("due").alias("customer_due"),
        F.min("place").alias("first_place"),
    )
    return lookup_join(bills, customer_totals, group_keys).select(
        "seq",
        *LOAN_KEY,
        "cutoff",
        "customer_loans",
        "customer_due",
        try_divide("due", "customer_due").alias("due_share"),
        (col("place") - col("first_place") + 1).alias("rank_no"),
    )


def compute_option_follow_up(outcomes: DataFrame, payments: DataFrame) -> DataFrame:
    """Summarize next-month repayment by outcome month and whether a payment option was accepted."""
    labelled = outcomes.filter(all_not_null(*LOAN_KEY, "period") & is_labelled())
    decisions = first_per_key(labelled, [*LOAN_KEY, "period"], ["seq"]).select(
        *LOAN_KEY, "period", "label", (month_number(col("period")) + 1).alias("month")
    )
    return (
        decisions.join(get_monthly_bills(payments), [*LOAN_KEY, "month"], "left")
        .groupBy("period", "label")
        .agg(
            count("*").alias("n_loans"),
            count("cutoff").alias("n_billed"),
            count_if(is_underpaid(col("paid_pct"))).alias("n_short"),
            try_divide(F.sum("paid"), F.sum("due")).alias("paid_ratio"),
        )
    )


def arrears_ageing(payments: DataFrame, report_date: int) -> DataFrame:
    """Bucket each loan's unpaid amounts by age in months as of ``report_date`` (``YYYYMMDD``).

    Only loans with an open bill are returned. Bills are deduplicated to the first record per cutoff.
    Payments are allocated to the oldest bills first (FIFO), so a bill's remainder is the cumulative
    amount due minus the loan's total paid, capped at the bill's own amount.
    """
    billed = filter_active_payments(payments).filter(
        all_not_null(*LOAN_KEY) & (col("cutoff") <= report_date)
    )
    due = greatest(finite_or_zero("installment"), lit(0.0))
    running_window = Window.partitionBy(LOAN_KEY).orderBy("cutoff")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_paid = greatest(
        F.sum(finite_or_zero("total_paid")).over(full_window), lit(0.0)
    )
    age_months = months_between_dates(col("cutoff"), lit(report_date))
    bills = first_per_key(billed, [*LOAN_KEY, "cutoff"], ["seq"]).select(
        *LOAN_KEY,
        "cutoff",
        least(greatest(age_months, lit(0)), lit(len(AGE_BUCKETS) - 1)).alias("bucket"),
        least(due, F.sum(due).over(running_window) - total_paid).alias("remainder"),
    )
    remainder = col("remainder")
    bucket_totals = (
        F.sum(when(col("bucket") == bucket, remainder).otherwise(0.0)).alias(name)
        for bucket, name in enumerate(AGE_BUCKETS)
    )
    return (
        bills.filter(remainder >= MIN_OPEN_AMOUNT)
        .groupBy(LOAN_KEY)
        .agg(
            count("*").alias("n_open_bills"),
            F.min("cutoff").alias("oldest_cutoff"),
            F.sum(remainder).alias("unpaid"),
            *bucket_totals,
        )
    )


def _loan_history_window() -> WindowSpec:
    return Window.partitionBy(LOAN_KEY).orderBy("month")
