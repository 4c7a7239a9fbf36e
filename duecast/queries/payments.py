"""Queries for loan billing, repayment and collections."""

from pyspark.sql import DataFrame, SparkSession

from duecast.plans import billing, customers, repayment, sketches
from duecast.sources.exports import export_table
from duecast.sources.portfolio import read_table
from duecast.sources.scratch import new_scratch_path


def last_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each monthly loan's last payment as below, equal to or above the installment."""
    return billing.last_payment_status(_read_payments(spark, data_dir))


def payment_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each loan's monthly billing to explain why the cadence rule excludes it."""
    return billing.find_billing_gaps(_read_payments(spark, data_dir))


def late_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that arrived after a newer bill, to size the lookback window for reloads."""
    return billing.late_payment_rows(_read_payments(spark, data_dir))


def payment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute roll rates between underpayment, exact payment and overpayment."""
    return repayment.compute_roll_rates(_read_payments(spark, data_dir))


def short_payment_streaks(
    spark: SparkSession, data_dir: str, min_months: int = repayment.MIN_STREAK_MONTHS
) -> DataFrame:
    """Find loans underpaid for at least ``min_months`` consecutive months, with the shortfall."""
    return repayment.short_payment_streaks(_read_payments(spark, data_dir), min_months)


def trailing_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts due and paid per loan and month over the trailing three calendar months."""
    return repayment.compute_trailing_totals(_read_payments(spark, data_dir))


def arrears_ageing(
    spark: SparkSession, data_dir: str, report_date: int = 20231231
) -> DataFrame:
    """Bucket each loan's unpaid installments by age, allocating payments to bills in FIFO order."""
    return repayment.arrears_ageing(_read_payments(spark, data_dir), report_date)


def loan_share_of_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly bill's share of the customer's total amount due that month."""
    return repayment.compute_share_of_customer(_read_payments(spark, data_dir))


def option_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare next-bill repayment between loans that did and did not accept a payment option."""
    outcomes = read_table(spark, data_dir, "loan_outcomes")
    return repayment.compute_option_follow_up(outcomes, _read_payments(spark, data_dir))


def collections_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up customers, contacts, overdue amounts and acceptance by month and category."""
    return customers.build_collections_rollup(
        read_table(spark, data_dir, "loan_outcomes")
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of the amounts and probabilities in one pass."""
    scores = read_table(spark, data_dir, "loan_scores")
    return sketches.approx_quantiles(_read_payments(spark, data_dir), scores)


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate cumulative distinct customers and loans."""
    monthly_sketches = sketches.build_monthly_sketches(_read_payments(spark, data_dir))
    target_dir = output_dir or new_scratch_path(spark, "output")
    return sketches.estimate_cumulative_distinct_counts(
        export_table(monthly_sketches, target_dir, "monthly_summaries")
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customers whose payment row counts skew joins and training."""
    return sketches.find_heavy_hitter_customers(_read_payments(spark, data_dir))


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_payments")
