"""Data profiling, data quality audits and review exports for the five input tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from duecast.jobs.exploration_run import (
    run_exploration,
    write_report,
    write_review_sheets,
)
from duecast.plans import audits, cleaning, coverage, customers, exploration
from duecast.sources.portfolio import Portfolio, read_table
from duecast.sources.scratch import new_scratch_path


def exploration_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all 14 exploration reports and return their row counts."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    return run_exploration(portfolio, output_dir or new_scratch_path(spark, "output"))


def explore_scoring_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the scoring loans: size, customers, nulls, duplicates and months."""
    return exploration.explore_scoring_loans(
        read_table(spark, data_dir, "scoring_loans")
    )


def explore_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw and cleaned outcomes: size, duplicates, months, products and customers."""
    return exploration.explore_outcomes(read_table(spark, data_dir, "loan_outcomes"))


def explore_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payments with and without inactive rows: size, cutoffs, categories and cadences."""
    return exploration.explore_payments(read_table(spark, data_dir, "loan_payments"))


def explore_profiles(
    spark: SparkSession,
    data_dir: str,
    load_date: datetime.date = exploration.YEAR_END_LOAD_DATE,
) -> DataFrame:
    """Report customer coverage for one load date and customer counts per office region."""
    return exploration.explore_profiles(
        read_table(spark, data_dir, "customer_profiles"), load_date
    )


def first_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first score record received for each loan."""
    return cleaning.first_scores(read_table(spark, data_dir, "loan_scores"))


def sort_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each snapshot a global sort position, ordered by customer and then newest first."""
    return customers.sort_profiles(read_table(spark, data_dir, "customer_profiles"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each table."""
    return exploration.preview_rows(Portfolio.from_folder(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return exploration.describe_numeric(Portfolio.from_folder(spark, data_dir))


def null_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns by missing values, before and after cleaning."""
    return exploration.null_ranking(Portfolio.from_folder(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exact duplicates from conflicting versions of the same record."""
    return audits.audit_duplicates(Portfolio.from_folder(spark, data_dir))


def impossible_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid dates, negative amounts, implausible ages and out-of-range probabilities."""
    return audits.audit_invalid_values(Portfolio.from_folder(spark, data_dir))


def category_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of the same category that cleaning does not normalize."""
    return audits.find_spelling_variants(Portfolio.from_folder(spark, data_dir))


def customer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers that are present in one table but missing from another."""
    return coverage.customer_coverage(Portfolio.from_folder(spark, data_dir))


def score_id_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether restructured loans join to scores on the new or the original loan ID."""
    return audits.audit_score_join_keys(Portfolio.from_folder(spark, data_dir))


def amounts_without_payment_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report amounts on undated rows to check that a missing payment date means no payment."""
    return audits.audit_undated_payments(read_table(spark, data_dir, "loan_payments"))


def payment_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored payment status of bills that were paid exactly."""
    return audits.audit_payment_status(read_table(spark, data_dir, "loan_payments"))


def installment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each outcome's installment with the one billed for the same loan and month."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    return audits.installment_reconciliation(portfolio.outcomes, portfolio.payments)


def outcomes_review_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export 25 columns of the raw outcomes for spreadsheet review and read them back."""
    return _export_report(spark, data_dir, output_dir, "outcomes_review_export")


def products_per_segment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the product list and product count for each segment."""
    return _export_report(spark, data_dir, output_dir, "products_per_segment")


def payment_cadence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each loan's billing dates and whether their interval in months is constant."""
    return _export_report(spark, data_dir, output_dir, "payment_cadence")


def review_sheets_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the products per segment and payment cadences as CSV and read both back."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    return write_review_sheets(
        portfolio, output_dir or new_scratch_path(spark, "output")
    )


def _export_report(
    spark: SparkSession, data_dir: str, output_dir: str | None, report: str
) -> DataFrame:
    portfolio = Portfolio.from_folder(spark, data_dir)
    return write_report(
        portfolio, output_dir or new_scratch_path(spark, "output"), report
    )
