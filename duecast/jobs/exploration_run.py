"""Generate all exploration reports in one run: profiles, audits and review exports."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duecast.concurrency import map_concurrently
from duecast.operators.joins import union_all
from duecast.plans import audits, billing, cleaning, coverage, exploration
from duecast.sources.exports import export_sheet, export_table
from duecast.sources.portfolio import Portfolio
from duecast.sources.scratch import materialize, create_local_dataframe

log = logging.getLogger(__name__)

REPORTS: dict[str, Callable[[Portfolio], DataFrame]] = {
    "describe_numeric": exploration.describe_numeric,
    "null_ranking": exploration.null_ranking,
    "preview_rows": exploration.preview_rows,
    "explore_scoring_loans": lambda tables: exploration.explore_scoring_loans(
        tables.scoring
    ),
    "explore_outcomes": lambda tables: exploration.explore_outcomes(tables.outcomes),
    "explore_payments": lambda tables: exploration.explore_payments(tables.payments),
    "explore_profiles": lambda tables: exploration.explore_profiles(tables.profiles),
    "first_scores": lambda tables: cleaning.first_scores(tables.scores),
    "amounts_without_payment_date": lambda tables: audits.audit_undated_payments(
        tables.payments
    ),
    "payment_status_audit": lambda tables: audits.audit_payment_status(tables.payments),
    "customer_coverage": coverage.customer_coverage,
    "outcomes_review_export": lambda tables: exploration.select_outcomes_for_review(
        tables.outcomes
    ),
    "products_per_segment": lambda tables: exploration.products_per_segment(
        tables.payments
    ),
    "payment_cadence": lambda tables: billing.payment_cadence(tables.payments),
}
REVIEW_SHEETS = ("products_per_segment", "payment_cadence")
# Reports exported for use in a spreadsheet; all others are written as Parquet.
SPREADSHEET_EXPORTS = {
    "outcomes_review_export": export_sheet,
    **dict.fromkeys(REVIEW_SHEETS, partial(export_sheet, keep_empty_text=True)),
}


def write_report(
    portfolio: Portfolio, output_dir: str, report: str, rows: DataFrame | None = None
) -> DataFrame:
    """Write one of ``REPORTS`` under its name, overwriting existing output, and read it back.

    Pass ``rows`` to reuse a DataFrame already built for the report.
    """
    exporter = SPREADSHEET_EXPORTS.get(report, export_table)
    return exporter(
        REPORTS[report](portfolio) if rows is None else rows, output_dir, report
    )


def write_review_sheets(portfolio: Portfolio, output_dir: str) -> DataFrame:
    """Write both ``REVIEW_SHEETS``, read them back and union them with a ``sheet`` name column."""

    def write_sheet(name: str) -> DataFrame:
        return write_report(portfolio, output_dir, name).select(
            lit(name).alias("sheet"), "*"
        )

    products, cadences = map_concurrently(portfolio.spark, write_sheet, REVIEW_SHEETS)
    return products.unionByName(cadences, allowMissingColumns=True)


def run_exploration(portfolio: Portfolio, output_dir: str) -> DataFrame:
    """Write all reports and return their row counts. A failed report fails the run."""
    portfolio.check_schemas()
    spark = portfolio.spark
    payment_reports = _build_payment_reports(portfolio)

    def write_and_tag(report: str) -> DataFrame:
        report_df = write_report(
            portfolio, output_dir, report, payment_reports.get(report)
        )
        return report_df.select(lit(report).alias("report"))

    tagged_rows = union_all(map_concurrently(spark, write_and_tag, REPORTS))
    counts_by_report = dict(tagged_rows.groupBy("report").count().collect())
    counts = [counts_by_report.get(report, 0) for report in REPORTS]
    for report, n_rows in zip(REPORTS, counts):
        log.info("%s: wrote %d rows", report, n_rows)
    return create_local_dataframe(
        spark, "report string, n_rows bigint", report=list(REPORTS), n_rows=counts
    )


def _build_payment_reports(portfolio: Portfolio) -> dict[str, DataFrame]:
    """Build the ``REPORTS`` that can share two scans of payments, by far the largest table."""
    payments = portfolio.payments
    preaggregated, cadence = map_concurrently(
        portfolio.spark,
        partial(materialize, purpose="exploration"),
        [
            exploration.preaggregate_payments(payments),
            billing.payment_cadence(payments),
        ],
    )
    return {
        "null_ranking": exploration.null_ranking(portfolio, preaggregated),
        "explore_payments": exploration.explore_payments(
            payments, preaggregated, cadence
        ),
        "amounts_without_payment_date": audits.audit_undated_payments(preaggregated),
        "payment_status_audit": audits.audit_payment_status(preaggregated),
        "products_per_segment": exploration.products_per_segment(preaggregated),
        "payment_cadence": cadence,
    }
