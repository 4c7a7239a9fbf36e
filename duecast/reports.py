"""Run named queries on a table directory or a warehouse of loaded extracts and export results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from duecast.concurrency import map_concurrently
from duecast.queries import get_query_catalog
from duecast.sources.exports import export_sheet, export_table

EXPORTERS = {"parquet": export_table, "csv": export_sheet}


class ReportError(RuntimeError):
    """Raised when a report name is unknown or a report fails."""


def run_reports(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    output_dir: str,
    output_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Write each report to ``output_dir/<name>``, overwriting existing output, and read it back.

    An unknown name raises ``ReportError`` before anything is written.
    """
    queries, names = get_query_catalog(), list(dict.fromkeys(names))
    if unknown := [name for name in names if name not in queries]:
        raise ReportError(f"There is no report named {', '.join(unknown)}")

    def write_report(name: str) -> DataFrame:
        try:
            return EXPORTERS[output_format](
                queries[name](spark, data_dir), output_dir, name
            )
        except Exception as error:
            raise ReportError(f"The report {name} has failed: {error}") from error

    return dict(zip(names, map_concurrently(spark, write_report, names)))
