"""Exports for users and downstream systems, each written to a named path in an output directory.

Each writer overwrites any existing output of the same name, leaves the rest of the directory
untouched and returns a DataFrame that reads back the written data.
"""

import datetime
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, isnull, lit, nullif, to_json

# File name (no zero padding in the date) and header required by the downstream consumer.
PREDICTION_FILE = "respuesta_corrida_{date.year}_{date.month}_{date.day}.txt"
PREDICTION_HEADER = ("ID", "var_rpta_alt")

# Stay below the spreadsheet limit of 1,048,576 rows.
SHEET_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_table(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a report as Parquet, preserving all data types, including arrays."""
    path = f"{output_dir}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def export_sheet(
    rows: DataFrame, output_dir: str, name: str, keep_empty_text: bool = False
) -> DataFrame:
    """Write a report as UTF-8 CSV files that each fit within the spreadsheet row limit.

    Whitespace, quotes and line breaks are preserved, and arrays are serialized as JSON. Nulls and
    empty strings become empty fields; set ``keep_empty_text`` to write empty strings as ``""``.
    """
    path = f"{output_dir}/{name}"
    array_dtypes = {
        column: dtype for column, dtype in rows.dtypes if dtype.startswith("array")
    }
    string_columns = [
        column
        for column, dtype in rows.dtypes
        if dtype == "string" and not keep_empty_text
    ]
    serialized = rows.withColumns(
        {column: to_json(column) for column in array_dtypes}
        | {column: nullif(column, lit("")) for column in string_columns}
    )
    writer = serialized.write.mode("overwrite").option(
        "maxRecordsPerFile", SHEET_ROWS_PER_FILE
    )
    writer.csv(path, **_CSV_OPTIONS)
    # Use a nullValue sentinel absent from the data so only unquoted empty fields are read as null.
    written = rows.sparkSession.read.csv(
        path,
        serialized.schema,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )
    return written.withColumns(
        {column: from_json(column, dtype) for column, dtype in array_dtypes.items()}
    )


def export_predictions(
    predictions: DataFrame, output_dir: str, run_date: datetime.date
) -> DataFrame:
    """Write ``id`` and ``prediction`` to the space-delimited prediction file for ``run_date``.

    Raises ``ValueError`` if any prediction is null, leaving any existing file untouched. This check
    requires an extra scan, so pass a materialized DataFrame.
    """
    if not predictions.filter(isnull("prediction")).isEmpty():
        raise ValueError(
            f"Some loans have no prediction; the file of {run_date} was not written"
        )
    file_name = PREDICTION_FILE.format(date=run_date)
    path = f"{output_dir}/{file_name}"
    output = predictions.select("id", "prediction").toDF(*PREDICTION_HEADER)
    output.write.mode("overwrite").csv(path, sep=" ", header=True)
    written = predictions.sparkSession.read.csv(
        path, output.schema, sep=" ", header=True
    )
    return written.select(lit(file_name), "*").toDF("output_name", "id", "prediction")
