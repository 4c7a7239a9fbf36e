"""Helpers for building small test tables and comparing Spark results with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from duecast import Portfolio
from duecast.sources.schemas import SCHEMAS, column_types, conform_to_schema

ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "double": "float64",
    "string": "string",
}
DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "array<int>": "INTEGER[]",
    "array<bigint>": "BIGINT[]",
    "array<string>": "VARCHAR[]",
}

# Default column values that tests can override: a single complete, active loan.
DEFAULTS = {
    "customer_id": 1,
    "obligation_id": 10,
    "amount": 1000.0,
    "paid_before_due": 0.0,
    "installment": 100.0,
    "total_paid": 100.0,
    "contacts": 1,
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in column_types(name).items()}
    )
    rows_with_defaults = [{"seq": seq} | DEFAULTS | row for seq, row in enumerate(rows)]
    return pa.Table.from_pylist(rows_with_defaults, schema)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build an input DataFrame conformed to its schema; ``seq`` defaults to the row index."""
    return conform_to_schema(spark.createDataFrame(make_arrow_table(name, rows)), name)


def portfolio(spark: SparkSession, **tables: list[dict]) -> Portfolio:
    return Portfolio(spark, lambda name: table(spark, name, tables.get(name, [])))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def read_prediction_file(output_dir: Path) -> list[tuple[str, int]]:
    """Read the prediction file for 2024-02-05 without Spark and return its sorted rows."""
    rows = []
    for part_file in (output_dir / "respuesta_corrida_2024_2_5.txt").glob("part-*"):
        header, *lines = part_file.read_text().splitlines()
        assert header == "ID var_rpta_alt"
        rows += [
            (loan_id, int(prediction)) for loan_id, prediction in map(str.split, lines)
        ]
    return sorted(rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the DuckDB result in column names, column order, types and rows."""
    expected = run_sql(sql, data_dir)
    expected_schema = list(zip(expected.columns, map(str, expected.types)))
    assert [(name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes] == expected_schema
    assert_same_rows(values(df), expected.fetchall())


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted


def _sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, list):
            return False, [sort_key(item) for item in value]
        return value is None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
