"""Readers for the five loan portfolio tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duecast.concurrency import map_concurrently
from duecast.sources.schemas import (
    FEED_TABLES,
    SCHEMAS,
    conform_to_schema,
    require_columns,
)
from duecast.sources.stored import COMMIT_COLUMN, AppendTable
from duecast.sources.warehouse import WarehouseTables

TABLE_NAMES = tuple(FEED_TABLES.values())


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read and conform a job-managed table, falling back to ``<data_dir>/<table>.parquet``."""
    return conform_to_schema(_read_stored(spark, data_dir, table), table)


def published_scorecards(spark: SparkSession, model_dir: str) -> AppendTable:
    """Return the table of published scorecards; the latest commit is the active version."""
    return AppendTable(
        spark, f"{model_dir}/scorecard", f"weight_id bigint, {SCHEMAS['scorecard']}"
    )


class Portfolio:
    """Lazily loads each table and conforms it to its declared schema.

    Tables are read from the session catalog by default. Pass ``table_loader`` to resolve table
    names another way, for example with the ``get`` method of a dict of DataFrames.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_loader: Callable[[str], DataFrame] | None = None,
    ):
        self.spark = spark
        self._open_table = table_loader or spark.table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Portfolio":
        """Create a portfolio from ``<data_dir>/<table>.parquet`` or from extracts loaded there."""
        return cls(spark, partial(_read_stored, spark, data_dir))

    def tables(self, names: Sequence[str] = TABLE_NAMES) -> dict[str, DataFrame]:
        """Return the requested tables keyed by name (all five by default)."""
        self.check_schemas(names)
        return {name: self._opened[name] for name in names}

    def table(self, name: str) -> DataFrame:
        return self.tables([name])[name]

    def check_schemas(self, names: Sequence[str] = TABLE_NAMES) -> None:
        """Load and validate the tables, reporting all missing columns in a single error."""
        to_load = [name for name in names if name not in self._opened]
        raw_tables = dict(
            zip(to_load, map_concurrently(self.spark, self._open_table, to_load))
        )
        require_columns(raw_tables)
        self._opened |= {
            name: conform_to_schema(df, name) for name, df in raw_tables.items()
        }

    @property
    def scoring(self) -> DataFrame:
        """The loans to classify."""
        return self.table("scoring_loans")

    @property
    def outcomes(self) -> DataFrame:
        """Whether a payment option was accepted, per overdue loan and month."""
        return self.table("loan_outcomes")

    @property
    def payments(self) -> DataFrame:
        """Billed and paid amounts per loan and cutoff date."""
        return self.table("loan_payments")

    @property
    def profiles(self) -> DataFrame:
        """Demographic snapshots per customer and load."""
        return self.table("customer_profiles")

    @property
    def scores(self) -> DataFrame:
        """Probabilities from three upstream models, per loan and month."""
        return self.table("loan_scores")


def _read_stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    if table in TABLE_NAMES:
        warehouse = WarehouseTables(spark, data_dir)
        if load_ids := warehouse.register.commits():
            return warehouse.read(table, load_ids)
    elif table == "scorecard":
        scorecards = published_scorecards(spark, data_dir)
        if versions := scorecards.commits():
            return scorecards.read(versions[-1:]).drop(COMMIT_COLUMN)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
