"""Warehouse tables that store loaded CSV extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from duecast.sources.extracts import STATUSES, feed_columns
from duecast.sources.schemas import FEED_TABLES
from duecast.sources.stored import COMMIT_COLUMN, AppendTable

_QUARANTINE_SCHEMA = """
    feed string, file string, line_id bigint, line_no bigint, line_text string, reason string,
    at_fault string"""
_FILE_REGISTRY_SCHEMA = f"""
    feed string, file string, {", ".join(f"n_{status} bigint" for status in STATUSES)},
    missing_columns string, fingerprint bigint, last_line_id bigint"""
_FEED_BY_TABLE = {table: feed for feed, table in FEED_TABLES.items()}


class WarehouseTables:
    """The per-feed ``typed`` tables, the ``quarantine`` table and the file registry (``register``).

    Each has one commit per load. A file's ``last_line_id`` is its feed's maximum in that load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.register = AppendTable(spark, f"{path}/files", _FILE_REGISTRY_SCHEMA)
        self.quarantine = AppendTable(spark, f"{path}/quarantine", _QUARANTINE_SCHEMA)
        self.typed = {}
        for feed, table in FEED_TABLES.items():
            columns = ", ".join(map(" ".join, feed_columns(feed).items()))
            self.typed[feed] = AppendTable(
                spark, f"{path}/{table}", f"line_id long, {columns}"
            )

    def read(self, table: str, load_ids: Sequence[int]) -> DataFrame:
        """Read a table's rows from the given loads, using ``line_id`` as ``seq`` (arrival order)."""
        df = self.typed[_FEED_BY_TABLE[table]].read(load_ids)
        return df.drop(COMMIT_COLUMN).withColumnRenamed("line_id", "seq")
