"""Micro-batch history, partitioned and compacted to minimize what each new batch has to scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duecast.sources.stored import COMMIT_COLUMN, AppendTable

FOLD_EVERY = 16


class MonthlyAppendLog:
    """An append log partitioned by ``month``. Batch IDs must be contiguous from 0.

    Compaction is tiered: every ``FOLD_EVERY`` commits at one level are merged into one commit at
    the next. Both the number of directories to read and the write amplification grow
    logarithmically with the number of batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any interrupted attempt, and read it back."""
        self._level(0).write(rows, batch_id)
        return self._folded(0, [batch_id])

    def before(self, batch_id: int, delivery: DataFrame) -> DataFrame:
        """Read all batches before ``batch_id``, filtered to the months present in ``delivery``."""
        months = [row.month for row in delivery.select("month").distinct().collect()]
        rows = self._folded(0, [])
        level = 0
        remaining = batch_id
        while remaining:
            uncompacted = range(remaining - remaining % FOLD_EVERY, remaining)
            rows = rows.unionByName(self._folded(level, uncompacted))
            level = level + 1
            remaining = remaining // FOLD_EVERY
        return rows.filter(col("month").isin(months))

    def _folded(self, level: int, commits: Sequence[int]) -> DataFrame:
        table = self._level(level)
        for commit_no in commits:
            if level and not table.has(commit_no):
                source_commits = range(
                    commit_no * FOLD_EVERY, (commit_no + 1) * FOLD_EVERY
                )
                table.write(
                    self._folded(level - 1, source_commits).hint("rebalance", "month"),
                    commit_no,
                )
        return table.read(commits).drop(COMMIT_COLUMN)

    def _level(self, level: int) -> AppendTable:
        return AppendTable(
            self._spark, f"{self._path}/level_{level}", self._schema, ["month"]
        )
