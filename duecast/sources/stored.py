"""Parquet tables with atomic commits, so a job can be safely interrupted at any point.

Each write goes to its own numbered directory and only becomes visible to readers once Spark writes
the ``_SUCCESS`` marker. Concurrent writers to the same table are not supported.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from duecast.operators.records import first_per_key
from duecast.sources.files import glob_paths

COMMIT_COLUMN = "commit_no"
COMPACT_AFTER_COMMITS = 20


class AppendTable:
    """A table stored as numbered commits. Reusing a commit number overwrites that commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, {COMMIT_COLUMN} bigint"
        self._partition_by = partition_by

    def commits(self) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        markers = glob_paths(self._spark, f"{self._path}/{COMMIT_COLUMN}=*/_SUCCESS")
        return sorted(
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def next_commit(self) -> int:
        return max(self.commits(), default=-1) + 1

    def has(self, commit_no: int) -> bool:
        """Return whether a commit is complete, without listing the other commits."""
        return bool(glob_paths(self._spark, f"{self._folder(commit_no)}/_SUCCESS"))

    def write(self, df: DataFrame, commit_no: int) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .partitionBy(*self._partition_by)
            .parquet(self._folder(commit_no))
        )

    def read(self, commits: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits (all by default), including the ``commit_no`` column."""
        paths = [
            self._folder(n) for n in (self.commits() if commits is None else commits)
        ]
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths)

    def _folder(self, commit_no: int) -> str:
        return f"{self._path}/{COMMIT_COLUMN}={commit_no}"


class UpsertTable:
    """A merge-on-read table with one row per key, supporting upserts with null-safe key matching.

    Upserts write only the changed rows, which reads merge into the latest full snapshot. The
    changes are compacted into a new snapshot every ``compact_after`` versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = COMPACT_AFTER_COMMITS,
    ):
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self._changes = AppendTable(
            spark, f"{path}/changes", f"{schema}, is_deleted boolean"
        )
        self._keys = keys
        self._compact_after = compact_after

    def version(self) -> int:
        """Return the latest committed version, or -1 if the table has never been written."""
        return max(self._snapshots.commits() + self._changes.commits(), default=-1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (the latest by default), isolated from later writes."""
        version = self.version() if version is None else version
        snapshot = [n for n in self._snapshots.commits() if n <= version][-1:]
        pending = [
            n
            for n in self._changes.commits()
            if max(snapshot, default=-1) < n <= version
        ]
        base_df = self._snapshots.read(snapshot).drop(COMMIT_COLUMN)
        if not pending:
            return base_df
        changes = self._changes.read(pending)
        join_condition = [base_df[key].eqNullSafe(changes[key]) for key in self._keys]
        latest_changes = first_per_key(changes, self._keys, [desc(COMMIT_COLUMN)])
        upserts = latest_changes.filter(~col("is_deleted")).select(base_df.columns)
        return base_df.join(changes, join_condition, "left_anti").unionByName(upserts)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by committing ``df`` as a new snapshot version."""
        self._snapshots.write(df, self.version() + 1)

    def apply(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Apply ``upserts`` and ``deletes`` by key as a single version (the next by default)."""
        version = self.version() + 1 if version is None else version
        changes = upserts.withColumn("is_deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self._keys, lit(True).alias("is_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.write(changes, version)
        if version - max(self._snapshots.commits(), default=-1) >= self._compact_after:
            self._snapshots.write(self.read(version), version)
