"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the file and directory paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism to avoid launching one task per directory.

    Has no effect if the session already configures the listing parallelism.
    """
    if spark.conf.get(LISTING_TASKS_SETTING, None) is not None:
        yield
        return
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set(LISTING_TASKS_SETTING, LISTING_TASKS_PER_CORE * cores)
    try:
        yield
    finally:
        spark.conf.unset(LISTING_TASKS_SETTING)


def change_suffixes(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Replace file suffixes in an output directory, since Spark writers set their own extensions."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    for file in (status.getPath() for status in file_system.listStatus(path)):
        if (name := file.toString()).endswith(old_suffix):
            _, new_path = _resolve_hadoop_path(
                spark, name.removesuffix(old_suffix) + new_suffix
            )
            if not file_system.rename(file, new_path):
                raise OSError(f"Could not rename {name}")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
