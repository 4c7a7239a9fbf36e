"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCRATCH_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path below the folder that the session names in ``spark.checkpoint.dir``.

    Paths are grouped by application id, so that a retention rule can expire finished runs.
    """
    root = spark.conf.get(SCRATCH_SETTING, None) or _default_root(spark)
    app_id = spark.sparkContext.applicationId
    return f"{root.rstrip('/')}/duecast/{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Unlike a cache or an RDD checkpoint, the scan supports column pruning and has a measured size,
    which lets Spark decide safely whether it is small enough to broadcast.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, schema: str, **columns: Sequence
) -> DataFrame:
    """Create a DataFrame from driver-side values, such as a list of report names."""
    return spark.createDataFrame(pa.table(columns), schema)


def _default_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SCRATCH_SETTING} to a folder that all executors share"
        )
    return _local_root()


@cache
def _local_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='duecast-')}"
