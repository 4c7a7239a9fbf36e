"""Spark session configuration for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Joins rely on adaptive query execution to broadcast small tables and split skewed partitions.
    "spark.sql.adaptive.enabled": True,
    "spark.sql.adaptive.skewJoin.enabled": True,
    # Use RocksDB: streaming state has one entry per loan or customer, too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.ui.enabled": False,
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder configured with ``SPARK_CONF``.

    The master, resource sizing and scratch directory are left to the cluster configuration.
    """
    return SparkSession.builder.appName("duecast").config(map=SPARK_CONF)
