import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from duecast.operators import joins
from tests.messy import generate_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return input directories for the samples, a small edge-case dataset and an empty dataset."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{name: str(samples_dir / name) for name in ("sf0.001", "sf0.01", "sf0.1")},
        "messy": write_tables(
            tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Force large-table plans by disabling broadcast joins and shuffle partition coalescing."""
    monkeypatch.setattr(joins, "MAX_PREFILTER_KEYS", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
