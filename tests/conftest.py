"""Shared fixtures for the Spark session and the sample data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playlore.scratch import CHECKPOINT_SETTING
from playlore.session import STARTUP_SETTINGS, configure

pytest.register_assert_rewrite("tests.support")

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config(map=STARTUP_SETTINGS)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_folder("sf0.01")
