"""Spark session and data directory fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from limnoflow.session import start_session
from limnoflow.sizes import MAX_BROADCAST_OPTION, MAX_GROUP_OPTION
from limnoflow.sources.stores import DIRECT_ACCESS_OPTION
from tests.awkward import make_edge_case_tables
from tests.support import write_tables

# Without its native library, Hadoop starts a process for every local file that it creates.
JVM_OPTIONS = "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark():
    """Session in a non-UTC time zone that has a DST transition within the test data."""
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Session that forces the large-data code paths: broadcasts are off and groups are split."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_OPTION, "-1")
    session.conf.set(MAX_GROUP_OPTION, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(
    scope="session", params=["true", "false"], ids=["direct", "through Spark"]
)
def any_access(request, spark):
    """Session parametrized by file access mode: directly from tasks, or only through Spark."""
    session = spark.newSession()
    session.conf.set(DIRECT_ACCESS_OPTION, request.param)
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic tables, large enough to train models on."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables with edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
