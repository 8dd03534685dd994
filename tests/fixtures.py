"""Shared pytest fixtures for the Spark session and the register datasets."""

import os

import pytest

from flatkin.session import build_session
from tests.odd_rows import write_empty_register, write_edge_case_register
from tests.support import Register

# Tuned for tests: the optimising JIT compiler costs more than it saves on short queries, and Hadoop spawns
# a process for each of the many small files written.
_JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-Djdk.lang.Process.launchMechanism=vfork"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _JAVA_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("flatkin-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to get the query plans used for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def built_register(tmp_path_factory):
    return Register(write_edge_case_register(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def empty_register(tmp_path_factory):
    return Register(write_empty_register(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session", params=["built", "sf0.001"])
def register(request):
    if request.param == "built":
        return request.getfixturevalue("built_register")
    return Register(os.path.join(os.environ["TEST_DATA_DIR"], request.param))
