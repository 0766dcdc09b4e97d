"""Shared fixtures for the Spark session and input datasets."""

import os
import sys
from contextlib import contextmanager

import pytest

from shelfcast.operators.ordered import ROWS_PER_TASK_CONF
from shelfcast.plans.steps import RETRY_WAIT_CONF
from shelfcast.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables

JAVA_OPTIONS = (
    # Test jobs are too short to benefit from the optimizing JIT compiler.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    # Hadoop spawns a process for every local file it writes, and vfork is the fastest mechanism.
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.showConsoleProgress": "false",
        "spark.ui.liveUpdate.period": "0",
        RETRY_WAIT_CONF: "0",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic input tables with about 20,000 sales rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with many ties, nulls, duplicates and skewed keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every input table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows, keyed by table name, to a new input directory."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides a session config."""

    @contextmanager
    def override_conf(key, value):
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)

    return override_conf


@pytest.fixture
def tiny_tasks(setting):
    """Treat any group of more than five rows as too large for one task."""
    with setting(ROWS_PER_TASK_CONF, 5):
        yield
