"""Shared fixtures for the Spark session and test extracts."""

import os
from pathlib import Path

import pytest

from issuetrail import defaults
from issuetrail.session import build_session
from issuetrail.sources.scratch import SHARED_FOLDER_SETTING
from tests.support.awkward import make_edge_case_tables
from tests.support.extracts import write_extract
from tests.support.sample import SAMPLE
from tests.support.settings import NO_BROADCAST, session_settings

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn1g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    # Fail tests on codegen compile errors instead of falling back to slower execution.
    "spark.sql.codegen.fallback": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session", autouse=True)
def sample_defaults():
    """Use the sample's run date and project lists as job defaults."""
    defaults.configure(SAMPLE)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins to exercise the join path used for large tables."""
    with session_settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(scope="session")
def samples():
    """The folder containing the sample extracts, one per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample extracts")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples):
    """The smallest sample extract."""
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """A small extract made up mostly of edge cases."""
    return write_extract(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """An extract whose tables have no rows."""
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path):
    """A temporary output path for a job."""
    return str(tmp_path / "target")
