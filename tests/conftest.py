"""Fixtures shared by all tests."""

import os

import pytest

from creatorloom.session import build_session
from tests.support.awkward import EdgeCaseData
from tests.support.tables import write_tables


@pytest.fixture(scope="session", autouse=True)
def no_real_database():
    """Unset the JDBC URL so tests never connect to a database from the developer's environment."""
    with pytest.MonkeyPatch.context() as patch:
        patch.delenv("CREATORLOOM_JDBC_URL", raising=False)
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a time zone far from UTC with daylight saving."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark):
    """Create a session without auto-broadcast or partition coalescing to get large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> str:
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables() -> dict:
    return EdgeCaseData(7).tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
