import os
from pathlib import Path

import pytest

from streamlens.session import build_session
from tests import awkward
from tests.support import create_skew_test_session, write_tables


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with a half-hour offset and daylight saving time to expose any reliance on UTC.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
    }
    session = build_session("streamlens-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    return create_skew_test_session(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the shared sample tables."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the directory of the shared sample tables with ten times as many streams."""
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write small synthetic tables with ties, boundary values, nulls and duplicates, and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=7)
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
