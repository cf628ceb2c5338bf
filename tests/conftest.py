import os

import pytest

from fraudlens.session import get_local_session
from tests.support import FakeTopic


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_dir = str(tmp_path_factory.mktemp("shared"))
    session = get_local_session(
        8, {"spark.driver.memory": "6g", "spark.checkpoint.dir": checkpoint_dir}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Sample tables that are large enough to train a meaningful model on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    """Sample tables with more than 100,000 usable payments."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def small_data_dir():
    """The smallest sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def folder(tmp_path):
    """An empty output directory for each test."""
    return str(tmp_path)


@pytest.fixture
def feed(spark, tmp_path_factory):
    """An empty fake topic."""
    return FakeTopic(spark, str(tmp_path_factory.mktemp("topic")))
