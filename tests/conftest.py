import os
import tempfile

import pytest

from furrow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "furrow-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="furrow-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="furrow-out-")
