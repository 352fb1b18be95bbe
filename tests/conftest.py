import os
import tempfile

import pytest

from orderlake.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="orderlake-tests", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """The folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def lake_root(tmp_path):
    return str(tmp_path / "lake")
