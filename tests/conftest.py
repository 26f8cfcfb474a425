import os
import tempfile

import pytest

from roadflow.session import build_session, checkpoint_dir


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables in {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="roadflow-tests", shuffle_partitions=8)
    if not checkpoint_dir(session):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadflow-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for stored tables of one test."""
    return tempfile.mkdtemp(prefix="roadflow-test-")
