import os

import pytest

from logloom.session import build_session, shared_dir


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and the small odd-rows copy), from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("logloom-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    shared_dir(session)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path
