import os

import pytest

from blockledger.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and the odd-rows copy beside them)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    if name == "odd":
        return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") \
            if not os.path.isdir(os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")
