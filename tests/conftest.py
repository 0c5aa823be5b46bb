import os
import tempfile

import pytest

from deliverylake.session import build_session

# Folder that holds the sf0.001, sf0.01 and sf0.1 table folders.
DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="deliverylake-warehouse-")})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="deliverylake-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    path = data_root("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows table folder next to the scale folders")
    return path
