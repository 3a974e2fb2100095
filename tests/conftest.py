import os
import tempfile

import pytest

from roomcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, driver_memory="8g")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="roomcast-tests-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="roomcast-run-")
