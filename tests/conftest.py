import os

import pytest

from shopflow.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="shopflow-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
