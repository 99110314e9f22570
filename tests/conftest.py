import os
import tempfile

import pytest

from lapwise.session import build_session


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="lapwise-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[8]", shuffle_partitions=8, app_name="lapwise-tests",
                            warehouse=os.path.join(scratch, "warehouse"), driver_memory="12g")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
