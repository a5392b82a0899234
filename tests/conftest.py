import os
import tempfile

import pytest

from podium.session import build_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="podium-tests-")
    session = build_session(
        "local[8]",
        "podium-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": work, "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
