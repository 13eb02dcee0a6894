import os
import tempfile

import pytest

from cartlens.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="cartlens-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[*]", app_name="cartlens-tests", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
               "spark.ui.showConsoleProgress": "false",
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture()
def tmp_dir(scratch):
    return tempfile.mkdtemp(prefix="run-", dir=scratch)
