import os
import uuid

import pytest

from darkstore.jobs import RUN_SETTING
from darkstore.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("darkstore-tests", master="local[4]", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        shared = str(tmp_path_factory.mktemp("checkpoints"))
        session.sparkContext.setCheckpointDir(shared)
    # Each test session writes its job outputs apart from earlier sessions.
    session.conf.set(RUN_SETTING, f"tests-{uuid.uuid4().hex[:12]}")
    yield session


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(data_root(), "sf0.01")
