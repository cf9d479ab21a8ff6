import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from eventloom.session import build_session
    session = build_session("local[4]", "eventloom-tests", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None):
        # Test sessions without a configured shared folder get a private one.
        path = tempfile.mkdtemp(prefix="eventloom-tests-")
        session.conf.set("spark.checkpoint.dir", path)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
