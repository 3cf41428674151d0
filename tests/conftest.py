import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from starmart.session import build_session

    s = build_session("local[4]", shuffle_partitions=4, **{"spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        d = tempfile.mkdtemp(prefix="starmart-test-")
        s.sparkContext.setCheckpointDir(d)
    yield s


@pytest.fixture(scope="session")
def root():
    return data_root()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="starmart-run-")
