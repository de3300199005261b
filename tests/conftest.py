import os
import tempfile

import pytest

from duescope.session import build_session, has_checkpoint_dir


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="duescope-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not has_checkpoint_dir(s):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="duescope-ckpt-"))
    yield s
    s.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="duescope-test-")
