import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from allplay.session import build_session
    yield build_session("local[4]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def sf001():
    from tests.support import scale_dir
    return scale_dir("sf0.01")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="allplay-test-")
