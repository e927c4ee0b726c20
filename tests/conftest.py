import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return folder


@pytest.fixture(scope="session")
def spark():
    from faultline.session import local_session, ship_package, use_checkpoint_dir

    session = local_session(cores=8, shuffle_partitions=8, app="faultline-tests")
    session.sparkContext.setLogLevel("ERROR")
    use_checkpoint_dir(session, tempfile.mkdtemp(prefix="faultline-test-ck-"))
    ship_package(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="faultline-test-")
