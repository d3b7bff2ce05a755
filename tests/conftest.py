import os
import sys
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path[:0] = [os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                os.path.dirname(os.path.abspath(__file__))]

from oracle import data_root


@pytest.fixture(scope="session")
def spark():
    from aeroloom.session import build_session

    work = tempfile.mkdtemp(prefix="aeroloom-tests-")
    session = build_session(
        app="aeroloom-tests", master="local[8]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": work, "spark.ui.showConsoleProgress": "false",
               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
