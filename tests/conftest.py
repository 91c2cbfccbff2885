import os
import tempfile

import pytest

from tillcast.session import build_session
from sql_comparison import data_root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tillcast-test-")
    session = build_session("local[4]", app_name="tillcast-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "6g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
