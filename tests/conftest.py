import os
import tempfile

import pytest

from urnestat.session import build_session


def data_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR (which must be set; there is no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("urnestat-tests", master="local[8]", shuffle_partitions=8,
                            driver_memory="8g")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="urnestat-test-")


@pytest.fixture()
def many_partitions(spark):
    """Small tables stay in as many partitions as large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
