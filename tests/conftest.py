import os

import pytest

from riskloom.models.development import DevelopmentSet
from riskloom.operators.preprocessing import prepare
from riskloom.session import build_session
from tests.portfolio import COLUMNS, LocalRows, make_synthetic_accounts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Allow one retry per task to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def cluster_plans(spark):
    """Disable partition coalescing and automatic broadcast joins, so small tables are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def prepared(spark):
    return prepare(make_synthetic_accounts(spark), COLUMNS)


@pytest.fixture(scope="session")
def development(prepared):
    return DevelopmentSet(prepared)


@pytest.fixture(scope="session")
def local(development):
    return LocalRows.of(development)
