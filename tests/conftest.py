import os

import pytest
from hypothesis import HealthCheck, settings

from linkloom.runtime.session import build_session
from linkloom.sources.destination import Destination
from linkloom.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_dataset
from tests.model.data import Data

# Disable Hypothesis timing checks: Spark saturates the CPU, so per-example timings are unreliable.
settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def harsh_spark(spark):
    """Return a case-sensitive session in a DST time zone, with auto-broadcast joins and ANSI mode disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.ansi.enabled", False)
    session.conf.set("spark.sql.caseSensitive", True)
    return session


@pytest.fixture(scope="session")
def sample():
    return Data(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample():
    return Data(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_dataset(data_dir)
    return Data(data_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    write_edge_case_dataset(data_dir, size=0)
    return Data(data_dir)


@pytest.fixture
def destination(spark, tmp_path):
    return Destination(spark, str(tmp_path / "destination"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path.name, str(tmp_path / "warehouse"))
