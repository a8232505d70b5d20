import os
from pathlib import Path

import pytest

from tabsheaf import Store, build_session
from tests import awkward

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "salted"])
def either_join(request, spark):
    """Run a test with automatic broadcast joins enabled, then disabled to simulate tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark session options, and unset them on teardown."""
    changed_options = []

    def set_option(name, value):
        changed_options.append(name)
        spark.conf.set(name, value)

    yield set_option
    for name in changed_options:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def empty_store(spark, tmp_path):
    return Store(spark, str(tmp_path / "new store [1]"))


@pytest.fixture
def store(spark, awkward_dir, tmp_path):
    """Return a copy of the edge-case store that a test can safely modify."""
    return Store.from_tables(spark, awkward_dir).copy_to(str(tmp_path / "store"))
