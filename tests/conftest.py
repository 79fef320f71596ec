import os

import pytest

from riskframe.config import SearchSettings
from riskframe.session import create_session
from tests.awkward_tables import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--all-trials",
        action="store_true",
        help="also run searches and the build with all 20 trials",
    )


@pytest.fixture(params=[2, SearchSettings().n_trials], ids="{} trials".format)
def search_settings(request):
    """Return the default search spaces. A full search trains thousands of trees, so it requires --all-trials."""
    if request.param > 2 and not request.config.getoption("--all-trials", False):
        pytest.skip("needs --all-trials")
    return SearchSettings(n_trials=request.param)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # On tables this small, the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    """Run the test against both the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that query plans match those for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
