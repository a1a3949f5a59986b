import os

import pytest

from postlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        # Tests run many short queries, for which the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("postlens-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that tiny inputs are partitioned like large ones."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(scope="session")
def tiny_data():
    return _get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return _get_data_folder("sf0.01")


def _get_data_folder(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"
