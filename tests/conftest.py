import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="loadbay-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    from pyspark.sql import SparkSession

    s = (
        SparkSession.builder.master("local[4]")
        .appName("loadbay-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    from loadbay.session import configure

    configure(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_zone(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def zone01(data_dir):
    return os.path.join(data_dir, "sf0.01")
