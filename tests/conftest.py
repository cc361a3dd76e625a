import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from table_helpers import DATA_ROOT

@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="martforge-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("martforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(DATA_ROOT, "sf0.001")
