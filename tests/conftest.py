import os
import tempfile

import pytest

from scorebook.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    builder = SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4")
    builder = builder.config("spark.driver.memory", "4g")
    builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="scorebook-test-ckpt-"))
    builder = builder.config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="scorebook-test-wh-"))
    builder.getOrCreate()
    session = build_session(shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def tiny():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def small():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_folder("odd")
