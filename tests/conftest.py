import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stockpot.session import configured, get_local_session
from stockpot.settings import BLOCK_ROWS_KEY, BROADCAST_BYTES_KEY, WHOLE_FILE_BYTES_KEY
from tests import kitchen

NO_BROADCAST_CONF = {
    BROADCAST_BYTES_KEY: "-1",
    BLOCK_ROWS_KEY: "12",
    WHOLE_FILE_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_local_session(cores=4)
    # Use an unusual offset to catch jobs that assume the session time zone is UTC.
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasting, treat every file as large and use a small block size."""
    with configured(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with both the small-table and large-table query plans."""
    with configured(spark, NO_BROADCAST_CONF if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def kitchen_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return kitchen.write(tmp_path_factory.mktemp("kitchen"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])
