import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from boreline.session import build_session
from boreline.settings import BROADCAST_BYTES, SHUFFLE_ROWS, TASK_ROWS

OPTIONS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    # On inputs this small, the optimising JIT compiler costs more than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", OPTIONS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """A session with thresholds low enough for small inputs to exercise the large-scale code paths.

    Implicit cross joins are disabled. The time zone has daylight saving and a half-hour offset,
    neither of which should affect results.
    """
    session = spark.newSession()
    session.conf.set(TASK_ROWS, "64")
    session.conf.set(BROADCAST_BYTES, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.crossJoin.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def small_tasks(spark):
    """A session with one shuffle partition and a target of about 100 rows per task."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS, "64")
    session.conf.set(SHUFFLE_ROWS, "100")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def pool():
    executor = ThreadPoolExecutor(5)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def start_queries_early(request):
    """Start the required query fixtures up front so they run in the background during other tests."""
    for name in ("ordinary", "awkward", "empty"):
        if any(name in item.fixturenames for item in request.session.items):
            request.getfixturevalue(name)
