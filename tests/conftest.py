import os
from pathlib import Path

import pytest

from tests.support import connect_duckdb
from velolake.session import build_session, session_options


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to run the jobs on",
    )
    parser.addoption(
        "--spark-conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an extra Spark setting",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so test in one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
        **dict(
            setting.split("=", 1)
            for setting in request.config.getoption("--spark-conf")
        ),
    }
    session = build_session("local[*]", options)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def small_data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins."""
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
