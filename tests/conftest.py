import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import write_tables
from tillhouse.schemas import SOURCE_TABLES
from tillhouse.session import build_session
from tillhouse.warehouse.core import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    mount_dir = tmp_path_factory.mktemp("mounted")
    session = build_session(
        "tests",
        # Retry failed tasks once to mimic cluster behavior.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Mount a file system with its own URI scheme (viewfs) that only Spark can access.
            "spark.hadoop.fs.viewfs.mounttable.cluster.link./data": mount_dir.as_uri(),
            # Results must not depend on the session time zone, and skewed keys must be split
            # without forcing the skew join optimization.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SOURCE_TABLES, [])
    )


class FakeClock:
    """A test clock that is advanced manually."""

    def __init__(self):
        self.now = datetime(2026, 4, 1)

    def __call__(self) -> datetime:
        return self.now

    def advance(self, **duration) -> datetime:
        self.now += timedelta(**duration)
        return self.now


@pytest.fixture
def clock() -> FakeClock:
    return FakeClock()


@pytest.fixture
def warehouse(spark, tmp_path, clock) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"), clock)
