from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from barloom.runtime.session import build_session
from barloom.runtime.sizing import BROADCAST_ROWS_SETTING, GROUP_ROWS_SETTING
from barloom.sources.store import Store
from tests.builders import settings
from tests.invented_market import write_synthetic_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a DST time zone, since results must not depend on the time zone."""
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def market(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of synthetic market data in which a long lower shadow predicts a rise."""
    data_dir = tmp_path_factory.mktemp("market")
    write_synthetic_market(data_dir)
    return str(data_dir)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so small inputs use the plans for hot keys and large lookups."""
    overrides = {
        BROADCAST_ROWS_SETTING: "1",
        GROUP_ROWS_SETTING: "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run the test once with the small-input plans and once with the large-input plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
