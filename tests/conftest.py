from __future__ import annotations

import os
from pathlib import Path

import pytest

from millbook import create_session
from tests.messy_data import write_messy_extracts
from tests.support import write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Xms4g -XX:+AlwaysPreTouch -XX:+UseTransparentHugePages -XX:+UseParallelGC",
        # Some tests drop a stage's output more often than the retry limit of a real cluster would allow.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        # Retain job and stage history for tests that inspect job metrics.
        "spark.ui.retainedJobs": "100000",
        "spark.ui.retainedStages": "100000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_messy_extracts(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture
def extracts(tmp_path_factory):
    """Return a factory that writes a source directory from a few rows per table.

    Omitted columns are null and omitted tables are empty.
    """
    return lambda **tables: write_extracts(tmp_path_factory.mktemp("extracts"), tables)
