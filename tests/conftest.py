"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyweir.operators.slicing import MAX_ROWS_SETTING
from tallyweir.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    # Use an unusual time zone to catch results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("tallyweir-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables = {name: table.slice(0, 0) for name, table in odd_tables.build().items()}
    return odd_tables.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows_per_task(spark):
    """Yield a setter for the per-task row limit. A low limit makes ordinary keys count as hot."""
    yield lambda max_rows: spark.conf.set(MAX_ROWS_SETTING, str(max_rows))
    spark.conf.unset(MAX_ROWS_SETTING)
