"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tapledger.session import build_session
from tests.messy import write_messy_tables
from tests.settings import SLICING_SETTINGS, session_setting


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session tuned for many small queries, in a non-UTC time zone to catch zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=SLICING_SETTINGS)
def slicing(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Parametrize a test over the per-key scan strategies."""
    with ExitStack() as stack:
        for key, value in SLICING_SETTINGS[request.param].items():
            stack.enter_context(session_setting(spark, key, value))
        yield request.param


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_messy_tables(tmp_path_factory.mktemp("empty"), seed=0, size=0)
