"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing the sample tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.builders import TIMEZONES, make_city_table
from waymarts.operators.gazetteer import Gazetteer
from waymarts.session import session_builder
from waymarts.sources.cities import get_valid_cities

# Test inputs are too small to benefit from the JVM's optimizing (C2) compiler.
_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session with the project config and a time zone results must not depend on."""
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _JIT_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing sf0.001, sf0.01 and sf0.1, or skip the test if unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def cities(spark) -> Gazetteer:
    """Return a gazetteer of the cities defined in :mod:`tests.builders`."""
    return Gazetteer(
        get_valid_cities(spark.createDataFrame(make_city_table()), TIMEZONES)
    )


@pytest.fixture(scope="module")
def background() -> Iterator[ThreadPoolExecutor]:
    """Yield a thread pool for slow cases. Small Spark jobs mostly wait, so they parallelize well."""
    pool = ThreadPoolExecutor(4)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def settings(spark) -> Iterator:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def writes(settings, monkeypatch) -> list[tuple[str, str]]:
    """Record the path and physical plan of every Parquet write during a test."""
    settings({"spark.sql.maxMetadataStringLength": 2000})
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        recorded_writes.append(
            (path, writer._df._jdf.queryExecution().executedPlan().toString())
        )
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes
