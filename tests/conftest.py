from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from landfall import build_session
from tests.odd_export import EdgeCaseExport
from tests.support import Lake, export_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a shared Spark session that retries failed tasks as a cluster would.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_export(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return EdgeCaseExport(tmp_path_factory.mktemp("export")).write()


@pytest.fixture(params=["usual", "odd"])
def data_dir(request: pytest.FixtureRequest, odd_export: str) -> str:
    """Return an export folder, parametrized over realistic data and generated edge cases."""
    return odd_export if request.param == "odd" else export_dir("sf0.01")


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, tmp_path)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session configuration for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
