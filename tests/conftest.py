"""Shared fixtures: the Spark session, sample tables, and factories for test input."""

import os
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from curul.session import build_session
from curul.sources.literals import create_local_dataframe
from curul.sources.warehouse import Warehouse
from tests import side_by_side
from tests.odd_tables import generate_edge_case_tables
from tests.raw_folders import write_raw_folder

pytest.register_assert_rewrite("tests.comparison")


def pytest_configure(config: pytest.Config) -> None:
    if not config.pluginmanager.is_registered(side_by_side):
        config.pluginmanager.register(side_by_side)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "6g",
        # The tests run thousands of stages, all too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Madrid",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> str:
    return write_raw_folder(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def blank(spark, tmp_path_factory) -> str:
    """Return an input folder with empty tables and header-only sheets."""
    headers = [
        row
        for row in generate_edge_case_tables(seed=1)["hoja_fila"]
        if row["fila"] == 1
    ]
    return write_raw_folder(tmp_path_factory.mktemp("blank"), {"hoja_fila": headers})


@pytest.fixture(scope="session")
def inputs(sample, odd, blank) -> dict[str, str]:
    return {"sample": sample, "odd": odd, "blank": blank}


@pytest.fixture(scope="session")
def raw_folder(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that builds an input folder from rows keyed by table name. Other tables are empty."""
    base_dir = tmp_path_factory.mktemp("raw")
    return lambda **tables: write_raw_folder(
        Path(tempfile.mkdtemp(dir=base_dir)), tables
    )


@pytest.fixture(scope="session")
def frame(spark) -> Callable:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def apply(frame) -> Callable:
    """Return a helper that applies a column function to strings and maps each input to its result."""
    return lambda function, texts: dict(
        frame("text string", zip(texts)).select("text", function("text")).collect()
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str | None]], None]]:
    """Yield a function that overrides session settings until the test ends. A value of None unsets the setting."""
    original_settings = {}

    def override_settings(settings: dict[str, str | None]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
