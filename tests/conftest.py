"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from factloom import build_session
from factloom.sources import Table
from tests.sample_data import EDGE_CASE_SOURCES, arrow_table, write_sources

# Each Hypothesis example runs a Spark job, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a session in a time zone with daylight saving, to catch results that depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: spark.createDataFrame(arrow_table(schema, rows), schema)


@pytest.fixture(scope="session")
def sources(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes a data directory from rows per source; unspecified sources are empty."""
    return lambda **rows_by_source: write_sources(
        tmp_path_factory.mktemp("sources"), rows_by_source
    )


@pytest.fixture(scope="session")
def awkward_dir(sources) -> str:
    return sources(**EDGE_CASE_SOURCES)


@pytest.fixture(scope="session")
def empty_dir(sources) -> str:
    return sources()


def _generated_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _generated_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _generated_dir("sf0.1")


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the generated, handwritten edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def run(
    spark, medium_dir, awkward_dir, empty_dir
) -> Callable[[Callable, str], DataFrame]:
    """Return a job runner that uses default arguments. Runs on the three shared datasets are concurrent and cached."""
    data_dirs = (medium_dir, awkward_dir, empty_dir)

    @cache
    def run_on_datasets(job):
        with ThreadPoolExecutor() as pool:
            return {
                path: pool.submit(inheritable_thread_target(spark)(job), spark, path)
                for path in data_dirs
            }

    return lambda job, data_dir: (
        run_on_datasets(job)[data_dir].result()
        if data_dir in data_dirs
        else job(spark, data_dir)
    )


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a helper that makes the named table's next publish fail after its files have been written."""

    def inject_failure(table_name):
        original_publish = Table._publish
        pending_failures = {table_name}

        def failing_publish(self, *args):
            if self.spec.name in pending_failures:
                pending_failures.clear()
                raise InterruptedError(table_name)
            original_publish(self, *args)

        monkeypatch.setattr(Table, "_publish", failing_publish)

    return inject_failure
