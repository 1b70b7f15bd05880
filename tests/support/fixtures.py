"""Pytest plugin providing Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.support.dataset import Dataset
from tests.support.odd_rows import write_empty_tables, write_odd_tables
from tidevault.operators.timeline import MIN_CHUNK_ROWS_SETTING
from tidevault.session import build_session

TABLE_WRITERS = {"odd_rows": write_odd_tables, "no_rows": write_empty_tables}
_MAX_CONCURRENT_JOBS = 3


def pytest_addoption(parser: pytest.Parser) -> None:
    help_text = f"the inputs for whole jobs: folders of TEST_DATA_DIR, {' or '.join(TABLE_WRITERS)}"
    parser.addoption("--tables", default="sf0.01,odd_rows", help=help_text)


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "tables" in metafunc.fixturenames:
        extra = [
            name
            for mark in metafunc.definition.iter_markers("also_on")
            for name in mark.args
        ]
        metafunc.parametrize(
            "tables",
            list(
                dict.fromkeys([*metafunc.config.getoption("tables").split(","), *extra])
            ),
        )


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Schedule tests that block on `job_runs` last, so other tests run while the jobs execute."""
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        # On tables this small, full JIT optimization takes longer than running the code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[6]", settings)


@pytest.fixture(scope="session")
def harsh_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a DST time zone and a chunk size that splits hot keys even in small tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set(MIN_CHUNK_ROWS_SETTING, "5")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory) -> Callable[[str], Dataset]:
    """Return a cached loader that reads a named dataset from TEST_DATA_DIR or generates it with `TABLE_WRITERS`."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])

    @cache
    def load_dataset(name: str) -> Dataset:
        if name not in TABLE_WRITERS:
            return Dataset(data_dir / name)
        folder = tmp_path_factory.mktemp(name)
        TABLE_WRITERS[name](folder, like=data_dir / "sf0.001")
        return Dataset(folder)

    return load_dataset


@pytest.fixture(scope="session")
def odd(datasets: Callable[[str], Dataset]) -> Dataset:
    return datasets("odd_rows")


@pytest.fixture
def data(datasets: Callable[[str], Dataset], tables: str) -> Dataset:
    return datasets(tables)


@pytest.fixture(scope="session", autouse=True)
def job_runs(
    request: pytest.FixtureRequest, spark, harsh_spark, datasets
) -> Iterator[dict]:
    """Submit jobs for all selected tests that use `result`. Small jobs are mostly idle, so they run concurrently."""

    def run_job(job: Callable, session: SparkSession, folder: str) -> pa.Table:
        return job(session, folder).toArrow()

    test_params = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    yield {
        (job, tables): pool.submit(
            run_job,
            job,
            harsh_spark if tables in TABLE_WRITERS else spark,
            datasets(tables).folder,
        )
        for job, tables in dict.fromkeys(
            (params["job"], params["tables"]) for params in test_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_runs: dict, job: Callable, tables: str) -> pa.Table:
    """Wait for `job` to finish on `tables` and return its output."""
    return job_runs[job, tables].result()
