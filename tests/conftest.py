from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from holdfast.catalog import discover_jobs
from holdfast.operators.reshape import create_local_df
from holdfast.session import build_session
from holdfast.sources.store import Store
from tests import sample_data

# Make small inputs exercise large-scale code paths: many partitions and batches, and no automatic broadcast joins.
LARGE_SCALE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}
_CONCURRENT_JOBS = 4


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_df(spark, rows, schema)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def store(spark, output) -> Store:
    return Store(spark, output)


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_at_scale(configure) -> None:
    configure(LARGE_SCALE_SETTINGS)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write small versions of all ten tables with nulls, duplicates, orphan rows, skewed keys and edge-case text."""
    return sample_data.write_tables(
        tmp_path_factory.mktemp("awkward"), sample_data.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write empty versions of all ten tables."""
    return sample_data.write_tables(tmp_path_factory.mktemp("empty"), {})


class JobResult(NamedTuple):
    folder: str
    columns: list[tuple[str, str]]
    rows: list[tuple]


@pytest.fixture(scope="module")
def _job_runs(request, spark):
    """Submit the jobs for the module's selected tests. Small jobs mostly wait, so they run concurrently."""

    def run_job(job: str, tables: str, data_dir: str) -> JobResult:
        session = spark.newSession()
        for name, value in LARGE_SCALE_SETTINGS.items() if tables == "awkward" else ():
            session.conf.set(name, value)
        result_df = discover_jobs()[job](session, data_dir)
        return JobResult(data_dir, result_df.dtypes, result_df.collect())

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        (t.callspec.params["job"], t.callspec.params["tables"])
        for t in tests
        if "job_result" in t.fixturenames
    ]
    pool = ThreadPoolExecutor(_CONCURRENT_JOBS)
    yield {
        (job, tables): pool.submit(
            run_job, job, tables, request.getfixturevalue(tables)
        )
        for job, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def job_result(_job_runs, job: str, tables: str) -> JobResult:
    """Return the result of `job` on the dataset fixture named by `tables`. The test must parametrize both."""
    return _job_runs[job, tables].result()
