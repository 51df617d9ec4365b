"""Shared fixtures for the Spark session, dataset directories and job results."""

import ast
import inspect
import logging
import os
import threading
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from platecast.operators.bounded import create_small_table
from platecast.session import build_session
from platecast.sources.workspace import Workspace
from tests.support import DuckDBReference
from tests.town import generate_source_tables, write_tables

_MAX_CONCURRENT_JOBS = 4
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "10g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


@dataclass(frozen=True)
class JobResult:
    """A job's result table, output workspace and logged report lines."""

    table: pa.Table
    workspace: Workspace
    reports: list[str]

    def reported(self, title: str) -> dict:
        """Parse the metrics from the report with this title. Exactly one report must match."""
        (metrics,) = (
            line.removeprefix(f"{title}: ")
            for line in self.reports
            if line.startswith(f"{title}: ")
        )
        call = ast.parse(f"figures({metrics})", mode="eval").body
        return {
            keyword.arg: ast.literal_eval(keyword.value) for keyword in call.keywords
        }

    def by(self, *keys: str) -> pd.DataFrame:
        """Return the rows indexed and sorted by ``keys``, which must form a unique key."""
        return (
            self.table.to_pandas()
            .set_index(list(keys), verify_integrity=True)
            .sort_index()
        )


class _ReportCollector(logging.Handler):
    """Logging handler that collects report lines per thread."""

    def __init__(self):
        super().__init__()
        self._lines = defaultdict(list)
        logging.getLogger("platecast.report").setLevel(logging.INFO)
        logging.getLogger("platecast.report").addHandler(self)

    def emit(self, record: logging.LogRecord) -> None:
        self._lines[record.thread].append(record.getMessage())

    def take(self) -> list[str]:
        """Return and clear the report lines logged by the current thread."""
        return self._lines.pop(threading.get_ident(), [])


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", _SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, so joins shuffle as they would on a cluster."""
    session = spark.newSession()
    session.conf.set(_BROADCAST_THRESHOLD_KEY, -1)
    return session


@pytest.fixture
def table(spark) -> Callable:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_small_table(spark, rows, schema)


@pytest.fixture(scope="session")
def folder_of(spark, tmp_path_factory) -> Callable[[str], str]:
    """Return a function that resolves the directory of the synthetic ``town`` dataset or one under ``TEST_DATA_DIR``.

    Set ``TEST_TABLES`` to a dataset name to run every job test on that dataset instead.
    """
    town_dir = write_tables(tmp_path_factory.mktemp("town"), generate_source_tables())

    def resolve_dataset_dir(name: str) -> str:
        name = os.environ.get("TEST_TABLES", name)
        return (
            town_dir
            if name == "town"
            else os.path.join(os.environ["TEST_DATA_DIR"], name)
        )

    return resolve_dataset_dir


@pytest.fixture(scope="session")
def expected_in(folder_of) -> Callable[[str], DuckDBReference]:
    return cache(lambda name: DuckDBReference(folder_of(name)))


@pytest.fixture
def expected(request, expected_in) -> DuckDBReference:
    """Return the DuckDB reference for the dataset used by the test's job."""
    marker = request.node.get_closest_marker("job")
    return expected_in(marker.kwargs.get("data", "town") if marker else "town")


@pytest.fixture(scope="session", autouse=True)
def outcomes(request, spark, shuffling, folder_of, tmp_path_factory):
    """Submit the jobs of all selected tests to a thread pool, since one job on small data leaves most cores idle."""

    def create_session_from(base_session: SparkSession) -> SparkSession:
        session = base_session.newSession()
        session.conf.set(
            _BROADCAST_THRESHOLD_KEY, base_session.conf.get(_BROADCAST_THRESHOLD_KEY)
        )
        return session

    def run_job(
        job: Callable,
        out_dir: str,
        data: str = "town",
        shuffle: bool = False,
        **job_kwargs,
    ) -> JobResult:
        if "out_dir" in inspect.signature(job).parameters:
            job_kwargs["out_dir"] = out_dir
        result_df = job(
            create_session_from(shuffling if shuffle else spark),
            folder_of(data),
            **job_kwargs,
        )
        return JobResult(
            result_df.toArrow(), Workspace(spark, out_dir), report_collector.take()
        )

    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    futures = {}
    report_collector = _ReportCollector()

    def get_or_submit_job(marker: pytest.Mark) -> Future:
        if repr(marker) not in futures:
            futures[repr(marker)] = pool.submit(
                run_job,
                *marker.args,
                str(tmp_path_factory.mktemp("out")),
                **marker.kwargs,
            )
        return futures[repr(marker)]

    for item in request.session.items:
        for marker in item.iter_markers("job"):
            get_or_submit_job(marker)
    yield get_or_submit_job
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, outcomes) -> JobResult:
    """Wait for the job specified by the test's ``job`` marker and return its result."""
    return outcomes(request.node.get_closest_marker("job")).result()
