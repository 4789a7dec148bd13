"""Fixtures for tests that select a job with ``@pytest.mark.job``. Small jobs mostly wait, so they run concurrently."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pytest
from pyspark import inheritable_thread_target

from fitloom.plans.catalogue import all_jobs
from tests.jobs.made_up_tables import write_tables

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@dataclass(frozen=True)
class JobResult:
    rows: pa.Table
    plan: str
    output_dir: str


def _sorted_by_key(arrow_table: pa.Table, key_cols: tuple[str, ...]) -> pd.DataFrame:
    result = arrow_table.to_pandas()
    assert not result.duplicated(list(key_cols)).any()
    return result.sort_values(list(key_cols), ignore_index=True)


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    if name := request.config.getoption("--tables"):
        return f"{request.getfixturevalue('test_data_dir')}/{name}"
    return write_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="package")
def started_jobs(request, spark, data_dir, tmp_path_factory):
    jobs = all_jobs()
    output_root = tmp_path_factory.mktemp("outputs")

    def run_job(name: str) -> JobResult:
        job = jobs[name]
        output_dir = str(output_root / name)
        options = (
            {"output_dir": output_dir}
            if "output_dir" in inspect.signature(job).parameters
            else {}
        )
        result = job(spark, data_dir, **options)
        return JobResult(
            result.toArrow(),
            result._jdf.queryExecution().executedPlan().toString(),
            output_dir,
        )

    job_names = dict.fromkeys(
        mark.args[0]
        for item in request.session.items
        for mark in item.iter_markers("job")
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(inheritable_thread_target(spark)(run_job), name)
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def finished_job(request, started_jobs):
    """Return the result of the marked job's default run, asserting that its plan has no unscalable operators."""
    result = started_jobs[request.node.get_closest_marker("job").args[0]].result()
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in result.plan
    ]
    return result


@pytest.fixture
def outcome(finished_job):
    """Return a function that gets the marked job's rows, sorted by the given key columns."""
    return lambda *key_cols: _sorted_by_key(finished_job.rows, key_cols)


@pytest.fixture
def out(finished_job):
    """Return the marked job's output directory."""
    return finished_job.output_dir


@pytest.fixture
def run(spark, data_dir):
    """Return a function that runs a job by name with custom options and returns its rows sorted by the key columns."""
    return lambda name, *key_cols, **options: _sorted_by_key(
        all_jobs()[name](spark, data_dir, **options).toArrow(), key_cols
    )


@pytest.fixture
def table(data_dir):
    """Return a function that reads an input table, sorted by its first column."""

    def read_table(name: str) -> pd.DataFrame:
        df = pd.read_parquet(f"{data_dir}/{name}.parquet")
        return df.sort_values(df.columns[0], ignore_index=True)

    return read_table
