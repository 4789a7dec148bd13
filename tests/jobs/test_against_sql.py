"""Check that every job with a reference SQL query returns the same result as that query."""

import pytest

from fitloom.plans.catalogue import all_jobs, get_job_sql
from tests.comparing import assert_same_table, run_sql

CASES = [
    pytest.param(sql, id=name, marks=pytest.mark.job(name))
    for name, job in all_jobs().items()
    if (sql := get_job_sql(job))
]


@pytest.mark.parametrize("sql", CASES)
def test_job_matches_reference_sql(finished_job, data_dir, sql):
    assert_same_table(finished_job.rows, run_sql(sql, data_dir))
