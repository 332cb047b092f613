"""Every job with a reference SQL query returns the same result as that query."""

from pathlib import Path

import pytest
from reeltally.jobs import discover_jobs, get_reference_sql
from tests.helpers import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        JOBS_WITH_SQL[name](spark, data_dir), JOBS_WITH_SQL[name], data_dir
    )
