"""Tests that each job with a SQL definition matches its columns, types and rows exactly."""

import pytest

from martwright.catalog import all_jobs
from martwright.definitions import list_definition_names, definition
from martwright.session import run_concurrently
from tests.support import assert_matches_sql, list_scratch_tables

JOBS = {
    name: job for name, job in all_jobs().items() if name in list_definition_names()
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(spark, name, sample, messy, empty):
    def check_job(source):
        assert_matches_sql(JOBS[name](spark, source), source, definition(name))

    tables_before = list_scratch_tables(spark)
    sources = [sample, messy, empty]
    run_concurrently(spark, check_job, sources)
    assert len(list_scratch_tables(spark) - tables_before) <= len(
        sources
    ), "more than the results was left"
