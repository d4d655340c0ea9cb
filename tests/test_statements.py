"""Tests that every job with a reference SQL query matches DuckDB's result for that query."""

from __future__ import annotations

from importlib import resources

import pytest

from aislekit import plans, streaming
from aislekit.jobs import discover_jobs, get_reference_sql
from tests.support import assert_tables_equal, run_sql

SQL_JOBS = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(spark, any_dir, name):
    job = SQL_JOBS[name]
    assert_tables_equal(job(spark, any_dir), run_sql(get_reference_sql(job), any_dir))


def test_every_sql_file_belongs_to_a_job():
    sql_files = [
        file.name
        for package in (plans, streaming)
        for file in (resources.files(package) / "sql").iterdir()
    ]
    assert sorted(sql_files) == sorted(f"{name}.sql" for name in SQL_JOBS)
