"""Tests that every job with a SQL definition returns the same result as that query."""

import pytest

from rollbook.cli import discover_jobs
from rollbook.jobs.sql import build_job_queries
from tests.support.compare import assert_same_rows, run_sql

DEFINITIONS = build_job_queries()


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition(spark, data_dir, name):
    result_df = discover_jobs()[name](spark, data_dir)
    expected = run_sql(DEFINITIONS[name], data_dir)
    assert expected.num_rows > 0
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
