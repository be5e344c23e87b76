"""Test that each job with an equivalent SQL query matches DuckDB's result for that query."""

import pytest

from rollvault.catalog import JOBS, equivalent_sql
from rollvault.jobs import standing
from tests.support.tables import assert_rows

JOBS_WITH_SQL = [name for name, job in JOBS.items() if equivalent_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, data, name):
    sql = equivalent_sql(JOBS[name])
    expected_columns, expected_rows = data.query(sql)
    result_df = getattr(standing, name, JOBS[name])(spark, data.path)
    rows = result_df.collect()

    assert result_df.columns == expected_columns
    assert_rows(rows, expected_rows)
    if "\nORDER BY" in sql:
        assert [row[0] for row in rows] == [row[0] for row in expected_rows]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_equivalent_sql_returns_rows_on_generated_data(awkward, name):
    assert awkward.query(equivalent_sql(JOBS[name]))[1]
