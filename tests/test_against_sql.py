"""Test that every job with an equivalent SQL statement matches the result computed by DuckDB."""

import pytest

from tests.support import assert_same_rows, run_reference_sql
from worthcast.plans.statements import sql_statements


@pytest.mark.parametrize("name", sql_statements())
@pytest.mark.parametrize("shop", ["medium_dir", "awkward_dir"])
def test_job_matches_reference_sql(request, started_jobs, shop, name):
    columns, rows = started_jobs[shop, name].result()
    expected = run_reference_sql(name, request.getfixturevalue(shop))
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
