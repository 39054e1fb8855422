"""Tests that compare approximate queries with exact results."""

import pytest
from reelwise.plans import exploration, sql
from tests.support import collect_rows, run_sql

ALL_USERS_MATRIX_CTE = "matrix AS (SELECT movie_id, user_id, avg(rating) AS avg_rating FROM clean GROUP BY ALL)"


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_yearly_profile_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statement = f"""
        WITH {sql.VALID_RATINGS_CTE}
        SELECT period, count(*), min(rating), max(rating), count(DISTINCT user_id), count(DISTINCT movie_id)
        FROM (SELECT *, unnest(['all', coalesce({sql.YEAR}::VARCHAR, 'unknown')]) AS period FROM valid) GROUP BY period
    """
    approx_rows = sorted(
        collect_rows(exploration.approx_yearly_profile(spark, data_dir))
    )
    for approx_row, exact_row in zip(
        approx_rows, sorted(run_sql(data_dir, statement)[1]), strict=True
    ):
        assert approx_row[:4] == exact_row[:4]
        assert approx_row[4:] == pytest.approx(exact_row[4:], rel=0.02)
