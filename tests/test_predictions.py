"""Tests for predictions from factor tables that are too large to broadcast."""

import pytest

from reelwise.operators.factors import FactorModel
from tests.support import assert_same_rows, make_df, get_executed_plan, collect_rows


@pytest.mark.parametrize("drop_cold", [False, True])
def test_predict_does_not_shuffle_vectors_with_ratings(
    spark, configure, no_broadcast, drop_cold
):
    configure(task_rows=30)
    user_factors = {user: [user % 7, 0.5] for user in [*range(20), 2**63 - 1]}
    movie_factors = {movie: [0.25, movie] for movie in range(30)}
    rows = [(n % 23, n % 31, 3.0, n) for n in range(100)] + [
        (1, n, 2.0, None) for n in range(32)
    ]
    rows += [(1, 2, 4.0, 0)] * 60 + [
        (None, 2, 1.0, 0),
        (1, None, None, 0),
        (2**63 - 1, 3, 1.0, 0),
    ]
    factor_dfs = (
        make_df(spark, "user_factors", factors.items())
        for factors in (user_factors, movie_factors)
    )
    predictions_df = FactorModel(*factor_dfs, 2).predict(
        make_df(spark, "ratings", rows), drop_cold
    )

    def expected_prediction(user, movie):
        return (
            user_factors[user][0] * 0.25 + 0.5 * movie
            if user in user_factors and movie in movie_factors
            else None
        )

    assert "_user" not in get_executed_plan(predictions_df)
    expected = [(*row, expected_prediction(*row[:2])) for row in rows]
    assert_same_rows(
        collect_rows(predictions_df),
        [row for row in expected if not drop_cold or row[4] is not None],
        0,
    )
