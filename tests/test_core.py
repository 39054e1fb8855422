from collections import Counter

import pytest

from reelwise.operators.core import compute_k_core
from reelwise.plans import inputs
from reelwise.plans.preparation import dense_rating_core
from tests.support import collect_rows


def reference_k_core(edges, min_movies, min_users):
    edges = set(edges)
    while True:
        user_degrees, movie_degrees = Counter(user for user, _ in edges), Counter(
            movie for _, movie in edges
        )
        remaining_edges = {
            (user, movie)
            for user, movie in edges
            if user_degrees[user] >= min_movies and movie_degrees[movie] >= min_users
        }
        if remaining_edges == edges:
            return sorted(
                [("user", *item) for item in user_degrees.items()]
                + [("movie", *item) for item in movie_degrees.items()]
            )
        edges = remaining_edges


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_k_core_matches_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = collect_rows(
        inputs.load_valid_ratings(spark, data_dir).select("user_id", "movie_id")
    )
    assert sorted(collect_rows(dense_rating_core(spark, data_dir))) == reference_k_core(
        edges, 20, 50
    )


def test_k_core_iteratively_prunes_dangling_path(spark):
    cycle_edges = [(0, 0), (0, 1), (1, 0), (1, 1), (1, 1)]
    path_edges = [(user, movie) for user in range(2, 6) for movie in (user - 1, user)]
    core_df = compute_k_core(
        spark.createDataFrame(cycle_edges + path_edges, "user_id long, movie_id long"),
        2,
        2,
    )
    assert sorted(collect_rows(core_df)) == [
        ("movie", 0, 2),
        ("movie", 1, 2),
        ("user", 0, 2),
        ("user", 1, 2),
    ]
