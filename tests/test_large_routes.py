"""Force queries onto their large-table code paths with low thresholds and check they still match the reference SQL."""

import pytest

from reelwise.commands import QUERIES
from tests.support import assert_matches_sql, get_executed_plan
from tests.test_queries import REFERENCE_SQL


@pytest.mark.parametrize(
    "name",
    [
        "favorite_knn_precision",
    ],
)
def test_neighbor_search_does_not_replicate_ratings_per_block(
    spark, odd_dir, configure, written_plans, name
):
    configure(block_vectors=1)
    result_df = QUERIES[name](spark, odd_dir)
    assert not any(
        "partner#" in plan for plan in [*written_plans, get_executed_plan(result_df)]
    )
    assert_matches_sql(result_df, odd_dir, REFERENCE_SQL[name])


@pytest.mark.parametrize(
    "name",
    [
        "predict_ratings_from_factors",
        "stored_model_error",
        "stored_model_error_by_genre",
    ],
)
def test_scoring_does_not_shuffle_vectors_with_ratings(
    spark, odd_dir, no_broadcast, name
):
    result_df = QUERIES[name](spark, odd_dir)
    assert "_user#" not in get_executed_plan(result_df)
    assert_matches_sql(result_df, odd_dir, REFERENCE_SQL[name])
