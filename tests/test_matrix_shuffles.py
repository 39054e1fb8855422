"""Preparing ratings for a neighbor search must use as few shuffles as possible and no row-level sort."""

import pytest

from reelwise.commands import QUERIES
from reelwise.operators.cleaning import clean_ratings, clean_ratings_by_pair
from tests.support import assert_matches_sql
from tests.test_queries import REFERENCE_SQL


@pytest.mark.parametrize(
    "name",
    [
        "favorite_knn_precision",
    ],
)
def test_ratings_are_packed_into_blocks_without_sort(
    spark, odd_dir, configure, no_broadcast, written_plans, name
):
    configure(block_vectors=1, task_rows=1000)
    result_df = QUERIES[name](spark, odd_dir)
    matrix_plans = [
        plan
        for plan in written_plans
        if "pack_entries" in plan or ("LeftSemi" in plan and "avg_rating" in plan)
    ]
    assert len(matrix_plans) >= 2 and not any(
        "Sort " in plan for plan in matrix_plans[:2]
    )
    assert_matches_sql(result_df, odd_dir, REFERENCE_SQL[name])
