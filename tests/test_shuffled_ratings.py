"""With broadcast joins disabled, nearest-neighbour searches must not rejoin all ratings at every step."""

import pytest

from reelwise.commands import QUERIES
from tests.support import assert_matches_sql
from tests.test_queries import REFERENCE_SQL


@pytest.mark.parametrize(
    "name",
    [
        "favorite_knn_precision",
    ],
)
def test_ratings_are_packed_into_blocks_without_join(
    spark, odd_dir, configure, no_broadcast, written_plans, name
):
    configure(block_vectors=1)
    result = QUERIES[name](spark, odd_dir)
    assert any("pack_entries" in plan and "Join" not in plan for plan in written_plans)
    assert_matches_sql(result, odd_dir, REFERENCE_SQL[name])
