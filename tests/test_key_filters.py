"""Filtering ratings by keys that are too large to broadcast must not make any task buffer its ratings."""

from reelwise.commands import QUERIES
from tests.support import assert_matches_sql, get_executed_plan
from tests.test_queries import REFERENCE_SQL


def test_user_histories_are_filtered_without_sort(spark, odd_dir, no_broadcast):
    histories_df = QUERIES["requested_user_histories"](spark, odd_dir)
    assert "Sort" not in get_executed_plan(histories_df)
    assert_matches_sql(histories_df, odd_dir, REFERENCE_SQL["requested_user_histories"])
