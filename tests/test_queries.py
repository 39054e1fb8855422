"""Every query with a reference SQL statement must return the same result as that statement."""

import sys
from collections import Counter

import pytest

from reelwise.commands import QUERIES
from tests.support import (
    assert_matches_sql,
    assert_scalable,
    get_executed_plan,
    collect_rows,
    write_tables,
)

REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, written_plans, name, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, REFERENCE_SQL[name])
    assert_scalable(*written_plans, get_executed_plan(result_df))


@pytest.mark.parametrize(
    "name",
    [
        "ratings_with_titles",
        "requested_user_histories",
        "predict_ratings_from_factors",
        "serve_recommendation_requests",
    ],
)
def test_query_matches_reference_sql_with_salted_joins(
    spark, odd_dir, no_broadcast, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, REFERENCE_SQL[name])


@pytest.mark.parametrize(
    ("name", "n_rows"),
    {
        "dense_rating_core": 0,
        "split_ratings_two_stage": 0,
        "approx_yearly_profile": 0,
        "retrain_and_serve_requests": 0,
    }.items(),
)
def test_query_without_sql_runs_on_empty_tables(spark, empty_dir, name, n_rows):
    assert len(QUERIES[name](spark, empty_dir).collect()) == n_rows


def test_hot_key_detection_does_not_materialize_ratings(
    spark, odd_dir, no_broadcast, written_plans
):
    QUERIES["ratings_with_titles"](spark, odd_dir)
    assert not written_plans


@pytest.mark.parametrize("n_ratings", [400, 1600])
def test_user_histories_are_cleaned_in_bounded_partitions(
    spark, tmp_path, configure, n_ratings
):
    configure(task_rows=100)
    ratings = [
        (n % 3, n, rating, 0) for n in range(n_ratings // 2) for rating in (2.0, 4.0)
    ]
    data_dir = write_tables(
        tmp_path, ratings=ratings, rec_requests=[(n, None, n % 2, 5) for n in range(4)]
    )
    histories_df = QUERIES["requested_user_histories"](spark, data_dir)
    assert (
        max(
            Counter(
                collect_rows(histories_df.selectExpr("spark_partition_id()"))
            ).values()
        )
        <= 100
    )
    assert_matches_sql(
        histories_df, data_dir, REFERENCE_SQL["requested_user_histories"]
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="user_factors"):
        QUERIES["serve_recommendation_requests"](spark, str(tmp_path))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    QUERIES["stored_model_error"](spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(rating,0.5)" in plan
    assert "struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
