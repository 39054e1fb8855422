"""Operator tests on a movie and ratings dataset small enough to verify by hand."""

import math
from functools import partial

import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from reelwise.operators import metrics, recommend, statistics
from reelwise.operators.factors import FactorModel, normalize_vector_schema
from reelwise.operators.health import check_artifact_health
from reelwise.operators.joins import attach_titles
from reelwise.operators.serving import handle_requests
from tests.support import assert_same_rows, make_df, collect_rows

MOVIES = [
    (1, "Red Harbor (1995)", "Action|Drama"),
    (2, "Red Harbor 2 (1999)", "Action|Drama"),
    (3, "Lamp, The (1995)", "Comedy"),
    (4, 'Say "Hi", Zoé (2001)', "Comedy|Drama"),
    (5, "Untitled", "(no genres listed)"),
]
RATINGS = [
    (1, 1, 5.0, 946_684_799),
    (1, 2, 5.0, 946_684_800),
    (1, 3, 1.0, 946_684_900),
    (2, 1, 4.0, 978_307_200),
    (2, 2, 3.0, 978_307_300),
    (2, 2, 5.0, 978_307_400),
    (3, 3, 4.5, 978_307_500),
    (3, 4, 0.5, 978_307_600),
    (4, 4, 3.0, 978_307_700),
]
# Squared IDF weight of a term or genre that appears in one, two or three of the five movies.
IN_ONE, IN_TWO, IN_THREE = (math.log(6 / (n + 1)) ** 2 for n in (1, 2, 3))


@pytest.fixture
def movies(spark):
    return make_df(spark, "movies", MOVIES)


@pytest.fixture
def ratings(spark):
    return make_df(spark, "ratings", RATINGS)


@pytest.fixture
def model(spark):
    user_factors_df = make_df(spark, "user_factors", [(1, [1, 0]), (2, [0.5, 2])])
    movie_factors_df = make_df(
        spark,
        "movie_factors",
        [(1, [5.5, 0]), (2, [1, 1]), (3, [1, 2]), (99, [2, 0.5])],
    )
    return FactorModel(user_factors_df, movie_factors_df, 2)


def collect_column(df, column, order_by):
    return [row[column] for row in df.orderBy(order_by).collect()]


def test_top_rated_and_most_rated_rankings(ratings, movies):
    stats_df = statistics.compute_movie_stats(ratings, min_ratings=2)
    assert collect_column(
        statistics.get_top_rated(stats_df, movies), "avg_rating", "pos"
    ) == pytest.approx([4.5, 13 / 3, 2.75, 1.75])
    assert collect_column(
        statistics.get_most_rated(stats_df, movies, n=3), "movie_id", "pos"
    ) == [2, 1, 3]


def test_genre_means_are_weighted_by_rating_count(ratings, movies):
    expected = [("Drama", 7, 25.5 / 7), ("Action", 5, 4.4), ("Comedy", 4, 2.25)]
    assert_same_rows(
        collect_rows(statistics.compute_genre_stats(ratings, movies)), expected
    )


def test_favorite_movie_ties_break_by_latest_rating(ratings):
    assert collect_column(
        statistics.get_favorite_movies(ratings), "movie_id", "user_id"
    ) == [2, 2, 3, 4]


def test_scores_are_unclipped_and_ties_break_by_smallest_id(model, movies):
    recs_df = attach_titles(recommend.recommend_by_factors(model, 3), movies).filter(
        "user_id = 1"
    )
    expected = [
        (1, 1, 1, 5.5, MOVIES[0][1]),
        (1, 2, 99, 2.0, "movieId=99"),
        (1, 3, 2, 1.0, MOVIES[1][1]),
    ]
    assert sorted(collect_rows(recs_df)) == expected


def test_genre_profiles_are_built_from_liked_movies(ratings, movies):
    drama_score = IN_THREE / (IN_TWO + IN_THREE)
    expected = [
        (1, 1, 4, drama_score),
        (1, 2, 5, 0.0),
        (2, 1, 4, drama_score),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert_same_rows(
        collect_rows(recommend.recommend_by_genre_profile(ratings, movies, k=2)),
        expected,
    )


def test_coverage_counts_recommended_catalogue_movies(model, movies):
    coverage_df = metrics.compute_coverage_by_genre(
        recommend.recommend_by_factors(model, 2), movies
    )
    covered_genres = [
        ("Action", 2, 1, 2, 0.5),
        ("Drama", 3, 1, 2, 1 / 3),
        ("Comedy", 2, 1, 1, 0.5),
    ]
    assert_same_rows(
        collect_rows(coverage_df),
        [*covered_genres, ("(no genres listed)", 1, 0, 0, 0.0)],
    )


def test_cold_start_groups(model, ratings, movies):
    coverage_df = metrics.compute_catalogue_coverage(
        movies, ratings, model.movies, min_ratings=3
    )
    assert_same_rows(
        collect_rows(coverage_df),
        [(True, True, 1, 3, 0.2), (True, False, 2, 4, 0.4), (False, False, 2, 2, 0.4)],
    )


def test_errors_by_genre_exclude_cold_start_ratings(model, ratings, movies):
    abs_errors = [0.5, 4, 1.25, 0.5, 2.5]
    error_metrics = (
        math.sqrt(sum(error**2 for error in abs_errors) / 5),
        sum(abs_errors) / 5,
    )
    expected = [
        ("Action", 5, 5, *error_metrics),
        ("Drama", 7, 5, *error_metrics),
        ("Comedy", 4, 1, 0.0, 0.0),
    ]
    assert_same_rows(
        collect_rows(metrics.compute_errors_by_genre(model.predict(ratings), movies)),
        expected,
    )


def test_nest_and_flatten_recommendations_round_trip(model):
    recs_df = recommend.recommend_by_factors(model)
    nested_df = recommend.nest_recommendations(recs_df)
    assert [
        rec.movie_id for rec in nested_df.filter("user_id = 2").first().recommendations
    ] == [3, 1, 2, 99]
    assert_same_rows(
        collect_rows(recommend.flatten_recommendations(nested_df)),
        collect_rows(recs_df),
    )


def test_request_status_codes(spark, model, movies):
    request_rows = [
        (1, 2, 1),
        (1, 2, 1),
        (2, 2, None),
        (3, 7, 5),
        (4, None, 5),
        (5, 7, 0),
        (6, 1, 51),
    ]
    requests_df = spark.createDataFrame(
        request_rows, "request_id long, user_id long, top_n int"
    )
    status_counts_df = (
        handle_requests(requests_df, model, movies)
        .groupBy("request_id", "status")
        .count()
    )
    assert sorted(collect_rows(status_counts_df)) == [
        (1, 200, 1),
        (2, 200, 4),
        (3, 404, 1),
        (4, 422, 1),
        (5, 422, 1),
        (6, 422, 1),
    ]


def test_error_metrics_match_mllib_evaluator(spark):
    predictions_df = spark.createDataFrame(
        [(4.0, 3.0), (2.0, 4.0), (5.0, 5.0), (1.0, None)], ["rating", "prediction"]
    )
    error_metrics = metrics.compute_error_metrics(predictions_df).first()
    assert tuple(error_metrics) == pytest.approx((4, 3, math.sqrt(5 / 3), 1.0))
    for metric_name in ("rmse", "mae"):
        evaluator = RegressionEvaluator(labelCol="rating", metricName=metric_name)
        assert error_metrics[metric_name] == pytest.approx(
            evaluator.evaluate(predictions_df.dropna())
        )


def test_health_check(spark, model, movies):
    def load(table):
        if table is None:
            raise FileNotFoundError
        return table

    def get_health(*tables):
        return {
            row.artifact: row.ok
            for row in check_artifact_health(
                spark, *(partial(load, t) for t in tables)
            ).collect()
        }

    mixed_length_df = model.movies.union(
        make_df(spark, "movie_factors", [(4, [1, 2, 3])])
    )
    assert get_health(model.users, model.movies, movies) == {
        "user_factors": True,
        "movie_factors": True,
        "movies": True,
    }
    assert get_health(model.users, mixed_length_df, movies) == {
        "user_factors": False,
        "movie_factors": False,
        "movies": True,
    }
    assert get_health(None, model.movies, None) == {
        "user_factors": False,
        "movie_factors": True,
        "movies": False,
    }


def test_vector_columns_are_resolved_by_name_then_by_type(spark):
    schema = "`row.no` int, other array<int>, mid long, uid long, vector array<double>"
    export_df = spark.createDataFrame([(9, [7], 2, 1, [0.5])], schema)
    assert collect_rows(normalize_vector_schema(export_df)) == [(1, [0.5])]
    assert collect_rows(
        normalize_vector_schema(
            export_df.toDF("row.no", "other", "MID", "ID", "Vector")
        )
    ) == [(9, [7.0])]
    with pytest.raises(ValueError, match="no vector column.*uid"):
        normalize_vector_schema(export_df.select("uid"))
    with pytest.raises(ValueError, match="no id column.*vector"):
        normalize_vector_schema(export_df.select("vector"))
