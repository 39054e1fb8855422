"""Evaluation of the stored model and the k-NN baseline: prediction error, ranking quality and catalogue coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import evaluation, metrics, recommend
from reelwise.plans import inputs, sql


def predict_ratings_from_factors(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    n_factors: int = inputs.N_FACTORS,
) -> DataFrame:
    """Add the stored model's prediction to each valid rating. Predictions are null for cold-start users and movies."""
    return inputs.load_factor_model(spark, data_dir, models_dir, n_factors).predict(
        inputs.load_valid_ratings(spark, data_dir)
    )


PREDICT_RATINGS_FROM_FACTORS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.VECTORS_CTE} SELECT valid.*, {sql.PREDICTION} AS prediction FROM valid {sql.VECTOR_JOINS}
"""


def stored_model_error(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    n_factors: int = inputs.N_FACTORS,
) -> DataFrame:
    """Compute the stored model's RMSE and MAE over all valid ratings that have a prediction."""
    return metrics.compute_error_metrics(
        _predict_valid_ratings(spark, data_dir, models_dir, n_factors)
    )


STORED_MODEL_ERROR_SQL = f"WITH {sql.VALID_RATINGS_CTE}, {sql.VECTORS_CTE} SELECT {sql.ERROR_METRICS} FROM valid {sql.VECTOR_JOINS}"


def stored_model_error_by_genre(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    n_factors: int = inputs.N_FACTORS,
) -> DataFrame:
    """Compute the stored model's error metrics per genre, to identify where it performs worst."""
    predictions = _predict_valid_ratings(spark, data_dir, models_dir, n_factors)
    return metrics.compute_errors_by_genre(
        predictions, inputs.load_catalogue(spark, data_dir)
    )


STORED_MODEL_ERROR_BY_GENRE_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.VECTORS_CTE}, {sql.CATALOGUE_CTE}, {sql.MOVIE_GENRES_CTE}
SELECT genre, {sql.ERROR_METRICS} FROM valid JOIN pieces USING (movie_id) {sql.VECTOR_JOINS} GROUP BY genre
"""


def recommendation_precision(
    spark: SparkSession,
    data_dir: str,
    cut: int = inputs.EXPORT_TIME,
    models_dir: str | None = None,
    n_factors: int = inputs.N_FACTORS,
) -> DataFrame:
    """Compute the stored model's per-user precision@10 and recall@10 against movies liked at or after ``cut``."""
    model = inputs.load_factor_model(spark, data_dir, models_dir, n_factors)
    return evaluation.model_precision(
        model, inputs.load_valid_ratings(spark, data_dir), cut
    )


RECOMMENDATION_PRECISION_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.ALL_SCORES_CTE},
seen AS (SELECT * FROM valid WHERE ts < {inputs.EXPORT_TIME}),
relevant AS (
    SELECT DISTINCT user_id, movie_id FROM valid ANTI JOIN seen USING (user_id, movie_id)
    WHERE ts >= {inputs.EXPORT_TIME} AND rating >= 4),
lists AS {sql.top_k_subquery("scores ANTI JOIN seen USING (user_id, movie_id)", "user_id", "score", "movie_id", 10)}
SELECT user_id, count(*) AS n_relevant, count(pos) AS n_hits,
    n_hits / 10 AS precision_at_10, n_hits / n_relevant AS recall_at_10
FROM relevant SEMI JOIN user_vectors USING (user_id) LEFT JOIN lists USING (user_id, movie_id) GROUP BY user_id
"""


def recommendation_coverage(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    n_factors: int = inputs.N_FACTORS,
) -> DataFrame:
    """Compute per-genre catalogue coverage of the stored model's top-10 recommendations."""
    recs = recommend.recommend_by_factors(
        inputs.load_factor_model(spark, data_dir, models_dir, n_factors)
    )
    return metrics.compute_coverage_by_genre(
        recs, inputs.load_catalogue(spark, data_dir)
    )


RECOMMENDATION_COVERAGE_SQL = f"""
WITH {sql.ALL_SCORES_CTE}, {sql.CATALOGUE_CTE}, {sql.MOVIE_GENRES_CTE},
lists AS {sql.top_k_subquery("scores", "user_id", "score", "movie_id", 10)}
SELECT genre, count(DISTINCT movie_id) AS n_movies, count(DISTINCT lists.movie_id) AS n_recommended,
    count(pos) AS n_slots, n_recommended / n_movies AS coverage
FROM (SELECT DISTINCT * FROM pieces) LEFT JOIN lists USING (movie_id) GROUP BY genre
"""


def favorite_knn_precision(
    spark: SparkSession, data_dir: str, cut: int = inputs.EXPORT_TIME
) -> DataFrame:
    """Backtest the k-NN baseline: precision@5 of each user's favourite movie's neighbours against later likes."""
    return evaluation.favorite_neighbor_precision(
        inputs.load_clean_ratings(spark, data_dir), cut
    )


FAVORITE_KNN_PRECISION_SQL = f"""
WITH {sql.CLEAN_RATINGS_CTE}, history AS (SELECT * FROM clean WHERE ts < {inputs.EXPORT_TIME}),
{sql.favorites_cte("history")}, {sql.rating_matrix_cte("movie_id", "history")}, {sql.MOVIE_COSINES_CTE},
lists AS (SELECT user_id, match_id FROM favorites JOIN {sql.nearest_neighbors_subquery(5)} ON seed_id = movie_id),
liked AS (SELECT DISTINCT user_id, movie_id AS match_id FROM clean WHERE ts >= {inputs.EXPORT_TIME} AND rating >= 4)
SELECT (SELECT count(*) FROM favorites) AS n_users, count(DISTINCT user_id) AS n_served, count(*) AS n_slots,
    count(liked.match_id) AS n_hits, count(DISTINCT match_id) AS n_movies, n_hits / nullif(n_slots, 0) AS precision_at_5
FROM lists LEFT JOIN liked USING (user_id, match_id)
"""


def cold_start_report(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    n_factors: int = inputs.N_FACTORS,
) -> DataFrame:
    """Report the share of the catalogue covered by the stored model, by rating neighbours, or only by content."""
    vectors = inputs.load_movie_vectors(spark, data_dir, models_dir, n_factors)
    return metrics.compute_catalogue_coverage(
        inputs.load_catalogue(spark, data_dir),
        inputs.load_clean_ratings(spark, data_dir),
        vectors,
    )


COLD_START_REPORT_SQL = f"""
WITH {sql.CLEAN_RATINGS_CTE}, {sql.CATALOGUE_CTE}, {sql.MOVIE_VECTORS},
counts AS (SELECT movie_id, count(rating) AS n FROM catalogue LEFT JOIN clean USING (movie_id) GROUP BY ALL)
SELECT movie_vector IS NOT NULL AS has_vector, n >= 50 AS is_popular, count(*) AS n_movies,
    sum(n)::BIGINT AS n_ratings, count(*) / (SELECT count(*) FROM catalogue) AS share
FROM counts LEFT JOIN movie_vectors USING (movie_id) GROUP BY 1, 2
"""


def _predict_valid_ratings(
    spark: SparkSession, data_dir: str, models_dir: str | None, n_factors: int
) -> DataFrame:
    model = inputs.load_factor_model(spark, data_dir, models_dir, n_factors)
    return model.predict(inputs.load_valid_ratings(spark, data_dir).drop("ts"))
