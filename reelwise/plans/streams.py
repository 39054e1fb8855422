"""Entry points for running the streaming jobs on a data directory.

Each call processes all available files, stops, and returns the current result. Calling it again with the same
``output_dir`` resumes from the checkpoint. To run a job continuously, start it from :mod:`reelwise.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators.content import TfIdf
from reelwise.plans import inputs, sql
from reelwise.plans.serving import SERVE_RECOMMENDATION_REQUESTS_SQL
from reelwise.sources.scratch import new_scratch_path
from reelwise.sources.tables import stream_table
from reelwise.streaming import ratings, serving


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw rating lines into a validated table exactly once, and quarantine rejected lines."""
    job = ratings.ingest_lines(
        stream_table(spark, data_dir, "rating_lines"),
        _resolve_output_dir(spark, output_dir),
    )
    return ratings.get_accepted_lines(job.catch_up())


STREAM_INGEST_RATINGS_SQL = (
    f"WITH {sql.VALID_RATING_LINES_CTE} SELECT * FROM valid_lines"
)


def stream_dedup_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate ratings by user, movie and timestamp, including late-arriving rows."""
    return ratings.track_unique_ratings(
        stream_table(spark, data_dir, "ratings"), _resolve_output_dir(spark, output_dir)
    ).catch_up()


STREAM_DEDUP_RATINGS_SQL = f"""
SELECT user_id, movie_id, ts, max(rating) AS rating, count(*) AS n_copies FROM ratings WHERE {sql.IS_COMPLETE}
GROUP BY ALL
"""


def stream_top_rated_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ranking of the 20 top-rated movies."""
    ratings_stream = stream_table(spark, data_dir, "ratings")
    catalogue = inputs.load_catalogue(spark, data_dir)
    return ratings.track_top_rated(
        ratings_stream, catalogue, _resolve_output_dir(spark, output_dir)
    ).catch_up()


STREAM_TOP_RATED_MOVIES_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.CATALOGUE_CTE}
SELECT row_number() OVER (ORDER BY round(avg(rating), 6) DESC, count(*) DESC, movie_id)::INTEGER AS pos,
    movie_id, title, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM valid JOIN catalogue USING (movie_id) GROUP BY movie_id, title HAVING n_ratings >= 50 QUALIFY pos <= 20
"""


def stream_genre_stats_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the rating count and mean rating per genre and year."""
    ratings_stream = stream_table(spark, data_dir, "ratings")
    catalogue = inputs.load_catalogue(spark, data_dir)
    return ratings.track_genres_by_year(
        ratings_stream, catalogue, _resolve_output_dir(spark, output_dir)
    ).catch_up()


STREAM_GENRE_STATS_BY_YEAR_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.CATALOGUE_CTE}, {sql.MOVIE_GENRES_CTE}
SELECT genre, {sql.YEAR} AS rating_year, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM valid JOIN pieces USING (movie_id) WHERE rating_year IS NOT NULL GROUP BY 1, 2
"""


def stream_favorite_movie(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each user's favourite movie."""
    return ratings.track_favorites(
        stream_table(spark, data_dir, "ratings"), _resolve_output_dir(spark, output_dir)
    ).catch_up()


STREAM_FAVORITE_MOVIE_SQL = f"""
WITH {sql.CLEAN_RATINGS_CTE}, {sql.favorites_cte("clean")} SELECT user_id, movie_id, rating, ts FROM favorites
"""


def stream_popular_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track which movies have reached the 50-rating minimum for nearest-neighbour search, and when they did."""
    return ratings.track_popular_movies(
        stream_table(spark, data_dir, "ratings"), _resolve_output_dir(spark, output_dir)
    ).catch_up()


STREAM_POPULAR_MOVIES_SQL = f"""
WITH {sql.CLEAN_RATINGS_CTE}
SELECT movie_id, count(*) AS n_ratings, list(ts ORDER BY ts)[50] AS popular_since
FROM clean GROUP BY movie_id HAVING n_ratings >= 50
"""


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    n_factors: int = inputs.N_FACTORS,
) -> DataFrame:
    """Monitor the saved model's daily prediction error and cold-start count on incoming ratings."""
    lines = stream_table(spark, data_dir, "rating_lines")
    model = inputs.load_factor_model(spark, data_dir, models_dir, n_factors)
    return ratings.track_model_error(
        lines, model, _resolve_output_dir(spark, output_dir)
    ).catch_up()


STREAM_MODEL_ERROR_SQL = f"""
WITH {sql.VALID_RATING_LINES_CTE}, {sql.VECTORS_CTE}
SELECT DATE '1970-01-01' + (ts // 86400)::INTEGER AS rating_day, {sql.ERROR_METRICS}
FROM valid_lines {sql.VECTOR_JOINS} WHERE ts BETWEEN 0 AND 253402300799 GROUP BY 1
"""


def stream_serve_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    n_factors: int = inputs.N_FACTORS,
) -> DataFrame:
    """Serve each incoming recommendation request exactly once, using the saved factor vectors."""
    model = inputs.load_factor_model(spark, data_dir, models_dir, n_factors)
    requests = stream_table(spark, data_dir, "rec_requests")
    titles = inputs.titles(spark, data_dir, models_dir)
    return serving.serve_requests(
        requests, model, titles, _resolve_output_dir(spark, output_dir)
    ).catch_up()


STREAM_SERVE_REQUESTS_SQL = SERVE_RECOMMENDATION_REQUESTS_SQL


def stream_new_movie_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute TF-IDF features for incoming catalogue lines, using IDF weights fitted on the existing catalogue."""
    tfidf = TfIdf.fit(
        inputs.load_catalogue(spark, data_dir), inputs.stop_words(spark, data_dir)
    )
    lines = stream_table(spark, data_dir, "movie_lines")
    return serving.featurize_lines(
        lines, tfidf, _resolve_output_dir(spark, output_dir)
    ).catch_up()


STREAM_NEW_MOVIE_FEATURES_SQL = f"""
WITH {sql.CATALOGUE_CTE}, {sql.TITLED_MOVIE_LINES_CTE},
texts AS (SELECT * FROM catalogue UNION ALL BY NAME SELECT * FROM titled_lines WHERE genres IS NOT NULL),
{sql.terms_cte("texts", without_stop_words=True)}, {sql.BUCKETS_CTE},
counts AS (SELECT line_id, bucket, movie_id, count(*) AS term_count FROM terms JOIN buckets USING (term) GROUP BY ALL)
SELECT line_id, bucket, movie_id,
    term_count * {sql.idf_expr("count(*) FILTER (line_id IS NULL) OVER (PARTITION BY bucket)")} AS weight
FROM counts QUALIFY line_id IS NOT NULL
"""


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "stream")
