"""Data preparation: cleaning, filtering, splitting and upserting the input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelwise.operators import cleaning, merge, splits
from reelwise.operators.core import compute_k_core
from reelwise.operators.joins import filter_by_keys, join_catalogue
from reelwise.operators.matrix import keep_popular_movies
from reelwise.plans import inputs, sql
from reelwise.settings import Settings
from reelwise.sources.csv import parse_movie_lines, parse_rating_lines
from reelwise.sources.scratch import materialize, new_scratch_path
from reelwise.sources.tables import read_table

log = logging.getLogger(__name__)


def ratings_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings rejected by each validation rule and the users affected."""
    return cleaning.build_rejection_report(inputs.load_ratings(spark, data_dir))


RATINGS_REJECTION_REPORT_SQL = """
SELECT CASE WHEN user_id IS NULL THEN 'no_user' WHEN movie_id IS NULL THEN 'no_movie'
        WHEN rating IS NULL OR isnan(rating) THEN 'no_rating' WHEN rating NOT BETWEEN 0.5 AND 5 THEN 'out_of_range'
        ELSE 'kept' END AS outcome,
    count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY outcome
"""


def dedup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete ratings, deduplicated by user, movie and timestamp."""
    return inputs.load_clean_ratings(spark, data_dir)


DEDUP_RATINGS_SQL = f"WITH {sql.CLEAN_RATINGS_CTE} SELECT * FROM clean"


def dedup_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete catalogue rows, deduplicated by movie."""
    return inputs.load_catalogue(spark, data_dir)


DEDUP_CATALOGUE_SQL = f"WITH {sql.CATALOGUE_CTE} SELECT * FROM catalogue"


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join the clean ratings with the catalogue to add titles and genres."""
    raw_ratings = inputs.load_ratings(spark, data_dir)
    return join_catalogue(
        cleaning.clean_ratings(raw_ratings),
        inputs.load_catalogue(spark, data_dir),
        sample_from=raw_ratings,
    )


RATINGS_WITH_TITLES_SQL = f"WITH {sql.CLEAN_RATINGS_CTE}, {sql.CATALOGUE_CTE} SELECT * FROM clean JOIN catalogue USING (movie_id)"


def popular_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean ratings of movies that meet the minimum rating count for neighbour search."""
    return keep_popular_movies(inputs.load_clean_ratings(spark, data_dir))


POPULAR_MOVIE_RATINGS_SQL = f"WITH {sql.CLEAN_RATINGS_CTE} SELECT * FROM clean QUALIFY count(*) OVER (PARTITION BY movie_id) >= 50"


def requested_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean ratings of users who requested recommendations.

    The user filter is applied before deduplication, so only those users' rows are shuffled.
    """
    requests = read_table(spark, data_dir, "rec_requests")
    user_ratings = filter_by_keys(
        inputs.load_complete_ratings(spark, data_dir), "user_id", requests
    )
    return cleaning.clean_ratings(
        user_ratings, inputs.load_ratings(spark, data_dir).count()
    )


REQUESTED_USER_HISTORIES_SQL = f"WITH {sql.CLEAN_RATINGS_CTE} SELECT * FROM clean SEMI JOIN rec_requests USING (user_id)"


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core in which every user has at least 20 movies and every movie has at least 50 users."""
    return compute_k_core(inputs.load_valid_ratings(spark, data_dir))


def split_ratings_one_pass(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Assign each valid rating to train, validation or test with a single reproducible random split."""
    return splits.split_one_pass(
        inputs.load_valid_ratings(spark, data_dir), settings.shares, settings.seed
    )


def split_ratings_two_stage(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Label each valid rating with the split assigned by the training run and whether it is used in the refit."""
    ratings = inputs.load_valid_ratings(spark, data_dir)
    labelled_ratings = materialize(
        splits.split_two_stage(ratings, settings.shares, settings.seed)
    )
    log.info("Split sizes: %s", splits.split_sizes(labelled_ratings).first().asDict())
    return labelled_ratings.withColumn("in_refit", col("split") != splits.TEST)


def rating_split_sizes(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the train, validation and test set sizes that a training run would produce."""
    ratings = inputs.load_valid_ratings(spark, data_dir)
    return splits.split_sizes(
        splits.split_two_stage(ratings, settings.shares, settings.seed)
    )


def merge_rating_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming CSV lines into a stored table of the latest rating per user and movie. Idempotent."""
    table = merge.get_current_ratings_table(
        spark, output_dir or new_scratch_path(spark, "current-ratings")
    )
    merge.initialize_ratings(table, inputs.load_ratings(spark, data_dir))
    merge.merge_ratings(
        table, parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    )
    return table.read()


MERGE_RATING_DELIVERIES_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.VALID_RATING_LINES_CTE}
SELECT user_id, movie_id, rating, ts FROM (SELECT * FROM valid UNION ALL BY NAME SELECT * FROM valid_lines)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1
"""


def merge_catalogue_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming CSV lines into a stored catalogue and label each row with its change type. Idempotent."""
    table = merge.get_catalogue_table(
        spark, output_dir or new_scratch_path(spark, "catalogue")
    )
    merge.initialize_catalogue(table, read_table(spark, data_dir, "movies"))
    merge.merge_catalogue(
        table, parse_movie_lines(read_table(spark, data_dir, "movie_lines"))
    )
    return merge.get_catalogue_changes(table)


MERGE_CATALOGUE_DELIVERIES_SQL = f"""
WITH {sql.TITLED_MOVIE_LINES_CTE},
stored AS (
    SELECT * FROM movies WHERE movie_id IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title, genres NULLS LAST) = 1),
latest AS (
    SELECT * FROM titled_lines
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY received_at DESC, line_id DESC) = 1)
SELECT movie_id, coalesce(l.title, s.title) AS title, if(l.title IS NULL, s.genres, l.genres) AS genres,
    CASE WHEN s.title IS NULL THEN 'inserted'
        WHEN l.title IS NULL OR (l.title = s.title AND l.genres IS NOT DISTINCT FROM s.genres) THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM stored s FULL JOIN latest l USING (movie_id)
"""
