"""Validation and deduplication rules for ratings and catalogue rows.

Training and exploration intentionally clean ratings differently. Training uses *valid* ratings: in range, with or
without a timestamp, duplicates included. Exploration uses *clean* ratings: complete and deduplicated, but not
range-checked, so that out-of-range values show up in its reports.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    isnan,
    isnull,
    when,
    xxhash64,
)

from reelwise.functions.numbers import is_finite
from reelwise.limits import Limits
from reelwise.operators.arrays import distinct_rows
from reelwise.operators.joins import find_hot_keys
from reelwise.operators.ranking import first_per_group, with_share

# Inclusive bounds of the rating scale. Half-star increments are not enforced.
MIN_RATING = 0.5
MAX_RATING = 5.0

RATING_KEY = ("user_id", "movie_id", "ts")


def is_valid_rating(low: float = MIN_RATING, high: float = MAX_RATING) -> Column:
    """Check that both ids are non-null and the rating is in range. NaN sorts above every number, so it also fails."""
    return (
        col("user_id").isNotNull()
        & col("movie_id").isNotNull()
        & col("rating").between(low, high)
    )


def rating_validation_outcome() -> Column:
    """Return the first validation rule a row fails, or ``kept`` if it passes all of them."""
    return (
        when(isnull("user_id"), "no_user")
        .when(isnull("movie_id"), "no_movie")
        .when(isnull("rating") | isnan("rating"), "no_rating")
        .when(~is_valid_rating(), "out_of_range")
        .otherwise("kept")
    )


def filter_valid_ratings(
    ratings: DataFrame, low: float = MIN_RATING, high: float = MAX_RATING
) -> DataFrame:
    """Keep the ratings that are valid for model training."""
    return ratings.filter(is_valid_rating(low, high))


def filter_complete_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with both ids, a timestamp and a finite rating, regardless of range."""
    return drop_null_rows(ratings, *RATING_KEY, "rating").filter(is_finite("rating"))


def clean_ratings(ratings: DataFrame, n_rows: int = 0) -> DataFrame:
    """Deduplicate complete ratings by user, movie and timestamp, keeping the highest. Later re-ratings are preserved.

    The aggregation holds a key in memory for nearly every input row, so ``n_rows``, an optional upper bound on the row
    count, determines the number of tasks. Each batch is deduplicated before repartitioning, so that a heavily
    duplicated row does not skew one partition.
    """
    spark = ratings.sparkSession
    complete_df = filter_complete_ratings(ratings)
    if (n_tasks := math.ceil(n_rows / Limits.of(spark).task_rows)) > 1:
        batch_deduped_df = complete_df.mapInArrow(distinct_rows, complete_df.schema)
        complete_df = batch_deduped_df.repartition(
            max(n_tasks, spark.sparkContext.defaultParallelism), *RATING_KEY
        )
    return complete_df.groupBy(*RATING_KEY).agg(F.max("rating").alias("rating"))


def clean_ratings_by_pair(ratings: DataFrame) -> DataFrame:
    """Run :func:`clean_ratings` on bounded partitions that can then be grouped by user and movie without a shuffle.

    Scans the ratings several times. If a pair has too many rows for one task, the timestamp is also used to partition.
    """
    spark = ratings.sparkSession
    complete_df = filter_complete_ratings(ratings)
    pair_key = RATING_KEY[:2]
    # Each task holds the keys of both aggregations in memory.
    n_tasks = math.ceil(2 * ratings.count() / Limits.of(spark).task_rows)
    if n_tasks > 1 and not find_hot_keys(
        complete_df.select(xxhash64(*pair_key).alias("pair")), "pair"
    ):
        complete_df = complete_df.repartition(
            max(n_tasks, spark.sparkContext.defaultParallelism), *pair_key
        )
    return clean_ratings(complete_df)


def drop_null_rows(df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a null in any required column (default: all). Unlike ``dropna``, this allows filter pushdown."""
    for name in required_cols or df.columns:
        df = df.filter(col(name).isNotNull())
    return df


def clean_catalogue(movies: DataFrame) -> DataFrame:
    """Keep one complete row per movie: the first when ordered by title, then genres."""
    return deduplicate_titled_movies(drop_null_rows(movies, "genres"))


def deduplicate_titled_movies(movies: DataFrame) -> DataFrame:
    """Keep one row with a non-null title per movie: the first when ordered by title, then genres (nulls last)."""
    titled_df = drop_null_rows(
        movies.select("movie_id", "title", "genres"), "movie_id", "title"
    )
    return first_per_group(titled_df, ["movie_id"], ["title", asc_nulls_last("genres")])


def build_rejection_report(ratings: DataFrame) -> DataFrame:
    """Report the row count, distinct users and share of rows for each observed :func:`rating_validation_outcome`."""
    counts = ratings.groupBy(rating_validation_outcome().alias("outcome")).agg(
        count("*").alias("n_rows"), count_distinct("user_id").alias("n_users")
    )
    return with_share(counts, "n_rows")
