"""Evaluation metrics: rating prediction error, and recommendation precision and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)

from reelwise.operators.ranking import with_share
from reelwise.operators.statistics import MIN_RATINGS, explode_genres

# Minimum rating for a movie to count as liked by a user.
MIN_LIKED_RATING = 4.0

USER_MOVIE_KEY = ["user_id", "movie_id"]

_ERROR_TOTAL_COLUMNS = ("n_ratings", "n_scored", "squared_error", "absolute_error")


def compute_error_totals(
    predictions: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Compute counts and error sums per group. Rows with a null ``prediction`` count only towards ``n_ratings``."""
    error = col("error")
    errors_df = predictions.withColumn("error", col("prediction") - col("rating"))
    aggregates = count("*"), count(error), F.sum(error * error), F.sum(F.abs(error))
    return errors_df.groupBy(*group_cols).agg(
        *(expr.alias(name) for expr, name in zip(aggregates, _ERROR_TOTAL_COLUMNS))
    )


def roll_up_error_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Roll up the output of :func:`compute_error_totals` into coarser groups."""
    return totals.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in _ERROR_TOTAL_COLUMNS)
    )


def with_mean_errors(totals: DataFrame) -> DataFrame:
    """Replace the error sums with ``rmse`` and ``mae``, which are null for groups with no scored rows."""
    rmse = sqrt(try_divide("squared_error", "n_scored"))
    mae = try_divide("absolute_error", "n_scored")
    return totals.withColumns({"rmse": rmse, "mae": mae}).drop(
        "squared_error", "absolute_error"
    )


def compute_error_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with ``n_ratings``, ``n_scored``, ``rmse`` and ``mae``, computed in a single pass."""
    return with_mean_errors(compute_error_totals(predictions))


def compute_errors_by_genre(predictions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute :func:`compute_error_metrics` per genre. A rating counts once for each genre token of its movie."""
    movie_totals = compute_error_totals(predictions, "movie_id").join(
        catalogue, "movie_id"
    )
    return with_mean_errors(roll_up_error_totals(explode_genres(movie_totals), "genre"))


def get_liked_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs rated at least ``MIN_LIKED_RATING``."""
    return (
        ratings.filter(col("rating") >= MIN_LIKED_RATING)
        .select(USER_MOVIE_KEY)
        .distinct()
    )


def exclude_seen(pairs: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop rows whose user-movie pair appears in ``seen``."""
    return pairs.join(
        seen.select(USER_MOVIE_KEY).distinct(), USER_MOVIE_KEY, "left_anti"
    )


def compute_precision_per_user(
    recommendations: DataFrame, relevant: DataFrame, k: int
) -> DataFrame:
    """Compute hits, precision@k and recall@k for each user with a relevant movie.

    Precision is divided by ``k`` even if the user has fewer than ``k`` recommendations.
    """
    joined_df = relevant.join(
        recommendations.select(*USER_MOVIE_KEY, "pos"), USER_MOVIE_KEY, "left"
    )
    counts = joined_df.groupBy("user_id").agg(
        count("*").alias("n_relevant"), count("pos").alias("n_hits")
    )
    hits = col("n_hits")
    return counts.withColumns(
        {f"precision_at_{k}": hits / k, f"recall_at_{k}": hits / col("n_relevant")}
    )


def summarize_recommendations(
    recommendations: DataFrame, relevant: DataFrame
) -> DataFrame:
    """Return one row with the precision and the counts of users served, recommendations, hits and distinct movies."""
    joined_df = recommendations.join(
        relevant.withColumn("is_hit", lit(True)), USER_MOVIE_KEY, "left"
    )
    return joined_df.agg(
        count_if(col("pos") == 1).alias("n_served"),
        count("*").alias("n_slots"),
        count("is_hit").alias("n_hits"),
        count_distinct("movie_id").alias("n_movies"),
    ).withColumn("precision", try_divide("n_hits", "n_slots"))


def compute_coverage_by_genre(
    recommendations: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Count catalogue movies, recommended movies and total recommendations per genre, and compute the coverage."""
    recommendation_counts = recommendations.groupBy("movie_id").agg(
        count("*").alias("n_slots")
    )
    movies = explode_genres(
        catalogue.join(recommendation_counts, "movie_id", "left"), distinct=True
    )
    counts = movies.groupBy("genre").agg(
        count("*").alias("n_movies"),
        count("n_slots").alias("n_recommended"),
        F.sum(zeroifnull("n_slots")).alias("n_slots"),
    )
    return counts.withColumn("coverage", col("n_recommended") / col("n_movies"))


def compute_catalogue_coverage(
    catalogue: DataFrame,
    ratings: DataFrame,
    movie_vectors: DataFrame,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Count catalogue movies and their ratings by whether they have a vector and enough ratings for neighbours."""
    rating_counts = ratings.groupBy("movie_id").count()
    vector_flags = movie_vectors.select(
        col("id").alias("movie_id"), lit(True).alias("has_vector")
    )
    movies = catalogue.join(rating_counts, "movie_id", "left").join(
        vector_flags, "movie_id", "left"
    )
    grouped = movies.fillna({"count": 0, "has_vector": False}).groupBy(
        "has_vector", (col("count") >= min_ratings).alias("is_popular")
    )
    return with_share(
        grouped.agg(count("*").alias("n_movies"), F.sum("count").alias("n_ratings")),
        "n_movies",
    )
