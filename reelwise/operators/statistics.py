"""Data profiles and rating aggregates by movie, genre, year and user.

Ratings are pre-aggregated per movie before joining the catalogue, so popular movies do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
)

from reelwise.functions.numbers import score_sort_key
from reelwise.functions.text import split_genres
from reelwise.functions.times import utc_year
from reelwise.operators.ranking import first_per_group, top_n_overall
from reelwise.sources.scratch import materialize

# Minimum rating count for a movie to be ranked or included in neighbour search, and for a user to count as active.
MIN_RATINGS = 50
DEFAULT_TOP_N = 20

# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_SKETCH_BITS = 15


def compute_rating_profile(ratings: DataFrame) -> DataFrame:
    """Return one row with the rating count, exact distinct user and movie counts, and the rating range."""
    return ratings.agg(
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def compute_catalogue_profile(movies: DataFrame) -> DataFrame:
    """Return one row with counts of all rows, complete rows, and distinct movies among the complete rows."""
    is_complete = isnotnull("movie_id") & isnotnull("title") & isnotnull("genres")
    return movies.agg(
        count("*").alias("n_rows"),
        count_if(is_complete).alias("n_complete"),
        count_distinct(when(is_complete, col("movie_id"))).alias("n_movies"),
    )


def estimate_yearly_profile(ratings: DataFrame) -> DataFrame:
    """Profile ratings per UTC year and overall (``all``) in one scan. Distinct counts use mergeable HLL sketches."""
    year = coalesce(utc_year(col("ts")).cast("string"), lit("unknown"))
    yearly_stats = ratings.groupBy(year.alias("year")).agg(
        count("*").alias("n_ratings"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        hll_sketch_agg("movie_id", _SKETCH_BITS).alias("movies"),
    )
    period_stats = yearly_stats.withColumn("period", explode(array("year", lit("all"))))
    return period_stats.groupBy("period").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
        hll_sketch_estimate(hll_union_agg("users")).alias("n_users"),
        hll_sketch_estimate(hll_union_agg("movies")).alias("n_movies"),
    )


def compute_rating_totals(ratings: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``n_ratings`` and ``rating_sum`` per group. Unlike means, these totals can be re-aggregated."""
    return ratings.groupBy(*group_cols).agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def roll_up_totals(totals: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Roll up the output of :func:`compute_rating_totals` to a coarser grain."""
    return totals.groupBy(*group_cols).agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum")
    )


def with_mean(totals: DataFrame) -> DataFrame:
    """Replace ``rating_sum`` with ``avg_rating``."""
    return totals.withColumn("avg_rating", col("rating_sum") / col("n_ratings")).drop(
        "rating_sum"
    )


def explode_genres(movies: DataFrame, distinct: bool = False) -> DataFrame:
    """Explode ``genres`` into one row per ``genre``. Rows with null genres are dropped."""
    return movies.withColumn("genre", explode(split_genres(distinct=distinct))).drop(
        "genres"
    )


def compute_movie_stats(
    ratings: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Compute the rating count and mean for each movie with at least ``min_ratings`` ratings."""
    return with_mean(compute_rating_totals(ratings, "movie_id")).filter(
        col("n_ratings") >= min_ratings
    )


def compute_genre_totals(
    movie_totals: DataFrame, catalogue: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Roll up movie totals by genre. A rating counts once for each entry in its movie's genre list."""
    return roll_up_totals(
        explode_genres(movie_totals.join(catalogue, "movie_id")),
        "genre",
        *extra_group_cols,
    )


def compute_genre_stats(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the rating count and mean per genre. The mean is over ratings, not over movies."""
    return with_mean(
        compute_genre_totals(compute_rating_totals(ratings, "movie_id"), catalogue)
    )


def count_ratings_by_year(ratings: DataFrame) -> DataFrame:
    """Count ratings per UTC year. Invalid timestamps are grouped under a null year."""
    return ratings.groupBy(utc_year(col("ts")).alias("rating_year")).agg(
        count("*").alias("n_ratings")
    )


def get_top_rated(
    stats: DataFrame, catalogue: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top ``n`` catalogue movies from :func:`compute_movie_stats` by mean rating, then by rating count."""
    order_by = [-score_sort_key("avg_rating"), -col("n_ratings"), "movie_id"]
    ranked = top_n_overall(stats.join(catalogue, "movie_id"), order_by, n)
    return ranked.select("pos", "movie_id", "title", "avg_rating", "n_ratings")


def get_most_rated(
    stats: DataFrame, catalogue: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top ``n`` catalogue movies from :func:`compute_movie_stats` by rating count."""
    ranked = top_n_overall(
        stats.join(catalogue, "movie_id"), [-col("n_ratings"), "movie_id"], n
    )
    return ranked.select("pos", "movie_id", "title", "avg_rating", "n_ratings")


def get_first_users(ratings: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` smallest user ids, as a deterministic sample for spot-checking recommendations."""
    return ratings.select("user_id").distinct().orderBy("user_id").limit(n)


def get_favorite_movies(ratings: DataFrame) -> DataFrame:
    """Return each user's highest rating; ties go to the latest, then the smallest movie id. Duplicates have no effect."""
    order_by = [desc("rating"), desc("ts"), "movie_id"]
    return first_per_group(
        ratings.select("user_id", "movie_id", "rating", "ts"), ["user_id"], order_by
    )


def build_exploration_report(
    ratings: DataFrame, catalogue: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Report rating count and mean overall, by year, by genre and for top-rated and most-rated movies, in one scan."""
    year = coalesce(utc_year(col("ts")).cast("string"), lit("unknown"))
    totals = materialize(compute_rating_totals(ratings, "movie_id", year.alias("year")))
    movie_totals = roll_up_totals(totals, "movie_id")
    stats = with_mean(movie_totals)

    def build_section(name: str, df: DataFrame, label_col: str) -> DataFrame:
        key_cols = (
            lit(name).alias("section"),
            col(label_col).cast("string").alias("label"),
        )
        return df.select(*key_cols, "n_ratings", "avg_rating")

    return (
        build_section(
            "all",
            with_mean(roll_up_totals(totals, lit("all").alias("period"))),
            "period",
        )
        .union(build_section("year", with_mean(roll_up_totals(totals, "year")), "year"))
        .union(
            build_section(
                "genre",
                with_mean(compute_genre_totals(movie_totals, catalogue)),
                "genre",
            )
        )
        .union(
            build_section(
                "top_rated",
                get_top_rated(stats.filter(col("n_ratings") >= min_ratings), catalogue),
                "movie_id",
            )
        )
        .union(
            build_section("most_rated", get_most_rated(stats, catalogue), "movie_id")
        )
    )
