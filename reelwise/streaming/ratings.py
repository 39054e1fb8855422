"""Streaming jobs over ratings. None uses a watermark, so late data is never dropped and results match the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bitwise_not,
    col,
    collect_list,
    count,
    explode,
    struct,
    when,
)

from reelwise.functions.times import utc_day, utc_year
from reelwise.operators import metrics, statistics
from reelwise.operators.cleaning import (
    RATING_KEY,
    filter_complete_ratings,
    drop_null_rows,
    rating_validation_outcome,
    filter_valid_ratings,
)
from reelwise.operators.factors import FactorModel
from reelwise.operators.ranking import top_k_per_group
from reelwise.operators.statistics import MIN_RATINGS
from reelwise.sources.csv import parse_rating_lines
from reelwise.sources.scratch import materialize
from reelwise.sources.stored_table import StoredTable
from reelwise.streaming.job import (
    StreamJob,
    append_to_files,
    commit_batches,
    deduplicate_stream,
)


def ingest_lines(lines_df: DataFrame, output_dir: str) -> StreamJob:
    """Parse and validate raw rating lines, and write them partitioned by ``outcome``.

    The ``kept`` partition holds the valid ratings. The others are the quarantine, one per failed validation rule, and
    retain the raw line. A single sink writes both, so an interruption can never leave a line in both or in neither.
    """
    validated_df = parse_rating_lines(lines_df).withColumn(
        "outcome", rating_validation_outcome()
    )
    output_df = validated_df.withColumn(
        "raw_line", when(col("outcome") != "kept", col("raw_line"))
    )
    return append_to_files(output_df, output_dir, "outcome")


def get_accepted_lines(ingested_df: DataFrame) -> DataFrame:
    """Return the valid ratings written by :func:`ingest_lines`."""
    valid_df = ingested_df.filter(col("outcome") == "kept")
    return valid_df.select(
        "line_id", "file_name", "user_id", "movie_id", "rating", "ts"
    )


def get_quarantined_lines(ingested_df: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`ingest_lines`, with the validation rule each one failed."""
    return ingested_df.filter(col("outcome") != "kept").select(
        "line_id", "file_name", "raw_line", "outcome"
    )


def track_unique_ratings(ratings_df: DataFrame, output_dir: str) -> StreamJob:
    """Deduplicate ratings by user, movie and timestamp, keeping the highest rating and the row count for each key."""
    grouped = filter_complete_ratings(ratings_df).groupBy(*RATING_KEY)
    deduplicated_df = grouped.agg(
        F.max("rating").alias("rating"), count("*").alias("n_copies")
    )
    return commit_batches(deduplicated_df, output_dir, RATING_KEY)


def track_favorites(ratings_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain each user's highest rating, breaking ties by latest timestamp and then by smallest movie id."""
    # Bitwise NOT reverses the sort order of the ids and, unlike negation, cannot overflow.
    sort_key = struct("rating", "ts", bitwise_not("movie_id").alias("flipped_id"))
    best_df = (
        filter_complete_ratings(ratings_df)
        .groupBy("user_id")
        .agg(F.max(sort_key).alias("best"))
    )
    favorites_df = best_df.select(
        "user_id",
        bitwise_not("best.flipped_id").alias("movie_id"),
        "best.rating",
        "best.ts",
    )
    return commit_batches(favorites_df, output_dir, ["user_id"])


def track_top_rated(
    ratings_df: DataFrame,
    movies_df: DataFrame,
    output_dir: str,
    min_ratings: int = MIN_RATINGS,
) -> StreamJob:
    """Maintain a view of the top-rated movies. Count and mean are stored for every movie, as any may qualify later."""
    job = commit_batches(
        statistics.compute_movie_stats(filter_valid_ratings(ratings_df), min_ratings=1),
        output_dir,
        ["movie_id"],
    )
    return job.viewed_as(
        lambda stats_df: statistics.get_top_rated(
            stats_df.filter(col("n_ratings") >= min_ratings), movies_df
        )
    )


def track_genres_by_year(
    ratings_df: DataFrame, movies_df: DataFrame, output_dir: str
) -> StreamJob:
    """Maintain count and mean per genre and UTC year. Each batch is pre-aggregated by movie before the catalogue join."""
    key_columns = ["genre", "rating_year"]
    dated_df = filter_valid_ratings(ratings_df).select(
        "movie_id", "rating", utc_year(col("ts")).alias("rating_year")
    )

    def pre_aggregate(batch_df: DataFrame) -> DataFrame:
        return statistics.compute_rating_totals(batch_df, "movie_id", "rating_year")

    def merge_batch(movie_totals_df: DataFrame, table: StoredTable) -> DataFrame:
        batch_totals_df = materialize(
            statistics.compute_genre_totals(movie_totals_df, movies_df, "rating_year")
        )
        return statistics.roll_up_totals(
            batch_totals_df.unionByName(table.read_matching(batch_totals_df)),
            *key_columns,
        )

    schema = "genre string, rating_year int, n_ratings bigint, rating_sum double"
    job = commit_batches(
        drop_null_rows(dated_df, "rating_year"),
        output_dir,
        key_columns,
        merge_batch,
        schema,
        pre_aggregate,
    )
    return job.viewed_as(statistics.with_mean)


def track_popular_movies(
    ratings_df: DataFrame, output_dir: str, min_ratings: int = MIN_RATINGS
) -> StreamJob:
    """Track the movies with at least ``min_ratings`` distinct ratings, and when each reached that threshold.

    Only a movie's earliest ``min_ratings`` timestamps are stored, which is enough to account for late-arriving ratings.
    """
    deduplicated_df = deduplicate_stream(
        filter_complete_ratings(ratings_df).select(*RATING_KEY)
    ).drop("user_id")

    def merge_batch(batch_df: DataFrame, table: StoredTable) -> DataFrame:
        batch_counts_df = materialize(
            batch_df.groupBy("movie_id").agg(count("*").alias("n_ratings"))
        )
        stored_df = table.read_matching(batch_counts_df)
        counts_df = (
            batch_counts_df.unionByName(stored_df.drop("earliest"))
            .groupBy("movie_id")
            .agg(F.sum("n_ratings").alias("n_ratings"))
        )
        timestamps_df = batch_df.unionByName(
            stored_df.select("movie_id", explode("earliest").alias("ts"))
        )
        earliest_by_movie = top_k_per_group(
            timestamps_df, ["movie_id"], ["ts"], min_ratings
        ).groupBy("movie_id")
        return counts_df.join(
            earliest_by_movie.agg(collect_list("ts").alias("earliest")), "movie_id"
        )

    def select_popular_movies(stats_df: DataFrame) -> DataFrame:
        popular_since = array_max("earliest").alias("popular_since")
        return stats_df.filter(col("n_ratings") >= min_ratings).select(
            "movie_id", "n_ratings", popular_since
        )

    schema = "movie_id bigint, n_ratings bigint, earliest array<bigint>"
    return commit_batches(
        deduplicated_df, output_dir, ["movie_id"], merge_batch, schema
    ).viewed_as(select_popular_movies)


def track_model_error(
    lines_df: DataFrame, model: FactorModel, output_dir: str
) -> StreamJob:
    """Maintain the rating count, scored count and model error metrics for each UTC day from 1970 on."""
    ratings_df = filter_valid_ratings(parse_rating_lines(lines_df)).filter(
        col("ts") >= 0
    )
    dated_df = ratings_df.select(
        "user_id", "movie_id", "rating", utc_day(col("ts")).alias("rating_day")
    )

    def merge_batch(batch_df: DataFrame, table: StoredTable) -> DataFrame:
        batch_totals_df = materialize(
            metrics.compute_error_totals(model.predict(batch_df), "rating_day")
        )
        return metrics.roll_up_error_totals(
            batch_totals_df.unionByName(table.read_matching(batch_totals_df)),
            "rating_day",
        )

    schema = "rating_day date, n_ratings bigint, n_scored bigint, squared_error double, absolute_error double"
    job = commit_batches(
        drop_null_rows(dated_df, "rating_day"),
        output_dir,
        ["rating_day"],
        merge_batch,
        schema,
    )
    return job.viewed_as(metrics.with_mean_errors)
