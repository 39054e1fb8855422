"""Upserts of incoming ratings and catalogue records into stored tables.

An incoming row is written only if its key is new or it takes precedence over the existing row. Merges are therefore
order-independent and idempotent, and write only the rows that changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, isnull, lit, struct, when

from reelwise.operators.cleaning import (
    drop_null_rows,
    deduplicate_titled_movies,
    filter_valid_ratings,
)
from reelwise.operators.ranking import first_per_group
from reelwise.sources.scratch import materialize, scratch_scope
from reelwise.sources.stored_table import StoredTable

# Columns that resolve conflicts between rows with the same key. The highest value wins, and null ranks lowest.
_RATING_PRECEDENCE = ("ts", "rating")
_MOVIE_PRECEDENCE = ("received_at", "line_id")

_INITIAL_LOAD_LABEL = "start"


def get_current_ratings_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table holding the current rating for each user and movie."""
    schema = "user_id bigint, movie_id bigint, rating double, ts bigint"
    return StoredTable(spark, path, schema, key=("user_id", "movie_id"))


def initialize_ratings(table: StoredTable, history: DataFrame) -> None:
    """Load the valid historical ratings into the table, unless the initial load has already run."""
    if not table.has(_INITIAL_LOAD_LABEL):
        _upsert(
            table,
            filter_valid_ratings(history),
            _RATING_PRECEDENCE,
            _INITIAL_LOAD_LABEL,
        )


def merge_ratings(table: StoredTable, updates: DataFrame) -> None:
    """Upsert valid incoming ratings, keeping the latest timestamp and breaking ties by highest rating."""
    _upsert(table, filter_valid_ratings(updates), _RATING_PRECEDENCE, "delivery")


def get_catalogue_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the catalogue table, which tracks each row's source line (null for rows from the initial load)."""
    schema = "movie_id bigint, title string, genres string, received_at timestamp_ntz, line_id bigint"
    return StoredTable(spark, path, schema, key=("movie_id",))


def initialize_catalogue(table: StoredTable, movies: DataFrame) -> None:
    """Load the movies that have a title into the table, unless the initial load has already run."""
    if not table.has(_INITIAL_LOAD_LABEL):
        null_metadata = {
            "received_at": lit(None).cast("timestamp_ntz"),
            "line_id": lit(None).cast("bigint"),
        }
        _upsert(
            table,
            deduplicate_titled_movies(movies).withColumns(null_metadata),
            _MOVIE_PRECEDENCE,
            _INITIAL_LOAD_LABEL,
        )


def merge_catalogue(table: StoredTable, updates: DataFrame) -> None:
    """Upsert parsed catalogue records. A movie's latest record with a title sets both its title and its genres."""
    _upsert(
        table,
        drop_null_rows(updates, "movie_id", "title"),
        _MOVIE_PRECEDENCE,
        "delivery",
    )


def get_catalogue_changes(table: StoredTable) -> DataFrame:
    """Return the current catalogue, marking movies ``inserted``, ``updated`` or ``unchanged`` since initial load."""
    attributes = struct("title", "genres")
    initial_df = table.read_first().select("movie_id", attributes.alias("start"))
    outcome = (
        when(isnull("start"), "inserted")
        .when(attributes == col("start"), "unchanged")
        .otherwise("updated")
    )
    return (
        table.read()
        .join(initial_df, "movie_id", "left")
        .select("movie_id", "title", "genres", outcome.alias("outcome"))
    )


def _upsert(
    table: StoredTable, updates: DataFrame, precedence_cols: Sequence[str], label: str
) -> None:
    latest_df = first_per_group(
        updates.select(table.columns),
        table.key,
        [desc_nulls_last(name) for name in precedence_cols],
    )
    if table.is_new():
        table.commit(latest_df, label)
        return
    with scratch_scope(table.spark):
        latest_df = materialize(latest_df)
        precedence = struct(*precedence_cols)
        existing_df = table.read_matching(latest_df).select(
            *table.key, precedence.alias("stored")
        )
        joined_df = latest_df.join(existing_df, list(table.key), "left")
        table.commit(
            joined_df.filter(isnull("stored") | (precedence > col("stored"))), label
        )
