"""Persistence of the three models as Parquet tables, which can be used for scoring without a model object."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators.factors import (
    FactorModel,
    normalize_vector_schema,
    filter_valid_vectors,
)
from reelwise.settings import AlsParams
from reelwise.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

USER_FACTORS = "user_factors"
MOVIE_FACTORS = "movie_factors"
CATALOGUE = "movies"
CONTENT_FEATURES = "content_features"
RATING_MATRIX = "rating_matrix"
MATRIX_MOVIES = "rating_matrix_movies"


def save_model(model: FactorModel, folder: str) -> FactorModel:
    """Write the user and movie factor tables, and return a model backed by the saved tables."""
    users = write_table(model.users, folder, USER_FACTORS)
    movies = write_table(model.movies, folder, MOVIE_FACTORS)
    return FactorModel(users, movies, model.n_factors)


def load_vectors(
    spark: SparkSession, folder: str, name: str, n_factors: int = AlsParams.n_factors
) -> DataFrame:
    """Load a factor table's valid vectors with normalised column names. Warns if it has only invalid rows."""
    vectors_df = normalize_vector_schema(read_table(spark, folder, name))
    valid_df = filter_valid_vectors(vectors_df, n_factors)
    if valid_df.isEmpty() and not vectors_df.isEmpty():
        log.warning(
            "%s in %s has no vector of %d finite numbers; check n_factors",
            name,
            folder,
            n_factors,
        )
    return valid_df


def load_model(
    spark: SparkSession, folder: str, n_factors: int = AlsParams.n_factors
) -> FactorModel:
    """Load both factor tables, dropping invalid vectors. Raises ``FileNotFoundError`` if either is missing."""
    users, movies = (
        load_vectors(spark, folder, name, n_factors)
        for name in (USER_FACTORS, MOVIE_FACTORS)
    )
    return FactorModel(users, movies, n_factors)


def save_content_features(features: DataFrame, folder: str) -> DataFrame:
    """Write each movie's sparse TF-IDF vector, and return the saved table."""
    return write_table(features, folder, CONTENT_FEATURES)


def save_rating_matrix(matrix: DataFrame, folder: str) -> DataFrame:
    """Write the sparse rating matrix and its distinct movie ids, and return the saved matrix."""
    saved_df = write_table(matrix, folder, RATING_MATRIX)
    write_table(saved_df.select("movie_id").distinct(), folder, MATRIX_MOVIES)
    return saved_df
