"""Loaders for the cleaned input tables shared by most queries.

Every query on stored vectors takes ``models_dir`` and ``n_factors``. ``models_dir`` is the deployment directory of a
training run, or any directory containing the vector tables; it defaults to the data directory. Only vectors of length
``n_factors`` are loaded. For a deployed model, its own factor count overrides ``n_factors``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import cleaning, content
from reelwise.operators.factors import FactorModel
from reelwise.settings import AlsParams
from reelwise.sources import files
from reelwise.sources.models import CATALOGUE, MOVIE_FACTORS, load_model, load_vectors
from reelwise.sources.runs import locate_deployed_model
from reelwise.sources.scratch import materialize
from reelwise.sources.tables import read_table, table_path

# 2023-07-01 00:00 UTC, when the stored model was exported. This is the default cutoff for backtests.
EXPORT_TIME = 1_688_169_600
N_FACTORS = AlsParams.n_factors


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the four rating columns. Extra columns would leak into results and change split assignments."""
    return read_table(spark, data_dir, "ratings").select(
        "user_id", "movie_id", "rating", "ts"
    )


def load_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_valid_ratings(load_ratings(spark, data_dir))


def load_complete_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_complete_ratings(load_ratings(spark, data_dir))


def load_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_ratings(load_ratings(spark, data_dir))


def load_clean_ratings_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_ratings_by_pair(load_ratings(spark, data_dir))


def load_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_catalogue(read_table(spark, data_dir, "movies"))


def titles(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Load the serving catalogue, which does not require genres."""
    return cleaning.deduplicate_titled_movies(
        read_table(spark, resolve_catalogue_dir(spark, data_dir, models_dir), CATALOGUE)
    )


def resolve_catalogue_dir(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> str:
    """Return the model directory if it contains a catalogue, otherwise the data directory."""
    vectors_dir, _ = locate_model(spark, data_dir, models_dir)
    return (
        vectors_dir
        if files.exists(spark, table_path(vectors_dir, CATALOGUE))
        else data_dir
    )


def locate_model(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None,
    n_factors: int = N_FACTORS,
) -> tuple[str, int]:
    """Return the directory containing the vector tables and the expected vector length."""
    return (locate_deployed_model(spark, models_dir) if models_dir else None) or (
        models_dir or data_dir,
        n_factors,
    )


def load_factor_model(
    spark: SparkSession, data_dir: str, models_dir: str | None, n_factors: int
) -> FactorModel:
    return load_model(spark, *locate_model(spark, data_dir, models_dir, n_factors))


def load_movie_vectors(
    spark: SparkSession, data_dir: str, models_dir: str | None, n_factors: int
) -> DataFrame:
    vectors_dir, n_factors = locate_model(spark, data_dir, models_dir, n_factors)
    return load_vectors(spark, vectors_dir, MOVIE_FACTORS, n_factors)


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return content.stop_word_list(read_table(spark, data_dir, "stop_words"))


def content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF features for similarity search. Stop words are not removed."""
    return content.tfidf_features(materialize(load_catalogue(spark, data_dir)))
