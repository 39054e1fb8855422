"""Nearest-neighbour search for movies and users by cosine similarity, batched over all seeds in one job.

Neighbours are ranked by similarity rounded to six decimals, with ties broken by smallest id. Self-matches are excluded.
Results are padded with zero-similarity neighbours unless restricted to positive scores. Unknown seeds produce no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, posexplode

from reelwise.functions.vectors import l2_normalize
from reelwise.operators.content import buckets_of, feature_rows, values_of
from reelwise.operators.joins import join_lookup
from reelwise.operators.search.approximate import QUALITY, approximate_cosines
from reelwise.operators.search.dense import top_mutual_cosines
from reelwise.operators.search.kernels import TopKSpec
from reelwise.operators.search.sparse import UnitVectors, top_sparse_cosines
from reelwise.operators.search.terms import top_term_cosines, unit_term_vectors
from reelwise.sources.scratch import materialize

N_NEIGHBORS = 10

_MOVIE_COLUMNS = ("seed_id", "pos", "movie_id", "similarity")
_USER_COLUMNS = ("user_id", "pos", "neighbor_id", "similarity")


def build_content_vectors(features: DataFrame) -> DataFrame:
    """Convert TF-IDF features to a materialized table of unit vectors."""
    vectors = features.select("movie_id", buckets_of("features"), values_of("features"))
    return unit_term_vectors(vectors.toDF("id", "dims", "weights"))


def find_similar_by_content(
    features: DataFrame, k: int = N_NEIGHBORS, seeds: DataFrame | None = None
) -> DataFrame:
    """Find nearest neighbours by TF-IDF features, for all movies or the ``movie_id`` values in ``seeds``."""
    vectors = build_content_vectors(features)
    seed_vectors = (
        vectors
        if seeds is None
        else vectors.join(_get_seed_ids(seeds), "id", "left_semi")
    )
    return top_term_cosines(seed_vectors, vectors, TopKSpec(k, skip_self=True)).toDF(
        *_MOVIE_COLUMNS
    )


def find_similar_by_ratings(
    matrix: DataFrame,
    k: int = N_NEIGHBORS,
    seeds: DataFrame | None = None,
    positive_only: bool = False,
) -> DataFrame:
    """Find nearest neighbours by uncentred rating vectors, for all movies in the matrix or those in ``seeds``."""
    seed_ids = None if seeds is None else _get_seed_ids(seeds)
    spec = TopKSpec(k, skip_self=True, positive_only=positive_only)
    return top_sparse_cosines(
        _build_rating_vectors(matrix, "movie_id", "user_id"), spec, seed_ids
    ).toDF(*_MOVIE_COLUMNS)


def find_similar_by_factors(
    movie_vectors: DataFrame, k: int = N_NEIGHBORS
) -> DataFrame:
    """Find each movie's nearest neighbours by latent factor vectors."""
    unit_vectors = movie_vectors.select("id", l2_normalize("features").alias("weights"))
    return top_mutual_cosines(unit_vectors, TopKSpec(k, skip_self=True)).toDF(
        *_MOVIE_COLUMNS
    )


def find_nearest_users(
    matrix: DataFrame, k: int = N_NEIGHBORS, positive_only: bool = False
) -> DataFrame:
    """Find the nearest neighbours of every user in the matrix by uncentred rating vectors."""
    spec = TopKSpec(k, skip_self=True, positive_only=positive_only)
    return top_sparse_cosines(
        _build_rating_vectors(matrix, "user_id", "movie_id"), spec
    ).toDF(*_USER_COLUMNS)


def find_approx_similar_by_content(
    features: DataFrame, k: int = N_NEIGHBORS, quality: float = QUALITY
) -> DataFrame:
    """Find approximate content neighbours with positive similarities summing to about ``quality`` of the optimum."""
    entries = materialize(
        feature_rows(features, "movie_id").selectExpr(
            "movie_id id", "bigint(bucket) dim", "weight"
        )
    )
    return approximate_cosines(UnitVectors.of(entries), k, quality).toDF(
        *_MOVIE_COLUMNS
    )


def find_approx_similar_by_ratings(
    matrix: DataFrame, k: int = N_NEIGHBORS, quality: float = QUALITY
) -> DataFrame:
    """Find approximate rating neighbours with positive similarities summing to about ``quality`` of the optimum."""
    return approximate_cosines(
        _build_rating_vectors(matrix, "movie_id", "user_id"), k, quality
    ).toDF(*_MOVIE_COLUMNS)


def find_approx_nearest_users(
    matrix: DataFrame, k: int = N_NEIGHBORS, quality: float = QUALITY
) -> DataFrame:
    """Find approximate user neighbours with positive similarities summing to about ``quality`` of the optimum."""
    return approximate_cosines(
        _build_rating_vectors(matrix, "user_id", "movie_id"), k, quality
    ).toDF(*_USER_COLUMNS)


def impute_cold_start_vectors(
    features: DataFrame, movie_vectors: DataFrame, k: int = N_NEIGHBORS
) -> DataFrame:
    """Impute each missing movie vector as the mean over the ``k`` nearest content neighbours that have one.

    Returns ``movie_id, dim, factor, n_donors``. Movies sharing no weighted term with any such neighbour are omitted.
    """
    content_vectors = build_content_vectors(features)
    cold, warm = (
        content_vectors.join(movie_vectors.select("id"), "id", how)
        for how in ("left_anti", "left_semi")
    )
    neighbors = materialize(
        top_term_cosines(cold, materialize(warm), TopKSpec(k, positive_only=True))
    )
    neighbor_vectors = join_lookup(
        neighbors,
        movie_vectors.select(col("id").alias("match_id"), "features"),
        "match_id",
    )
    factors = neighbor_vectors.select(
        col("seed_id").alias("movie_id"),
        posexplode("features").alias("place", "factor"),
    )
    return factors.groupBy("movie_id", (col("place") + 1).alias("dim")).agg(
        avg("factor").alias("factor"), count("*").cast("int").alias("n_donors")
    )


def _get_seed_ids(seeds: DataFrame) -> DataFrame:
    return seeds.select(col("movie_id").alias("id")).distinct()


def _build_rating_vectors(matrix: DataFrame, id_col: str, dim_col: str) -> UnitVectors:
    return UnitVectors.of(
        matrix.select(id_col, dim_col, "avg_rating").toDF("id", "dim", "weight")
    )
