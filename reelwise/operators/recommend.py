"""Per-user movie recommendations from a factor model, content features, and rating-based neighbours.

Recommendations are ranked from 1 in ``pos`` by score rounded to six decimals, with ties broken by smallest movie id.
Scores are not clipped to the rating scale.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from reelwise.functions.numbers import UNROUNDED_SCALE
from reelwise.operators.content import smoothed_idf
from reelwise.operators.factors import FactorModel
from reelwise.operators.joins import filter_by_keys, join_lookup
from reelwise.operators.metrics import USER_MOVIE_KEY, get_liked_pairs
from reelwise.operators.search.approximate import QUALITY, approximate_products
from reelwise.operators.search.dense import prepare_products, top_products
from reelwise.operators.search.kernels import TopKSpec
from reelwise.operators.search.terms import top_term_cosines, unit_term_vectors
from reelwise.operators.similarity import (
    N_NEIGHBORS,
    build_content_vectors,
    find_nearest_users,
    find_similar_by_content,
    find_similar_by_ratings,
)
from reelwise.operators.statistics import explode_genres
from reelwise.operators.votes import best_voted
from reelwise.sources.scratch import materialize

DEFAULT_TOP_K = 10
FAVORITE_TOP_K = 5

_RECOMMENDATION_COLUMNS = ("user_id", "pos", "movie_id", "score")


def recommend_by_factors(
    model: FactorModel,
    k: int = DEFAULT_TOP_K,
    seen: DataFrame | None = None,
    unrounded: bool = False,
) -> DataFrame:
    """Return each user's top ``k`` predictions, excluding the user-movie pairs in ``seen`` if provided.

    With ``unrounded``, scores are compared at full precision, so they are non-increasing even beyond six decimals.
    """
    top_k = top_products(
        _to_search_vectors(model.users),
        _to_search_vectors(model.movies),
        _build_ranking_rule(k, unrounded),
        _to_excluded_pairs(seen),
    )
    return top_k.toDF(*_RECOMMENDATION_COLUMNS)


def build_factor_recommender(
    movies: DataFrame, unrounded: bool = False
) -> Callable[[DataFrame, int], DataFrame]:
    """Return :func:`recommend_by_factors` as a function of user vectors and ``k``, preparing movie vectors once."""
    search = prepare_products(_to_search_vectors(movies))
    return lambda users, k: search(
        _to_search_vectors(users), _build_ranking_rule(k, unrounded)
    ).toDF(*_RECOMMENDATION_COLUMNS)


def recommend_by_factors_approx(
    model: FactorModel, k: int = DEFAULT_TOP_K, quality: float = QUALITY
) -> DataFrame:
    """Approximate :func:`recommend_by_factors` with a recall of about ``quality`` or higher. Scores are exact."""
    top_k = approximate_products(
        _to_search_vectors(model.users),
        _to_search_vectors(model.movies),
        TopKSpec(k),
        quality,
    )
    return top_k.toDF(*_RECOMMENDATION_COLUMNS)


def recommend_by_popularity(
    users: DataFrame, ratings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend the most rated movies each user has not rated, using a one-factor model with identical user vectors."""
    user_factors = users.select(
        col("user_id").alias("id"), array(lit(1.0)).alias("features")
    )
    rating_counts = ratings.groupBy(col("movie_id").alias("id")).agg(
        array(count("*").cast("double")).alias("features")
    )
    return recommend_by_factors(
        FactorModel(user_factors, materialize(rating_counts), 1), k, seen=ratings
    )


def recommend_by_favorite_content(
    favorites: DataFrame, features: DataFrame, k: int = FAVORITE_TOP_K
) -> DataFrame:
    """Recommend content neighbours of each user's favourite (``seed_id``), searching each distinct favourite once."""
    favorites = materialize(favorites.select(USER_MOVIE_KEY))
    return _join_favorite_neighbors(
        favorites, find_similar_by_content(features, k, favorites)
    )


def recommend_by_favorite_ratings(
    favorites: DataFrame, matrix: DataFrame, k: int = FAVORITE_TOP_K
) -> DataFrame:
    """Recommend rating-based neighbours of each user's favourite (``seed_id``), if that movie is in the matrix."""
    favorites = materialize(favorites.select(USER_MOVIE_KEY))
    return _join_favorite_neighbors(
        favorites, find_similar_by_ratings(matrix, k, favorites)
    )


def recommend_by_favorite(
    favorites: DataFrame,
    features: DataFrame,
    matrix: DataFrame,
    k: int = FAVORITE_TOP_K,
) -> DataFrame:
    """Union both rankings for each user's favourite, unblended, with ``method`` set to ``content`` or ``ratings``."""
    by_content = recommend_by_favorite_content(favorites, features, k).withColumn(
        "method", lit("content")
    )
    by_ratings = recommend_by_favorite_ratings(favorites, matrix, k).withColumn(
        "method", lit("ratings")
    )
    return by_content.union(by_ratings).select(
        "user_id", "method", "pos", "seed_id", "movie_id", "similarity"
    )


def recommend_unseen_by_favorite_content(
    favorites: DataFrame, features: DataFrame, seen: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend the movies most similar in content to each user's favourite, excluding the pairs in ``seen``."""
    movie_vectors = build_content_vectors(features)
    favorite_vectors = join_lookup(
        materialize(favorites.select(USER_MOVIE_KEY)),
        movie_vectors.withColumnRenamed("id", "movie_id"),
        "movie_id",
    )
    seeds = favorite_vectors.select(col("user_id").alias("id"), "dims", "weights")
    return top_term_cosines(
        seeds, movie_vectors, TopKSpec(k), _to_excluded_pairs(seen)
    ).toDF(*_RECOMMENDATION_COLUMNS)


def recommend_hybrid(
    model: FactorModel,
    favorites: DataFrame,
    features: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Recommend for every user in ``favorites`` by ``factors``, falling back to ``content`` for cold-start users."""
    favorites = materialize(favorites.select(USER_MOVIE_KEY))
    cold_start_favorites = favorites.join(
        model.users.select(col("id").alias("user_id")), "user_id", "left_anti"
    )
    by_factors = recommend_by_factors(model.for_users(favorites), k).withColumn(
        "method", lit("factors")
    )
    by_content = (
        recommend_by_favorite_content(cold_start_favorites, features, k)
        .drop("seed_id")
        .withColumn("method", lit("content"))
    )
    return by_factors.union(by_content).select(
        "user_id", "pos", "method", "movie_id", "score"
    )


def recommend_by_user_neighbors(matrix: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Recommend unseen movies by the sum of similarity times rating over the ``n_neighbors`` who rated them."""
    neighbors = materialize(find_nearest_users(matrix, positive_only=True).drop("pos"))
    sources = neighbors.toDF("user_id", "source_id", "weight")
    sources = sources.unionByName(
        matrix.selectExpr("user_id", "movie_id AS seen_id"), allowMissingColumns=True
    )
    source_ratings = matrix.selectExpr(
        "user_id AS source_id", "movie_id", "avg_rating AS weight"
    )
    top_k = best_voted(sources, source_ratings, k, N_NEIGHBORS * matrix.count())
    return top_k.select(*_RECOMMENDATION_COLUMNS, col("n_votes").alias("n_neighbors"))


def recommend_by_movie_neighbors(
    matrix: DataFrame, k: int = DEFAULT_TOP_K, users: DataFrame | None = None
) -> DataFrame:
    """Recommend unseen neighbours of the movies a user rated, scored by the sum of rating times similarity.

    ``because_id`` is the rated movie that contributes most to the score. Covers all users unless ``users`` is given.
    """
    neighbors = materialize(
        find_similar_by_ratings(matrix, positive_only=True).drop("pos")
    )
    user_ratings = (
        matrix
        if users is None
        else materialize(filter_by_keys(matrix, "user_id", users))
    )
    sources = user_ratings.selectExpr(
        "user_id",
        "movie_id AS source_id",
        "avg_rating AS weight",
        "movie_id AS seen_id",
    )
    top_k = best_voted(
        sources,
        neighbors.toDF("source_id", "movie_id", "weight"),
        k,
        N_NEIGHBORS * user_ratings.count(),
    )
    return top_k.select(*_RECOMMENDATION_COLUMNS, "because_id")


def recommend_by_genre_profile(
    ratings: DataFrame, catalogue: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend the unseen movies most similar to the summed IDF-weighted genre vectors of a user's liked movies."""
    catalogue = materialize(catalogue.select("movie_id", "genres"))
    genres = explode_genres(catalogue, distinct=True).select(
        "movie_id", xxhash64("genre").alias("dims")
    )
    idf = genres.groupBy("dims").agg(
        smoothed_idf(catalogue.count(), count("*")).alias("weights")
    )
    genre_weights = materialize(join_lookup(genres, materialize(idf), "dims"))
    liked_genres = join_lookup(
        get_liked_pairs(ratings), genre_weights, "movie_id", sample_from=ratings
    )
    profiles = liked_genres.groupBy("user_id", "dims").agg(
        F.sum("weights").alias("weights")
    )

    def to_unit_vectors(entries: DataFrame, key: str) -> DataFrame:
        grouped = entries.groupBy(key).agg(
            sort_array(collect_list(struct("dims", "weights"))).alias("entry")
        )
        return unit_term_vectors(
            grouped.select(col(key).alias("id"), "entry.dims", "entry.weights")
        )

    top_k = top_term_cosines(
        to_unit_vectors(profiles, "user_id"),
        to_unit_vectors(genre_weights, "movie_id"),
        TopKSpec(k),
        _to_excluded_pairs(ratings),
    )
    return top_k.toDF(*_RECOMMENDATION_COLUMNS)


def nest_recommendations(recommendations: DataFrame) -> DataFrame:
    """Return one row per user, with a ``recommendations`` array ordered by ``pos``."""
    entry = struct(
        *(name for name in recommendations.columns if name not in ("user_id", "pos"))
    ).alias("entry")
    sorted_entries = sort_array(collect_list(struct("pos", entry)))
    return recommendations.groupBy("user_id").agg(
        sorted_entries["entry"].alias("recommendations")
    )


def flatten_recommendations(nested: DataFrame) -> DataFrame:
    """Explode ``recommendations`` into one row per entry. This is the inverse of :func:`nest_recommendations`."""
    passthrough_columns = [name for name in nested.columns if name != "recommendations"]
    entries = nested.select(
        *passthrough_columns, posexplode("recommendations").alias("place", "entry")
    )
    return entries.select(
        *passthrough_columns, (col("place") + 1).alias("pos"), "entry.*"
    )


def _build_ranking_rule(k: int, unrounded: bool) -> TopKSpec:
    return TopKSpec(k, scale=UNROUNDED_SCALE) if unrounded else TopKSpec(k)


def _to_search_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select("id", col("features").alias("weights"))


def _to_excluded_pairs(seen: DataFrame | None) -> DataFrame | None:
    return (
        None
        if seen is None
        else seen.select(USER_MOVIE_KEY).toDF("seed_id", "match_id")
    )


def _join_favorite_neighbors(favorites: DataFrame, neighbors: DataFrame) -> DataFrame:
    recommendations = join_lookup(
        favorites.withColumnRenamed("movie_id", "seed_id"),
        materialize(neighbors),
        "seed_id",
    )
    return recommendations.select("user_id", "pos", "seed_id", "movie_id", "similarity")
