"""Batch serving of recommendation requests."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from reelwise.operators import recommend
from reelwise.operators.factors import FactorModel
from reelwise.operators.joins import attach_titles, join_lookup
from reelwise.sources.scratch import materialize

# Maximum number of recommendations per request.
MAX_TOP_N = 50

RESPONSE_SCHEMA = "request_id bigint, pos int, status int, movie_id bigint, title string, score double"


def handle_requests(
    requests: DataFrame,
    model: FactorModel,
    catalogue: DataFrame,
    unrounded: bool = False,
) -> DataFrame:
    """Return the user's ``top_n`` movies with titles for each distinct request. Already rated movies are not excluded.

    Requests with a null user or a ``top_n`` outside 1 to 50 get status 422; those for a user without a factor vector
    get 404. Both errors produce a single row at ``pos`` 0. Each user is scored once, even across multiple requests.
    See :func:`reelwise.operators.recommend.recommend_by_factors` for ``unrounded``.
    """
    return build_request_handler(model, catalogue, unrounded)(requests)


def build_request_handler(
    model: FactorModel, catalogue: DataFrame, unrounded: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable :func:`handle_requests` callable. Movie vectors are broadcast or indexed once, up front."""
    return partial(
        _build_responses,
        model,
        catalogue,
        recommend.build_factor_recommender(model.movies, unrounded),
    )


def _build_responses(
    model: FactorModel,
    catalogue: DataFrame,
    best_movies: Callable[[DataFrame, int], DataFrame],
    requests: DataFrame,
) -> DataFrame:
    top_n = coalesce("top_n", lit(recommend.DEFAULT_TOP_K))
    requests = materialize(
        requests.select("request_id", "user_id", top_n.alias("top_n")).distinct()
    )
    is_valid = isnotnull("user_id") & col("top_n").between(1, MAX_TOP_N)
    valid_requests = requests.filter(is_valid)

    user_limits = valid_requests.groupBy("user_id").agg(F.max("top_n").alias("longest"))
    k = valid_requests.agg(F.max("top_n")).first()[0] or 1
    user_vectors = materialize(model.for_users(valid_requests).users)
    recs = best_movies(user_vectors, k)
    limited_recs = (
        recs.join(user_limits, "user_id")
        .filter(col("pos") <= col("longest"))
        .drop("longest")
    )
    request_recs = join_lookup(
        valid_requests, materialize(attach_titles(limited_recs, catalogue)), "user_id"
    )
    unmatched = join_lookup(
        valid_requests,
        user_vectors.select(col("id").alias("user_id")),
        "user_id",
        "left_anti",
    )

    def build_errors(failed_requests: DataFrame, status: HTTPStatus) -> DataFrame:
        return failed_requests.select(
            "request_id", lit(0).alias("pos"), lit(status.value).alias("status")
        )

    validation_errors = build_errors(
        requests.filter(~is_valid), HTTPStatus.UNPROCESSABLE_ENTITY
    )
    return (
        request_recs.filter(col("pos") <= col("top_n"))
        .select(
            "request_id",
            "pos",
            lit(HTTPStatus.OK.value).alias("status"),
            "movie_id",
            "title",
            "score",
        )
        .unionByName(
            validation_errors.union(build_errors(unmatched, HTTPStatus.NOT_FOUND)),
            allowMissingColumns=True,
        )
    )
