"""Health checks for the serving artifacts: both vector tables and the catalogue."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count_if, isnull

from reelwise.functions.vectors import is_finite_vector
from reelwise.operators.factors import normalize_vector_schema

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "artifact string, n_rows bigint, n_bad bigint, min_length int, max_length int, ok boolean"
_ARTIFACT_ERRORS = (FileNotFoundError, ValueError, PySparkException, Py4JJavaError)

ArtifactLoader = Callable[[], DataFrame]


class _ArtifactStats(NamedTuple):
    n_rows: int = 0
    n_bad: int = 0
    min_length: int | None = None
    max_length: int | None = None

    @property
    def is_sound(self) -> bool:
        return self.n_rows > 0 and self.n_bad == 0


def check_artifact_health(
    spark: SparkSession,
    user_factors: ArtifactLoader,
    movie_factors: ArtifactLoader,
    movies: ArtifactLoader,
) -> DataFrame:
    """Report each artifact's row count, invalid row count and status. Each is loaded and checked independently.

    A vector table is ``ok`` if it is non-empty, all its vectors are valid, and both tables share one vector length.
    Failures are reported rather than raised: a missing or unreadable artifact has zero rows, and one that lacks its
    required columns has every row counted as invalid.
    """
    loaders = {"user_factors": user_factors, "movie_factors": movie_factors}
    vector_stats = {
        name: _inspect_artifact(name, load, _compute_vector_stats)
        for name, load in loaders.items()
    }
    lengths = {
        length
        for stats in vector_stats.values()
        for length in (stats.min_length, stats.max_length)
    } - {None}
    rows = [
        (name, *stats, stats.is_sound and len(lengths) == 1)
        for name, stats in vector_stats.items()
    ]
    catalogue_stats = _inspect_artifact("movies", movies, _compute_catalogue_stats)
    return spark.createDataFrame(
        [*rows, ("movies", *catalogue_stats, catalogue_stats.is_sound)], _REPORT_SCHEMA
    )


def _inspect_artifact(
    name: str, load: ArtifactLoader, compute_stats: Callable[[DataFrame], DataFrame]
) -> _ArtifactStats:
    n_rows = 0
    try:
        table = load()
        n_rows = table.count()
        return _ArtifactStats(n_rows, *compute_stats(table).first())
    except _ARTIFACT_ERRORS as exc:
        log.warning(
            "%s cannot be served: %s", name, " ".join(str(exc).splitlines()[:2])
        )
        return _ArtifactStats(n_rows, n_bad=n_rows)


def _compute_vector_stats(table: DataFrame) -> DataFrame:
    length = array_size("features")
    return normalize_vector_schema(table).agg(
        count_if(~is_finite_vector("features")), F.min(length), F.max(length)
    )


def _compute_catalogue_stats(table: DataFrame) -> DataFrame:
    return table.select("movie_id", "title").agg(count_if(isnull("movie_id")))
