"""Serving pipeline: vector export conversion, artifact health checks, batch serving and end-to-end releases."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, isnotnull

from reelwise.operators.als import fit_als
from reelwise.operators.factors import FactorModel, normalize_vector_schema
from reelwise.operators.health import check_artifact_health
from reelwise.operators.serving import handle_requests
from reelwise.plans import inputs, sql
from reelwise.settings import Settings
from reelwise.sources import files
from reelwise.sources.models import (
    CATALOGUE,
    MOVIE_FACTORS,
    USER_FACTORS,
    load_model,
    save_model,
)
from reelwise.sources.scratch import new_scratch_path, scratch_scope
from reelwise.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def normalize_foreign_vectors(
    spark: SparkSession, data_dir: str, table: str = "embeddings"
) -> DataFrame:
    """Map a vector table with non-standard column names to the standard schema, and add each vector's length."""
    vectors = normalize_vector_schema(read_table(spark, data_dir, table))
    return vectors.filter(isnotnull("features")).withColumn(
        "n_factors", array_size("features")
    )


NORMALIZE_FOREIGN_VECTORS_SQL = """
SELECT vec_id AS id, embedding AS features, len(embedding)::INTEGER AS n_factors
FROM embeddings WHERE embedding IS NOT NULL
"""


def convert_factor_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_factors: int = inputs.N_FACTORS,
) -> DataFrame:
    """Convert exported user and movie vectors into validated serving tables, and return their rows."""
    return _convert_export(
        spark, data_dir, output_dir or new_scratch_path(spark, "model"), n_factors
    ).both_sides()


CONVERT_FACTOR_EXPORTS_SQL = f"""
WITH {sql.VECTORS_CTE}
SELECT 'user' AS side, user_id AS id, user_vector::FLOAT[] AS features FROM user_vectors
UNION ALL
SELECT 'movie', movie_id, movie_vector::FLOAT[] FROM movie_vectors
"""


def check_serving_artifacts(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Check that both vector tables and the catalogue are present, readable and complete, and that dimensions match."""
    vectors_dir, _ = inputs.locate_model(spark, data_dir, models_dir)
    return _check_artifact_health(
        spark, vectors_dir, inputs.resolve_catalogue_dir(spark, data_dir, models_dir)
    )


_VECTOR_HEALTH = """count(*) AS n_rows,
    count(*) FILTER (
        coalesce(len(features), 0) = 0 OR len(list_filter(features, lambda x: isfinite(x))) < len(features)) AS n_bad,
    min(len(features))::INTEGER AS min_length, max(len(features))::INTEGER AS max_length"""

CHECK_SERVING_ARTIFACTS_SQL = f"""
WITH lengths AS (SELECT len(features) AS n FROM user_factors UNION SELECT len(features) FROM movie_factors)
SELECT *, n_rows > 0 AND n_bad = 0 AND (artifact = 'movies' OR (SELECT count(n) FROM lengths) = 1) AS ok FROM (
    SELECT 'user_factors' AS artifact, {_VECTOR_HEALTH} FROM user_factors
    UNION ALL SELECT 'movie_factors', {_VECTOR_HEALTH} FROM movie_factors
    UNION ALL SELECT 'movies', count(*), count(*) - count(movie_id), NULL, NULL FROM movies)
"""


def serve_recommendation_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    n_factors: int = inputs.N_FACTORS,
) -> DataFrame:
    """Validate each request, generate recommendations with titles from the stored vectors, and write the responses."""
    model = inputs.load_factor_model(spark, data_dir, models_dir, n_factors)
    titles = inputs.titles(spark, data_dir, models_dir)
    responses = handle_requests(
        read_table(spark, data_dir, "rec_requests"), model, titles
    )
    return write_table(
        responses, output_dir or new_scratch_path(spark, "answers"), "answers"
    )


SERVE_RECOMMENDATION_REQUESTS_SQL = f"""
WITH {sql.ALL_SCORES_CTE}, {sql.TITLES_CTE},
requests AS (
    SELECT DISTINCT request_id, user_id, coalesce(top_n, 10) AS wanted,
        CASE WHEN user_id IS NULL OR wanted NOT BETWEEN 1 AND 50 THEN 422 WHEN user_vector IS NULL THEN 404
            ELSE 200 END AS status
    FROM rec_requests LEFT JOIN user_vectors USING (user_id)),
lists AS {sql.top_k_subquery("scores SEMI JOIN requests USING (user_id)", "user_id", "score", "movie_id", 50)}
SELECT request_id, pos, status, movie_id, {sql.TITLE_OR_FALLBACK} AS title, score
FROM requests JOIN lists USING (user_id) LEFT JOIN titles USING (movie_id) WHERE status = 200 AND pos <= wanted
UNION ALL
SELECT request_id, 0, status, NULL, NULL, NULL FROM requests WHERE status <> 200
"""


def retrain_and_serve_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run a full release: retrain, export, convert and validate the artifacts, then serve all requests from them."""
    release_dir = output_dir or new_scratch_path(spark, "release")
    requests = read_table(spark, data_dir, "rec_requests")
    titles = inputs.titles(spark, data_dir)
    with scratch_scope(spark):
        exported_model = save_model(
            fit_als(inputs.load_valid_ratings(spark, data_dir), settings=settings),
            f"{release_dir}/export",
        )
        model = _convert_export(
            spark, f"{release_dir}/export", release_dir, exported_model.n_factors
        )
        catalogue = write_table(titles, release_dir, CATALOGUE)

        health_report = [
            row.asDict()
            for row in _check_artifact_health(
                spark, f"{release_dir}/export", release_dir
            ).collect()
        ]
        files.write_json(spark, f"{release_dir}/health.json", health_report)
        invalid_artifacts = [
            artifact
            for artifact in health_report
            if artifact["n_rows"] and not artifact["ok"]
        ]
        if invalid_artifacts:
            raise RuntimeError(
                f"The release is damaged and was not served: {invalid_artifacts}"
            )
        return write_table(
            handle_requests(requests, model, catalogue, unrounded=True),
            release_dir,
            "answers",
        )


def _check_artifact_health(
    spark: SparkSession, vectors_dir: str, catalogue_dir: str
) -> DataFrame:
    locations = (
        (vectors_dir, USER_FACTORS),
        (vectors_dir, MOVIE_FACTORS),
        (catalogue_dir, CATALOGUE),
    )
    return check_artifact_health(
        spark, *(partial(read_table, spark, *location) for location in locations)
    )


def _convert_export(
    spark: SparkSession, export_dir: str, output_dir: str, n_factors: int
) -> FactorModel:
    """Write the usable vectors of an export, and ``conversion.json`` with what was kept and refused per side."""
    model = save_model(load_model(spark, export_dir, n_factors), output_dir)
    report = {}
    for table_name, vectors in (
        (USER_FACTORS, model.users),
        (MOVIE_FACTORS, model.movies),
    ):
        n_exported = read_table(spark, export_dir, table_name).count()
        n_valid = vectors.count()
        report[table_name] = {
            "n_kept": n_valid,
            "n_refused": n_exported - n_valid,
            "n_factors": n_factors,
        }
    files.write_json(spark, f"{output_dir}/conversion.json", report)
    log.info("Converted %s: %s", export_dir, report)
    return model
