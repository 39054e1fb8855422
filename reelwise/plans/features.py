"""Feature engineering for similarity search: text features and the rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import content
from reelwise.operators.matrix import popular_movie_matrix
from reelwise.plans import inputs, sql
from reelwise.sources.models import save_content_features, save_rating_matrix
from reelwise.sources.scratch import new_scratch_path


def movie_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each movie's title and genres into ordered lowercase terms, removing stop words."""
    return content.term_rows(
        inputs.load_catalogue(spark, data_dir), inputs.stop_words(spark, data_dir)
    )


MOVIE_TERMS_SQL = f"""
WITH {sql.CATALOGUE_CTE}, {sql.terms_cte(without_stop_words=True)}
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY place)::INTEGER AS pos, term FROM terms
"""


def bucket_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hash bucket's inverse document frequency and the number of terms that collide in it."""
    return content.bucket_report(
        inputs.load_catalogue(spark, data_dir), inputs.stop_words(spark, data_dir)
    )


BUCKET_IDF_WEIGHTS_SQL = f"""
WITH {sql.CATALOGUE_CTE}, {sql.terms_cte(without_stop_words=True)}, {sql.BUCKETS_CTE}
SELECT bucket::INTEGER AS bucket, count(DISTINCT term) AS n_terms, count(DISTINCT movie_id) AS n_movies,
    {sql.idf_expr("n_movies")} AS idf
FROM range(4096) AS numbers (bucket) LEFT JOIN (SELECT * FROM terms JOIN buckets USING (term)) USING (bucket)
GROUP BY 1
"""


def build_content_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a hashed TF-IDF vector for every catalogue movie, and return the saved entries."""
    features = content.tfidf_features(
        inputs.load_catalogue(spark, data_dir), inputs.stop_words(spark, data_dir)
    )
    saved_features = save_content_features(
        features, output_dir or new_scratch_path(spark, "content-features")
    )
    return content.feature_rows(saved_features, "movie_id")


BUILD_CONTENT_FEATURES_SQL = (
    f"WITH {sql.content_features(without_stop_words=True)} SELECT * FROM features"
)


def build_rating_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the sparse movie-user rating matrix for popular movies, and return its stored entries."""
    matrix = popular_movie_matrix(inputs.load_clean_ratings(spark, data_dir))
    return save_rating_matrix(
        matrix, output_dir or new_scratch_path(spark, "rating-matrix")
    )


BUILD_RATING_MATRIX_SQL = f"WITH {sql.CLEAN_RATINGS_CTE}, {sql.rating_matrix_cte('movie_id')} SELECT * FROM matrix"
