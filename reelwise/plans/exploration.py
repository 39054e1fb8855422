"""Exploratory queries on the ratings and the catalogue: profiles, rankings and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import distribution, statistics
from reelwise.operators.joins import attach_titles
from reelwise.operators.statistics import DEFAULT_TOP_N, MIN_RATINGS
from reelwise.plans import inputs, sql
from reelwise.sources.tables import read_table

_MOVIE_STATS = f"""{sql.CLEAN_RATINGS_CTE},
stats AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM clean GROUP BY ALL)"""


def profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct user and movie counts, and rating range of the clean ratings."""
    return statistics.compute_rating_profile(inputs.load_clean_ratings(spark, data_dir))


PROFILE_RATINGS_SQL = f"""
WITH {sql.CLEAN_RATINGS_CTE}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    min(rating) AS min_rating, max(rating) AS max_rating
FROM clean
"""


def profile_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue row counts before and after cleaning."""
    return statistics.compute_catalogue_profile(read_table(spark, data_dir, "movies"))


PROFILE_CATALOGUE_SQL = """
SELECT count(*) AS n_rows, count(movie_id || title || genres) AS n_complete,
    count(DISTINCT movie_id) FILTER (title || genres IS NOT NULL) AS n_movies
FROM movies
"""


def approx_yearly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the valid ratings per year and overall in one scan, with approximate distinct user and movie counts."""
    return statistics.estimate_yearly_profile(
        inputs.load_valid_ratings(spark, data_dir)
    )


def movie_rating_stats(
    spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Compute the count and mean of clean ratings for each movie with at least ``min_ratings`` ratings."""
    return statistics.compute_movie_stats(
        inputs.load_clean_ratings(spark, data_dir), min_ratings
    )


MOVIE_RATING_STATS_SQL = (
    f"WITH {_MOVIE_STATS} SELECT * FROM stats WHERE n_ratings >= 50"
)


def top_rated_movies(
    spark: SparkSession,
    data_dir: str,
    top_n: int = DEFAULT_TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return the ``top_n`` catalogue movies by mean rating, among those with at least ``min_ratings`` ratings."""
    stats = movie_rating_stats(spark, data_dir, min_ratings)
    return statistics.get_top_rated(
        stats, inputs.load_catalogue(spark, data_dir), top_n
    )


TOP_RATED_MOVIES_SQL = f"""
WITH {_MOVIE_STATS}, {sql.CATALOGUE_CTE}
SELECT row_number() OVER (ORDER BY round(avg_rating, 6) DESC, n_ratings DESC, movie_id)::INTEGER AS pos,
    movie_id, title, avg_rating, n_ratings
FROM stats JOIN catalogue USING (movie_id) WHERE n_ratings >= 50 QUALIFY pos <= 20
"""


def most_rated_movies(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top_n`` catalogue movies with the most clean ratings."""
    stats = statistics.compute_movie_stats(
        inputs.load_clean_ratings(spark, data_dir), min_ratings=1
    )
    return statistics.get_most_rated(
        stats, inputs.load_catalogue(spark, data_dir), top_n
    ).drop("avg_rating")


MOST_RATED_MOVIES_SQL = f"""
WITH {_MOVIE_STATS}, {sql.CATALOGUE_CTE}
SELECT row_number() OVER (ORDER BY n_ratings DESC, movie_id)::INTEGER AS pos, movie_id, title, n_ratings
FROM stats JOIN catalogue USING (movie_id) QUALIFY pos <= 20
"""


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of clean ratings per genre."""
    return statistics.compute_genre_stats(
        inputs.load_clean_ratings(spark, data_dir),
        inputs.load_catalogue(spark, data_dir),
    )


GENRE_RATING_STATS_SQL = f"""
WITH {sql.CLEAN_RATINGS_CTE}, {sql.CATALOGUE_CTE}, {sql.MOVIE_GENRES_CTE}
SELECT genre, count(*) AS n_ratings, avg(rating) AS avg_rating FROM clean JOIN pieces USING (movie_id) GROUP BY ALL
"""


def ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean ratings per UTC calendar year."""
    return statistics.count_ratings_by_year(inputs.load_clean_ratings(spark, data_dir))


RATINGS_BY_YEAR_SQL = f"WITH {sql.CLEAN_RATINGS_CTE} SELECT {sql.YEAR} AS rating_year, count(*) AS n_ratings FROM clean GROUP BY 1"


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the clean ratings with ten equal-width bins."""
    return distribution.histogram(
        distribution.value_counts(inputs.load_clean_ratings(spark, data_dir))
    )


RATING_HISTOGRAM_SQL = f"""
WITH {sql.CLEAN_RATINGS_CTE},
extent AS (SELECT min(rating) AS lo, max(rating) AS hi, if(lo = hi, 1, 10) AS last_bin FROM clean HAVING count(*) > 0),
bins AS (
    SELECT bin::INTEGER AS bin, last_bin,
        lo + (bin - 1) * (hi - lo) / 10 AS bin_low, lo + bin * (hi - lo) / 10 AS bin_high
    FROM extent JOIN range(1, 11) AS numbers (bin) ON bin <= last_bin)
SELECT bin, bin_low, bin_high, count(rating) AS n_ratings
FROM bins LEFT JOIN clean ON rating >= bin_low AND (rating < bin_high OR bin = last_bin) GROUP BY ALL
"""


def rating_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate of the clean ratings at 200 points, to overlay on the histogram."""
    return distribution.density(
        distribution.value_counts(inputs.load_clean_ratings(spark, data_dir))
    )


RATING_DENSITY_SQL = f"""
WITH {sql.CLEAN_RATINGS_CTE},
extent AS (SELECT min(rating) AS lo, max(rating) AS hi, stddev_samp(rating) * pow(count(*), -0.2) AS h FROM clean),
points AS (SELECT point, h, lo + point * (hi - lo) / 199 AS x FROM extent, range(200) AS numbers (point) WHERE lo < hi)
SELECT point::INTEGER AS point, x, avg(exp(-pow((x - rating) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM points, clean GROUP BY ALL
"""


def favorite_movie_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's highest-rated movie with its title, breaking ties by most recent rating."""
    favorites = statistics.get_favorite_movies(
        inputs.load_complete_ratings(spark, data_dir)
    )
    return attach_titles(favorites, inputs.load_catalogue(spark, data_dir))


FAVORITE_MOVIE_PER_USER_SQL = f"""
WITH {sql.CLEAN_RATINGS_CTE}, {sql.CATALOGUE_CTE}, {sql.favorites_cte("clean")}
SELECT user_id, movie_id, rating, ts, {sql.TITLE_OR_FALLBACK} AS title
FROM favorites LEFT JOIN catalogue USING (movie_id)
"""
