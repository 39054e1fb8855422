"""Column expressions for movie titles and genres."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    lit,
    split,
    translate,
)

# Prepended to the movie id to form a placeholder title for movies missing from the catalogue.
FALLBACK_TITLE_PREFIX = "movieId="


def build_movie_document(
    title: Column | str = "title", genres: Column | str = "genres"
) -> Column:
    """Concatenate the title and pipe-delimited genres into one space-separated string, skipping nulls."""
    return concat_ws(" ", title, translate(genres, "|", " "))


def split_genres(genres: Column | str = "genres", distinct: bool = False) -> Column:
    """Split pipe-delimited genres into an array, without trimming whitespace or dropping empty strings."""
    genre_array = split(genres, r"\|")
    return array_distinct(genre_array) if distinct else genre_array


def title_or_fallback(
    title: Column | str = "title", movie_id: Column | str = "movie_id"
) -> Column:
    """Return the title, or a placeholder built from the movie id if the title is null."""
    return coalesce(title, concat(lit(FALLBACK_TITLE_PREFIX), movie_id))
