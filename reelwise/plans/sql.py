"""Shared DuckDB SQL fragments for the ``*_SQL`` reference queries.

The reference queries express the expected result as directly as possible, using all-pairs comparisons where that is
simplest. They are meant for validating results on small tables; no job runs them.
"""

VALID_RATINGS_CTE = """valid AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5)"""

IS_COMPLETE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)"

CLEAN_RATINGS_CTE = f"clean AS (SELECT user_id, movie_id, ts, max(rating) AS rating FROM ratings WHERE {IS_COMPLETE} GROUP BY ALL)"

CATALOGUE_CTE = """catalogue AS (
    SELECT * FROM movies WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title, genres) = 1)"""

MOVIE_GENRES_CTE = "pieces AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM catalogue)"

TITLES_CTE = "titles AS (SELECT movie_id, min(title) AS title FROM movies GROUP BY ALL)"

TITLE_OR_FALLBACK = "coalesce(title, 'movieId=' || movie_id)"

YEAR = "year(make_timestamp(CASE WHEN ts BETWEEN -62135596800 AND 253402300799 THEN ts END * 1000000))::INTEGER"

USER_VECTORS, MOVIE_VECTORS = (
    f"""{entity}_vectors AS (
    SELECT id AS {entity}_id, list_filter(features::DOUBLE[], lambda x: isfinite(x)) AS {entity}_vector
    FROM {entity}_factors WHERE len(features) = 20 AND len({entity}_vector) = 20)"""
    for entity in ("user", "movie")
)

VECTORS_CTE = f"{USER_VECTORS}, {MOVIE_VECTORS}"

PREDICTION = "list_dot_product(user_vector, movie_vector)"

ALL_SCORES_CTE = f"{VECTORS_CTE}, scores AS (SELECT user_id, movie_id, {PREDICTION} AS score FROM user_vectors, movie_vectors)"

VECTOR_JOINS = (
    "LEFT JOIN user_vectors USING (user_id) LEFT JOIN movie_vectors USING (movie_id)"
)

ERROR_METRICS = f"""count(*) AS n_ratings, count({PREDICTION}) AS n_scored,
    sqrt(avg(({PREDICTION} - rating) ^ 2)) AS rmse, avg(abs({PREDICTION} - rating)) AS mae"""


def top_k_subquery(
    source: str, partition_by: str, score: str, tie_breaker: str, k: int
) -> str:
    """Build a subquery that selects the top ``k`` rows of each group, with their rank in ``pos``."""
    window_spec = (
        f"PARTITION BY {partition_by} ORDER BY round({score}, 6) DESC, {tie_breaker}"
    )
    return f"(SELECT *, row_number() OVER ({window_spec})::INTEGER AS pos FROM {source} QUALIFY pos <= {k})"


def favorites_cte(source: str) -> str:
    """Build the ``favorites`` CTE: each user's highest-rated row in ``source``, preferring the latest on ties."""
    window_spec = "PARTITION BY user_id ORDER BY rating DESC, ts DESC, movie_id"
    return f"favorites AS (SELECT * FROM {source} QUALIFY row_number() OVER ({window_spec}) = 1)"


def rating_matrix_cte(id_col: str, source: str = "clean") -> str:
    """Build the ``matrix`` CTE: the mean rating per movie and user, for ids in ``id_col`` with at least 50 ratings."""
    return f"""matrix AS (
    SELECT movie_id, user_id, avg(rating) AS avg_rating
    FROM (SELECT * FROM {source} QUALIFY count(*) OVER (PARTITION BY {id_col}) >= 50) GROUP BY ALL)"""


def cosines_cte(entries_query: str) -> str:
    """Build the ``cosines`` CTE: pairwise cosine similarity of distinct ids, from (id, dimension, weight) rows."""
    return f"""entries (id, dim, weight) AS ({entries_query}),
lengths AS (SELECT id, sqrt(sum(weight * weight)) AS length FROM entries GROUP BY id),
products AS (
    SELECT a.id AS a_id, b.id AS b_id, sum(a.weight * b.weight) AS product
    FROM entries a JOIN entries b USING (dim) GROUP BY ALL),
cosines AS (
    SELECT a.id AS seed_id, b.id AS match_id, coalesce(product / nullif(a.length * b.length, 0), 0) AS similarity
    FROM lengths a JOIN lengths b ON a.id <> b.id LEFT JOIN products ON a_id = a.id AND b_id = b.id)"""


def nearest_neighbors_subquery(k: int, source: str = "cosines") -> str:
    """Build a subquery that selects each seed's ``k`` nearest neighbours from ``source``."""
    return top_k_subquery(source, "seed_id", "similarity", "match_id", k)


def _split_csv_fields(table: str, n_fields: int) -> str:
    field_pattern = '("(?:[^"]|"")*"|[^,]*)'
    record_pattern = "^" + field_pattern + f"(?:,{field_pattern})?" * (n_fields - 1)
    raw_fields = ", ".join(
        f"regexp_extract(raw_line, '{record_pattern}', {i + 1})"
        for i in range(n_fields)
    )
    unquote_expr = """nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')"""
    return f"(SELECT *, list_transform([{raw_fields}], lambda x: {unquote_expr}) AS fields FROM {table})"


def _parse_integer(text_expr: str) -> str:
    return rf"try_cast(regexp_extract({text_expr}, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT)"


VALID_RATING_LINES_CTE = f"""valid_lines AS (
    SELECT line_id, file_name, {_parse_integer("fields[1]")} AS user_id, {_parse_integer("fields[2]")} AS movie_id,
        try_cast(fields[3] AS DOUBLE) AS rating, {_parse_integer("fields[4]")} AS ts
    FROM {_split_csv_fields("rating_lines", 4)}
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5)"""

TITLED_MOVIE_LINES_CTE = f"""titled_lines AS (
    SELECT line_id, received_at, {_parse_integer("fields[1]")} AS movie_id, fields[2] AS title, fields[3] AS genres
    FROM {_split_csv_fields("movie_lines", 3)} WHERE movie_id IS NOT NULL AND title IS NOT NULL)"""


def terms_cte(source: str = "catalogue", without_stop_words: bool = False) -> str:
    """Build the ``terms`` CTE: ``source`` exploded to one row per ``term``, with the token position in ``place``."""
    whitespace = r"[ \t\n\x0B\f\r]"
    text_expr = f"regexp_replace(lower(title || ' ' || replace(genres, '|', ' ')), '{whitespace}+$', '')"
    return f"""terms AS (
    SELECT * FROM (
        SELECT *, unnest(words) AS term, generate_subscripts(words, 1) AS place
        FROM (SELECT *, string_split_regex({text_expr}, '{whitespace}') AS words FROM {source} WHERE {text_expr} <> ''))
    {"WHERE term NOT IN (SELECT word FROM stop_words)" if without_stop_words else ""})"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"({value} * {factor}::UBIGINT % {2**32}::UBIGINT)"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} + ({value} >> {32 - bits}))"


# The ``buckets`` CTE maps each distinct term to its MurmurHash3 (x86, 32-bit, seed 42) modulo 4096.
# The magic numbers are MurmurHash3 constants.
BUCKETS_CTE = f"""term_blocks AS (
    SELECT term, strlen(term) AS n, hex(encode(term)) AS x,
        list_transform(range(0, 2 * n + 1, 8), lambda i: (
            '0x0' || x[i + 7:i + 8] || x[i + 5:i + 6] || x[i + 3:i + 4] || x[i + 1:i + 2])::UBIGINT) AS blocks
    FROM (SELECT DISTINCT term FROM terms)),
term_hashes AS (
    SELECT term,
        list_transform(blocks, lambda k: {_multiply_uint32(_rotate_left_uint32(_multiply_uint32("k", 0xCC9E2D51), 15), 0x1B873593)}) AS mixed,
        list_reduce(list_prepend(42::UBIGINT, mixed[1:n // 4]),
            lambda h, k: {_multiply_uint32(f"({_rotate_left_uint32('xor(h, k)', 13)} * 5 + {0xE6546B64}::UBIGINT)", 1)}) AS body,
        xor(xor(body, mixed[-1]), n::UBIGINT) AS h0
    FROM term_blocks),
buckets AS (
    SELECT term, (xor(h2, h2 >> 16) % 4096)::INTEGER AS bucket FROM (
        SELECT term, {_multiply_uint32("xor(h0, h0 >> 16)", 0x85EBCA6B)} AS h1, {_multiply_uint32("xor(h1, h1 >> 13)", 0xC2B2AE35)} AS h2
        FROM term_hashes))"""


def idf_expr(doc_freq: str) -> str:
    return f"ln(((SELECT count(*) FROM catalogue) + 1) / ({doc_freq} + 1))"


def content_features(without_stop_words: bool = False) -> str:
    """Build the ``catalogue`` and ``features`` CTEs, the latter with a TF-IDF weight per movie and hash bucket."""
    return f"""{CATALOGUE_CTE}, {terms_cte(without_stop_words=without_stop_words)}, {BUCKETS_CTE},
counts AS (SELECT movie_id, bucket, count(*)::INTEGER AS term_count FROM terms JOIN buckets USING (term) GROUP BY ALL),
features AS (SELECT *, term_count * {idf_expr("count(*) OVER (PARTITION BY bucket)")} AS weight FROM counts)"""


# Add a zero-weight entry per movie so that movies with no terms still appear in the pairs.
_CONTENT_ENTRIES = "SELECT movie_id, bucket, weight FROM features UNION ALL SELECT movie_id, NULL, 0 FROM catalogue"

CONTENT_COSINES_CTE = f"{content_features()}, {cosines_cte(_CONTENT_ENTRIES)}"
MOVIE_COSINES_CTE = cosines_cte("SELECT movie_id, user_id, avg_rating FROM matrix")
USER_COSINES_CTE = cosines_cte("SELECT user_id, movie_id, avg_rating FROM matrix")
