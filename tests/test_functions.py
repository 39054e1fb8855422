import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from reelwise.functions import numbers, text, vectors
from tests.support import collect_rows


def evaluate(spark, schema, values, expression):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        value
        for (value,) in collect_rows(
            spark.createDataFrame(rows, schema).select(expression)
        )
    ]


def test_scores_round_half_away_from_zero(spark):
    scores = [0.0078125, -0.0078125, 0.1 + 0.2, 0.3, 4e-7]
    assert evaluate(spark, "x double", scores, numbers.score_sort_key("x")) == [
        7813,
        -7813,
        300_000,
        300_000,
        0,
    ]


def test_hash_uniform_is_uniformly_distributed(spark):
    uniform_col = numbers.hash_uniform("id")
    low, mean, high = (
        spark.range(20_000)
        .agg(F.min(uniform_col), avg(uniform_col), F.max(uniform_col))
        .first()
    )
    assert 0 <= low < 0.001 and 0.999 < high < 1
    assert mean == pytest.approx(0.5, abs=0.01)


def test_movie_document_skips_null_fields(spark):
    movies = [("Lamp | Co", "A|B"), ("Lamp", None), (None, "A")]
    documents = evaluate(
        spark, "title string, genres string", movies, text.build_movie_document()
    )
    assert documents == ["Lamp | Co A B", "Lamp", "A"]


def test_split_genres_preserves_whitespace_and_empty_values(spark):
    assert evaluate(
        spark, "genres string", ["A| A||A|", None], text.split_genres()
    ) == [["A", " A", "", "A", ""], None]
    assert evaluate(
        spark, "genres string", ["A| A||A|"], text.split_genres(distinct=True)
    ) == [["A", " A", ""]]


def test_dot_products_accumulate_in_double_precision(spark):
    pairs = [([16_777_216.0, 1.0], [1.0, 1.0]), (None, [1.0, 1.0])]
    schema = "a array<float>, b array<float>"
    assert evaluate(spark, schema, pairs, vectors.dot("a", "b")) == [16_777_217.0, None]
    assert evaluate(spark, schema, pairs, vectors.unrolled_dot("a", "b", 2)) == [
        16_777_217.0,
        None,
    ]


def test_cosine_is_zero_for_an_all_zero_vector(spark):
    pairs = [
        ([3.0, 4.0], [4.0, 3.0]),
        ([0.0, 0.0], [1.0, 1.0]),
        ([1.0, 0.0], [-2.0, 0.0]),
    ]
    cosines = evaluate(
        spark, "a array<double>, b array<double>", pairs, vectors.cosine("a", "b")
    )
    assert cosines == pytest.approx([0.96, 0, -1])


def test_is_finite_vector_rejects_null_empty_and_non_finite_values(spark):
    values = [[0.0, -1.0], None, [], [None, 1.0], [math.nan], [-math.inf]]
    assert (
        evaluate(spark, "v array<float>", values, vectors.is_finite_vector("v"))
        == [True] + [False] * 5
    )
