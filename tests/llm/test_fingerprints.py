import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm.fingerprints import (
    ENTROPY_LEVELS,
    digest,
    compute_entropy_levels,
    digest_similarity,
    rank_entropy_levels,
)
from reelwise.llm.packed import PackedStrings
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)


def levels_of(data):
    return compute_entropy_levels(PackedStrings.of(pa.array([data], pa.binary())))[
        : max(len(data) - 63, 0)
    ].tolist()


def brute_force_digest(data, level_ranks):
    ranks = [level_ranks[level] for level in levels_of(data)]
    windows = (
        range(max(start, 0), min(start + 64, len(ranks)))
        for start in range(-63, len(ranks))
    )
    votes = Counter(min(window, key=ranks.__getitem__) for window in windows if window)
    features = list(
        dict.fromkeys(
            data[offset : offset + 64]
            for offset in sorted(votes)
            if votes[offset] >= 16
        )
    ) or [data]
    bloom_filters = np.zeros((math.ceil(len(features) / 160), 2048), bool)
    for index, feature in enumerate(features):
        bloom_filters[
            index // 160,
            [xxhash.xxh3_64_intdigest(feature) >> 11 * n & 2047 for n in range(5)],
        ] = True
    return np.packbits(bloom_filters).tobytes()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=150)
        | st.binary(min_size=64, max_size=150)
        | st.just(bytes(range(70))),
        max_size=4,
    )
)
def test_rolling_entropy_matches_per_window_entropy(texts):
    def compute_expected_level(window):
        entropy = -sum(n / 64 * math.log2(n / 64) for n in Counter(window).values())
        return entropy * 1000 / 6 if len(window) == 64 else ENTROPY_LEVELS

    expected = [
        compute_expected_level(text[offset : offset + 64])
        for text in texts
        for offset in range(len(text))
    ]
    assert compute_entropy_levels(
        PackedStrings.of(pa.array(texts, pa.binary()))
    ) + 0.5 == pytest.approx(expected, abs=0.55)


def test_digests_of_edge_case_rows_match_brute_force(spark):
    docs_df = with_colliding_columns(
        make_documents_df(
            spark,
            [
                *make_edge_case_rows(),
                *((n, generate_text(n, 40)[:n]) for n in range(58, 68)),
            ],
        ),
        "level",
    )
    level_ranks = rank_entropy_levels(docs_df)
    texts = [(row.text or "").encode() for row in docs_df.collect()]
    counts = Counter(level for text in texts for level in levels_of(text))
    counts_by_rank = [counts[level] for level in np.argsort(level_ranks)]
    assert (
        counts_by_rank == sorted(counts_by_rank)
        and sum(counts_by_rank) == counts.total()
    )
    rows = docs_df.withColumn("digest", digest("text", level_ranks)).collect()
    assert [row.digest for row in rows] == [
        brute_force_digest(text, level_ranks.tolist()) for text in texts
    ]
    assert_colliding_columns_preserved(rows)


def test_similarity_reflects_content_overlap(spark):
    pairs = [
        (None, "", 1, 1),
        ("short", "short", 1, 1),
        ("short", "other", 0, 0),
        ("", generate_text(1, 900), 0, 0),
    ]
    for n_words in (200, 1000, 20_000):
        text_a = generate_text(1, n_words)
        text_b = generate_text(2, n_words)
        midpoint = len(text_a) // 2
        pairs += [
            (text_a, text_a, 1, 1),
            (text_a, text_b, 0, 0.02),
            (text_a, text_a[:midpoint] + text_b[midpoint:], 0.3, 0.6),
        ]
        pairs += [(text_a, f"Inserted. {text_a}", 0.8, 1)]
    pairs_df = spark.createDataFrame(
        pairs, "text string, other string, least string, most string"
    )
    level_ranks = rank_entropy_levels(pairs_df)
    digests_df = pairs_df.select(
        digest("text", level_ranks).alias("a"), digest("other", level_ranks).alias("b")
    )
    scores = digests_df.select(
        digest_similarity("a", "b"), digest_similarity("b", "a")
    ).collect()
    for (*_, min_score, max_score), (score, reverse_score) in zip(
        pairs, scores, strict=True
    ):
        assert min_score <= score <= max_score and score == pytest.approx(reverse_score)


def test_null_digests_and_empty_table(spark):
    assert (
        spark.sql("SELECT binary(NULL) AS a")
        .select(digest_similarity("a", "a"))
        .first()[0]
        is None
    )
    empty_df = make_documents_df(spark, [])
    assert not empty_df.select(digest("text", rank_entropy_levels(empty_df))).collect()
