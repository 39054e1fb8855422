import hashlib
import random
import re
from collections import Counter

import pytest

from reelwise.llm import queries
from reelwise.llm.prefix_doubling import NO_RANK, OFFSET_BITS, double_prefixes, rerank
from reelwise.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    load_sample_rows,
    with_colliding_columns,
)


def brute_force_dedup(texts, length):
    """Map each text to its removed spans and remaining bytes by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[pos : pos + length]
        for data in encoded
        for pos in range(len(data) - length + 1)
    )
    results = {}
    for text, data in zip(texts, encoded):
        removed_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if counts[data[pos : pos + length]] > 1:
                removed_mask[pos : pos + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        results[text] = spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
    return results


def assert_matches_brute_force(rows, texts, length):
    expected = brute_force_dedup(texts, length)
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        assert (list(map(tuple, row.removed_spans)), row.kept) == expected[row.text]
        assert (row.n_bytes, row.n_removed) == (
            len((row.text or "").encode()),
            row.n_bytes - len(row.kept),
        )


def generate_overlapping_texts(rng, length):
    """Concatenate random slices of a few source texts to produce repeats of varying length and overlap."""
    source_texts = [generate_text(n, length) for n in range(40)]
    source_texts += ["".join(rng.choices("ab", [9, 1], k=9 * length)), "xyz" * length]
    slices = (
        source[
            (start := rng.randrange(len(source))) : start
            + rng.randint(length // 2, 2 * length)
        ]
        for source in rng.choices(source_texts, k=600)
    )
    return ["".join(next(slices) for _ in range(rng.randint(1, 4))) for _ in range(150)]


@pytest.mark.parametrize("length", [32, 200])
def test_overlapping_repeats_match_brute_force(spark, configure, length):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 97})
    texts = generate_overlapping_texts(random.Random(length), length)
    assert_matches_brute_force(
        remove_repeated_substrings(
            make_documents_df(spark, enumerate(texts)), length
        ).collect(),
        texts,
        length,
    )


def test_edge_case_rows_and_repeats_at_threshold_and_block_boundaries(spark):
    long_text = generate_text("blocks", 30_000, "bcdfghjk")
    short_text = generate_text("threshold", 200, "bcdfghjk")
    block_size = 2**OFFSET_BITS - 200
    boundary_repeats = [
        long_text[block_size - 1 :][:200],
        long_text[2 * block_size :][:200],
        long_text[3 * block_size - 400 :][:900],
    ]
    injected_texts = [long_text, *boundary_repeats, long_text[-200:], short_text]
    injected_texts += [f"<{short_text[:199]}>", f"<{short_text[300:500]}>"]
    rows = [*make_edge_case_rows(), *enumerate(injected_texts, 100)]
    result = remove_repeated_substrings(
        with_colliding_columns(make_documents_df(spark, rows), "kept", "first_block")
    ).collect()
    assert_matches_brute_force(result, [text for _, text in rows], 200)
    assert_colliding_columns_preserved(result)
    assert {
        row.doc_id: row.n_removed for row in result if row.doc_id in (106, 107)
    } == {106: 0, 107: 200}


def test_passage_in_every_document_is_removed_at_character_boundaries(
    spark, configure, no_broadcast
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    # The surrounding characters differ between documents but share the UTF-8 byte adjacent to the passage.
    texts = [
        f"{n}{chr(0x4000 + 64 * n)}{generate_text('hot', 90)}{chr(0x4000 + 64 * n)}{n}"
        for n in range(128)
    ]
    result = remove_repeated_substrings(
        make_documents_df(spark, enumerate(texts)), whole_characters=True
    ).collect()
    assert {row.doc_id: row.kept.decode() for row in result} == {
        n: f"{n}{n}" for n in range(128)
    }


def test_empty_table_and_invalid_min_length(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="min_length"):
        remove_repeated_substrings(make_documents_df(spark, []), 8)


def test_prefix_doubling_from_single_bytes_ranks_by_first_occurrence(spark):
    text = "abracadabra cadabra abrac"
    bytes_df = spark.createDataFrame(
        [(pos, ord(c)) for pos, c in enumerate(text)], "position bigint, byte bigint"
    )
    (result,) = double_prefixes(
        rerank(bytes_df.selectExpr("*", "1 AS length", "1 AS offset"), ["byte"]), 4
    ).collect()
    ngrams = [text[pos : pos + 4] for pos in range(len(text) - 3)]
    expected = {
        pos: ngrams.index(ngram)
        for pos, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
    }
    assert {
        pos: rank for pos, rank in zip(result.position, result.rank) if rank != NO_RANK
    } == expected


def test_report_on_sample_data(spark, small_dir):
    rows = load_sample_rows(small_dir)
    expected = brute_force_dedup([text for _, text in rows], 200)
    report = {
        row.doc_id: row[3:]
        for row in queries.repeated_passages(spark, small_dir).collect()
    }
    assert report == {
        doc_id: (len(expected[text][0]), hashlib.sha256(expected[text][1]).hexdigest())
        for doc_id, text in rows
    }
