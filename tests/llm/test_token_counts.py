import random
from collections import Counter

import pytest

from reelwise.llm import queries
from reelwise.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens,
    concat_fields,
    split_sections,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    load_sample_rows,
    with_colliding_columns,
)

SCHEMA = "text string, sections array<struct<start: int, end: int>>"


def brute_force_token_counts(tokenizer, text, sections, rule):
    """Compute the expected token counts from the tokenizer's own offsets, one character at a time."""
    spans = [
        (span[0], n, span[1])
        for n, span in enumerate(sections)
        if span and None not in tuple(span)
    ]
    section_by_pos = {}
    for start, section_idx, end in sorted(
        (max(start, 0), n, end) for start, n, end in spans
    ):
        section_by_pos = dict.fromkeys(range(start, end), section_idx) | section_by_pos
    counts = [0.0] * len(sections)
    n_crossing = 0
    offsets = tokenizer.encode(text).offsets
    for start, end in offsets:
        overlaps = Counter(
            section_by_pos[pos] for pos in range(start, end) if pos in section_by_pos
        )
        if overlaps:
            n_crossing += max(overlaps.values()) < end - start
            section_by_rule = {
                "first": [*overlaps][0],
                "last": [*overlaps][-1],
                "largest": max(overlaps, key=overlaps.get),
            }
            for section_idx, overlap in overlaps.items():
                counts[section_idx] += (
                    overlap / overlaps.total()
                    if rule == "proportional"
                    else section_idx == section_by_rule[rule]
                )
    return (
        len(offsets),
        pytest.approx(counts),
        n_crossing,
        len(offsets) - round(sum(counts)),
    )


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_arbitrary_spans_match_brute_force(spark, tokenizer, vocabulary, rule):
    rng = random.Random(1)
    rows = [
        (None, [(0, 5)]),
        ("no sections", None),
        ("nulls", [None, (None, 3), (1, None), (2, 4)]),
    ]
    for seed in range(150):
        text = generate_text(seed, 6) + rng.choice(
            ["", " 漢字😀é", " internationalization<|endoftext|>"]
        )
        starts = [rng.randint(-3, len(text) + 3) for _ in range(rng.randint(0, 14))]
        rows.append(
            (
                text,
                [
                    (start, start + rng.choice([-2, 0, 1, 1, 2, 3, 9, 30]))
                    for start in starts
                ],
            )
        )
    for row in count_tokens(
        spark.createDataFrame(rows, SCHEMA), vocabulary, rule
    ).collect():
        assert row[2:] == brute_force_token_counts(
            tokenizer, row.text or "", row.sections or [], rule
        )


def test_token_spanning_fields_is_allocated_proportionally(spark, vocabulary):
    records_df = concat_fields(
        spark.createDataFrame(
            [("in", None, "formation")], "a string, b string, c string"
        ),
        "abc",
        "",
    )
    (row,) = count_tokens(records_df, vocabulary, "proportional").collect()
    assert list(map(tuple, row.sections)) == [("a", 0, 2), ("b", 2, 2), ("c", 2, 11)]
    assert (row.n_tokens, row.n_crossing, row.section_tokens) == (
        1,
        1,
        pytest.approx([2 / 11, 0, 9 / 11]),
    )


def test_sentences_cover_all_tokens_in_edge_case_rows(spark, tokenizer, vocabulary):
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), (77, "Één. 3.5 two!\nthree\nfour")]
    )
    docs_df = docs_df.withColumn("sections", split_sections())
    rows = count_tokens(
        with_colliding_columns(docs_df, "n_tokens"), vocabulary
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) + 1
    assert all(
        sum(row.section_tokens) == row.n_tokens == len(tokenizer.encode(row.text or ""))
        for row in rows
    )
    assert list(map(tuple, rows[-1].sections)) == [(0, 5), (5, 14), (14, 20), (20, 24)]
    assert_colliding_columns_preserved(rows)
    assert not count_tokens(docs_df.limit(0), vocabulary).collect()
    with pytest.raises(ValueError, match="rule"):
        count_tokens(docs_df, vocabulary, "middle")


def test_report_on_sample_data(spark, small_dir, tokenizer):
    report = {
        row.doc_id: sum(row.sentence_tokens)
        for row in queries.sentence_token_counts(spark, small_dir).collect()
    }
    assert report == {
        doc_id: len(tokenizer.encode(text))
        for doc_id, text in load_sample_rows(small_dir)
    }
