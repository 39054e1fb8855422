import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm import queries
from reelwise.llm.packed import PackedStrings
from reelwise.llm.quality import fit_quality_model, score_quality
from reelwise.llm.text_rules import apply_rules
from reelwise.sources.tables import read_table
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    load_sample_rows,
    with_colliding_columns,
)
from tests.support import get_executed_plan

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def brute_force(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_spam(seed):
    """Generate synthetic spam text."""
    return (
        "!! ".join(generate_text(seed, 40).upper().split())
        if seed % 2
        else "$$$ ".join(generate_text(seed, 40).split())
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a ", "é", "\n", "\r", "\x0b", " ", "#|"]),
            max_size=90,
        )
    )
)
def test_counts_match_brute_force(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    packed = PackedStrings.of(pa.array(texts, pa.string()))
    words, bounds = packed.words()
    counts = apply_rules(packed, words.distinct()[1], bounds)
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == list(
        map(brute_force, texts)
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df.where("doc_id % 2 = 0"), max_rows=150)
    scored_df = score_quality(docs_df, model).where("NOT base_failed")
    held_out_pdf = scored_df.join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    ).toPandas()
    assert (
        (held_out_pdf.kept == held_out_pdf.quality).mean()
        > 0.98
        > held_out_pdf.quality.mean()
    )
    assert (
        np.mean((held_out_pdf.quality_probability - held_out_pdf.quality) ** 2) < 0.02
    )
    assert held_out_pdf.quality_probability.mean() == pytest.approx(
        held_out_pdf.quality.mean(), abs=0.04
    )


def test_edge_case_rows_and_labels(spark):
    training_rows = [
        (
            doc_id,
            generate_spam(doc_id) if doc_id % 3 == 0 else generate_text(doc_id, 40),
        )
        for doc_id in range(100, 160)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in training_rows] * 2
    labels += [(None, 0), (7, None), (99, 0), (99, 1), (0, 0), (5000, 1)]
    docs_df = with_colliding_columns(
        make_documents_df(
            spark, [*make_edge_case_rows(), *training_rows, (200, generate_spam(200))]
        ),
        "kept",
        "label",
        "features",
    )
    model = fit_quality_model(docs_df, make_labels_df(spark, labels))
    rows = score_quality(docs_df, model).collect()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == [
        brute_force(row.text or "") for row in rows
    ]
    predictions = [
        (row.kept, row.quality_tier) for row in rows if row.doc_id in (7, 99, 200)
    ]
    assert predictions == [(True, "high")] * 3 + [(False, "low")]
    assert_colliding_columns_preserved(rows)
    single_doc_df = score_quality(docs_df.where("doc_id = 101"), model).where("kept")
    assert single_doc_df.first().quality_probability == next(
        row.quality_probability for row in rows if row.doc_id == 101
    )
    assert get_executed_plan(single_doc_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(single_doc_df)


def test_falls_back_to_rules_without_labels(spark):
    model = fit_quality_model(make_documents_df(spark, []), make_labels_df(spark, []))
    docs_df = make_documents_df(spark, [(1, generate_spam(1)), (2, None)])
    assert [row.kept for row in score_quality(docs_df, model).collect()] == [
        True,
        False,
    ]
    assert not score_quality(make_documents_df(spark, []), model).collect()


def test_report_on_sample_data(spark, small_dir):
    report = {
        row.doc_id: row[1:7]
        for row in queries.quality_verdicts(spark, small_dir).collect()
    }
    assert report == {
        doc_id: brute_force(text) for doc_id, text in load_sample_rows(small_dir)
    }
