import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from reelwise.llm import hmm, queries
from reelwise.llm.hmm import Hmm, fit_hmm
from reelwise.llm.language_model import END_SYMBOL, fit_language_model, score_texts
from reelwise.llm.packed import sizes_to_bounds
from tests.llm.support import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    load_sample_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def model():
    rng = np.random.default_rng(1)
    return Hmm(
        rng.dirichlet(np.ones(3)),
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3).T,
    )


def reference_forward_score(model, symbols):
    state_probs, score = model.start, 0.0
    for symbol in symbols:
        state_probs = state_probs * model.emissions[symbol]
        score += math.log10(state_probs.sum())
        state_probs = state_probs / state_probs.sum() @ model.transitions
    return score


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_score(counts, text):
    smoothed_total = counts.total() + len(counts) + 1
    token_counts = [counts[token] for token in tokens(text)]
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        sum(math.log10((count + 1) / smoothed_total) for count in token_counts),
    )


@pytest.mark.parametrize("segment_symbols", [1, 2, 128])
def test_likelihoods_and_expected_counts_match_sums_over_all_paths(
    model, monkeypatch, segment_symbols
):
    monkeypatch.setattr(hmm, "SEGMENT_SYMBOLS", segment_symbols)
    monkeypatch.setattr(hmm, "_SEGMENTS_AT_ONCE", 2)
    sequences = [[0, 3, 3, 1, 2], [2], [1, 0]]
    expected, actual = (
        Hmm(np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))) for _ in range(2)
    )
    likelihoods = []
    for symbols in sequences:
        path_probs = {
            path: model.start[path[0]]
            * math.prod(model.transitions[transition] for transition in pairwise(path))
            * model.emissions[symbols, path].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            expected.start[path[0]] += probability / likelihoods[-1]
            np.add.at(
                expected.emissions, (symbols, path), probability / likelihoods[-1]
            )
            for transition in pairwise(path):
                expected.transitions[transition] += probability / likelihoods[-1]

    packed = np.concatenate(sequences), sizes_to_bounds(list(map(len, sequences)))
    assert model.log10_likelihoods(*packed) == pytest.approx(np.log10(likelihoods))
    assert model.add_expected_counts(*packed, actual) == pytest.approx(
        np.log10(likelihoods).sum(), rel=1e-4
    )
    for name, values in vars(expected).items():
        assert getattr(actual, name) == pytest.approx(values, abs=1e-4)


def test_scores_are_exact_across_segments(model, monkeypatch):
    monkeypatch.setattr(hmm, "_SEGMENTS_AT_ONCE", 3)
    sequences = [
        np.random.default_rng(size).integers(0, 4, size)
        for size in (127, 128, 129, 1, 3000)
    ]
    scores = model.log10_likelihoods(
        np.concatenate(sequences), sizes_to_bounds(list(map(len, sequences)))
    )
    assert scores == pytest.approx(
        [reference_forward_score(model, symbols) for symbols in sequences], rel=1e-12
    )


def test_training_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(2)
    sequences_df = spark.createDataFrame(
        [((rng.integers(0, 2, 200) + n % 2 * 2).tolist(),) for n in range(30)]
    )
    first_model, second_model = (
        fit_hmm(sequences_df.repartition(n), np.ones(4), 2, 3, seed=1) for n in (1, 5)
    )
    assert first_model.emissions == pytest.approx(second_model.emissions, abs=1e-4)
    assert sorted(first_model.emissions[:2].sum(axis=0)) == pytest.approx(
        [0, 1], abs=0.05
    )


def test_edge_case_rows_match_brute_force(spark, no_broadcast):
    training_rows = [*make_edge_case_rows(), (50, "Tie tie TIE two two two")]
    language_model = fit_language_model(
        make_documents_df(spark, training_rows),
        n_states=2,
        iterations=1,
        max_frequent_words=40,
    )
    counts = Counter(token for _, text in training_rows for token in tokens(text))
    symbols = {None: END_SYMBOL} | {
        word[:-1]: n
        for n, word in enumerate(
            language_model.frequent_words.to_pylist(), END_SYMBOL + 1
        )
    }
    class_totals = Counter()
    for word in counts.keys() - symbols.keys():
        class_totals[word[-1]] += counts[word] + 1

    def compute_expected_score(text):
        rare_words = [token for token in tokens(text) if token not in symbols]
        within_class_score = sum(
            math.log10((counts[word] + 1) / (class_totals[word[-1]] + 1))
            for word in rare_words
        )
        return (
            reference_forward_score(
                language_model.hmm,
                [symbols[t] if t in symbols else t[-1] for t in tokens(text)],
            )
            + within_class_score
        )

    rows = [
        *training_rows,
        (60, generate_text("new", 80, ["xq", "ka"])),
        (61, "unheard " * 50),
    ]
    scored_df = score_texts(
        with_colliding_columns(make_documents_df(spark, rows), "score", "s"),
        language_model,
        keep=["doc_id", "word", "score"],
    )
    assert scored_df.columns == [
        "doc_id",
        "word",
        "score",
        "n_tokens",
        "n_known",
        "base_score",
    ]
    assert_same_rows(
        collect_rows(scored_df),
        [
            (
                doc_id,
                "word",
                compute_expected_score(text),
                *reference_unigram_score(counts, text),
            )
            for doc_id, text in rows
        ],
    )


def test_empty_training_set_and_empty_table(spark):
    language_model = fit_language_model(make_documents_df(spark, []), iterations=1)
    (row,) = score_texts(
        make_documents_df(spark, [(1, "two words")]), language_model
    ).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0
    assert not score_texts(make_documents_df(spark, []), language_model).collect()


def test_model_beats_baseline_on_held_out_sample_data(spark, small_dir):
    rows = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 7 == 2, text)
        for doc_id, text in load_sample_rows(small_dir)
    ]
    counts = Counter(
        token for _, held_out, text in rows if not held_out for token in tokens(text)
    )
    report = queries.language_model_scores(spark, small_dir).collect()
    expected = [
        (doc_id, held_out, *reference_unigram_score(counts, text), counts.total())
        for doc_id, held_out, text in rows
    ]
    assert_same_rows(
        [(*row[:4], row.base_score, row.train_tokens) for row in report], expected
    )
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in report if row.held_out
    ]
    assert np.median(gains) > 0.1
