"""Every search code path must match a brute-force sort of the full score matrix."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from reelwise.functions.numbers import UNROUNDED_SCALE
from reelwise.operators.search import tiles
from reelwise.operators.search.kernels import (
    TopKSpec,
    find_top_k_matches,
    search_block_pairs,
    pack_unit_vectors,
    read_vectors,
)
from reelwise.sources.scratch import scratch_scope
from tests.support import assert_same_rows, brute_force_top_k, normalize_rows

INDEXED_SEARCH_LIMITS = {
    "broadcast_entries": 10,
    "head_vectors": 16,
    "cone_cell_vectors": 16,
    "term_cell_vectors": 16,
    "lane_vectors": 40,
}


def make_ids(matrix):
    """Return one id per row, unsorted and spanning the full 64-bit range."""
    ids = [(n * 7919) % 10_007 - 500 for n in range(len(matrix))]
    return [-(2**63), 2**63 - 1, *ids][: len(matrix)]


def dense_table(matrix):
    return pa.table({"id": make_ids(matrix), "weights": matrix.tolist()})


def sparse_table(matrix):
    dims = pa.array([np.flatnonzero(row) for row in matrix], pa.list_(pa.int64()))
    weights = pa.array([row[row != 0] for row in matrix], pa.list_(pa.float64()))
    return pa.table({"id": make_ids(matrix), "dims": dims, "weights": weights})


def make_edge_case_matrix(n_rows=150, n_dims=200):
    """Build a sparse matrix of edge cases: a hot dimension, duplicates (a third of the rows), all-zero rows, rows that share no dimension with any other, and one dense row."""
    rng = np.random.default_rng(3)
    matrix = rng.integers(1, 6, (n_rows, n_dims)).astype(float)
    matrix *= rng.random((n_rows, n_dims)) < 0.9 / np.arange(1, n_dims + 1)
    matrix[100:] = matrix[20]
    matrix[5:10] = 0
    matrix[10] = 1
    return np.hstack([matrix, np.eye(n_rows)[:, 5:8]])


def make_clustered_matrix(n_rows, n_dims, n_clusters, seed=5):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(n_clusters, n_dims))
    return centers[np.arange(n_rows) % n_clusters] + 0.1 * rng.normal(
        size=(n_rows, n_dims)
    )


def make_exclusions(spark, ids):
    """Build random exclusion pairs, plus a seed that excludes every match and a duplicate that excludes all but three."""
    rng = np.random.default_rng(9)
    pairs = {(seed, match) for seed in ids for match in ids if rng.random() < 0.1}
    pairs |= {(ids[0], match) for match in ids} | {
        (ids[-1], match) for match in ids[3:]
    }
    return pairs, spark.createDataFrame([*pairs, *pairs], "seed_id long, match_id long")


def expected_top_k(matrix, rule, excluded=frozenset()):
    def is_allowed(seed, match, score):
        is_self = rule.skip_self and seed == match
        is_non_positive = rule.positive_only and score <= 0
        return not (is_self or is_non_positive or (seed, match) in excluded)

    return brute_force_top_k(
        make_ids(matrix), make_ids(matrix), matrix @ matrix.T, rule.k, is_allowed
    )


@settings(deadline=None, database=None)
@given(
    matrix=arrays(
        float,
        st.tuples(st.integers(1, 70), st.integers(1, 6)),
        elements=st.sampled_from([0, 0, 1, 2, -1]),
    ),
    rule=st.builds(TopKSpec, st.integers(1, 80), st.booleans(), st.booleans()),
    as_table=st.sampled_from([dense_table, sparse_table]),
)
def test_kernel_matches_brute_force(matrix, rule, as_table):
    result = find_top_k_matches(
        as_table(matrix), read_vectors(as_table(matrix)).bands(), rule
    )
    assert_same_rows(
        [tuple(row.values()) for row in result.to_pylist()],
        expected_top_k(matrix, rule),
    )


def test_kernel_is_exact_across_norm_bands():
    candidates = np.random.default_rng(1).integers(-3, 4, (6000, 4)).astype(float)
    seeds = np.vstack([candidates[:30], np.zeros(4)])
    result = find_top_k_matches(
        dense_table(seeds), read_vectors(dense_table(candidates)).bands(), TopKSpec(20)
    )
    expected = brute_force_top_k(
        make_ids(seeds), make_ids(candidates), seeds @ candidates.T, 20
    )
    assert_same_rows([tuple(row.values()) for row in result.to_pylist()], expected)


def test_kernel_scores_frequent_dimensions_without_gathering_entries():
    rng = np.random.default_rng(1)
    candidates = (
        rng.integers(-3, 4, (6000, 30))
        * (rng.random((6000, 30)) < [0.5, 0.07, 0.01] * 10)
        * 1.0
    )
    seeds = candidates[:30]
    bands = read_vectors(sparse_table(candidates)).bands()
    result = find_top_k_matches(sparse_table(seeds), bands, TopKSpec(20))
    expected = brute_force_top_k(
        make_ids(seeds), make_ids(candidates), seeds @ candidates.T, 20
    )
    assert_same_rows([tuple(row.values()) for row in result.to_pylist()], expected)
    assert np.count_nonzero(bands[0].rare_usage) == 10


@pytest.mark.parametrize(
    ("rule", "order"),
    [(TopKSpec(3), [2, 3, 1]), (TopKSpec(3, scale=UNROUNDED_SCALE), [3, 2, 1])],
)
def test_scores_equal_to_six_decimals_tie_unless_unrounded(rule, order):
    candidates = pa.table(
        {"id": [3, 2, 1], "weights": [[1.0000004], [1.0000001], [0.9999994]]}
    )
    result = find_top_k_matches(
        pa.table({"id": [9], "weights": [[1.0]]}),
        read_vectors(candidates).bands(),
        rule,
    )
    assert result["match_id"].to_pylist() == order


def test_top_k_spec_rejects_zero_k():
    with pytest.raises(ValueError):
        TopKSpec(0)


@pytest.mark.parametrize("positive_only", [False, True])
def test_single_precision_prefilter_keeps_all_matches(positive_only):
    rng = np.random.default_rng(1)
    rule = TopKSpec(3, skip_self=True, positive_only=positive_only)
    matrix = rng.normal(size=(1300, 6))
    matrix[:200], matrix[200:203] = matrix[0] + 2e-3 * rng.normal(size=(200, 6)), 0
    matrix = normalize_rows(matrix)
    (block,) = pack_unit_vectors(
        dense_table(matrix).append_column("block", pa.repeat(0, len(matrix)))
    ).to_pylist()
    block_pair = {
        f"{side}_{name}": [value]
        for side in ("seed", "match")
        for name, value in block.items()
    }
    result = pa.Table.from_batches(
        search_block_pairs([pa.record_batch(block_pair | {"mutual": [False]})], rule)
    )
    expected = [
        (seed, match, score) for seed, _, match, score in expected_top_k(matrix, rule)
    ]
    assert_same_rows([tuple(row.values()) for row in result.to_pylist()], expected)


@pytest.fixture
def visits(monkeypatch):
    """Record the number of (seed, cell) probes in each step of an indexed search."""
    probe_counts = []
    search_tiles = tiles.search_tiles

    def search_tiles_spy(df, *args):
        probe_counts.append(df.filter("is_seed").count())
        return search_tiles(df, *args)

    monkeypatch.setattr(tiles, "search_tiles", search_tiles_spy)
    return probe_counts


def assert_scores_correct_and_ordered(actual, matrix):
    returned_pairs = {(seed, match) for seed, _, match, _ in actual}
    ids = make_ids(matrix)
    assert_same_rows(
        actual,
        brute_force_top_k(
            ids,
            ids,
            matrix @ matrix.T,
            10,
            lambda seed, match, _: (seed, match) in returned_pairs,
        ),
    )
