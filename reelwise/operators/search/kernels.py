"""Executor-side kernels that multiply the vectors in a tile and select each seed's top-k matches."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from reelwise.functions.numbers import SCORE_SCALE
from reelwise.operators.arrays import (
    as_lists,
    as_matrix,
    flatten,
    list_sizes,
    find_positions,
    iter_key_groups,
)

# Pickle this module by value, so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Threshold for a seed with fewer than k matches so far: any finite score meets it.
NO_THRESHOLD = -sys.float_info.max
# Upper bounds on scores are widened by this factor, so that floating-point error cannot make one too tight.
BOUND_MARGIN = 1 + 1e-12
# Zero-weight entries in this dimension pair up vectors with no other dimension in common. They do not affect scores.
SENTINEL_DIM = 0

# A score chunk holds a subset of seeds against all current candidates. Its rows are searched in column segments.
_MAX_CHUNK_CELLS = 1 << 20
_SEGMENT_SIZE = 64
_FIRST_BAND_SIZE = 1024
# A dimension used by at least one in twelve candidates is cheaper in a dense matrix product than entry by entry.
_DENSE_DIM_RATIO = 12
# Posting lists at least this long are cheaper to add as one slice than to gather entry by entry.
_LONG_POSTING_LIST_SIZE = 256
# Dense vectors are prefiltered in segments of this size, multiplying one segment by this many others at a time.
_SCREENED_RUN, _RUNS_PER_SCREEN = 256, 2
_EMPTY_MATCHES = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

ScoreChunks = Iterator[tuple[np.ndarray, np.ndarray]]
# Seed ids, match ids and scores.
Matches = tuple[np.ndarray, ...]


@dataclass(frozen=True)
class TopKSpec:
    """Selection criteria: keep the top ``k`` matches, optionally excluding self-matches and non-positive scores.

    Scores are compared by their *sort key*: the score times ``scale``, rounded to the nearest integer.
    """

    k: int
    skip_self: bool = False
    positive_only: bool = False
    scale: float = SCORE_SCALE

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"A list needs a length of at least 1, not {self.k}")

    def keys(self, scores: np.ndarray) -> np.ndarray:
        keys = np.rint(scores * self.scale)
        return np.where(scores > 0, keys, -np.inf) if self.positive_only else keys


class DenseVectors:
    """Dense vectors from rows of ``id`` and ``weights``, sorted by id."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table.sort_by("id")
        self.ids = flatten(self.table["id"])
        self.matrix = as_matrix(self.table["weights"])
        self.lengths = np.linalg.norm(self.matrix, axis=1)

    def bands(self) -> list[DenseVectors]:
        """Split into bands of increasing size, largest norms first. Most seeds find their top k in the first band."""
        offsets = [
            offset
            for offset in _FIRST_BAND_SIZE * 4 ** np.arange(8)
            if offset < len(self.ids)
        ]
        return [
            DenseVectors(self.table.take(indices))
            for indices in np.split(np.argsort(-self.lengths), offsets)
        ]

    def grids(
        self, seeds: DenseVectors, min_scores: np.ndarray | float = NO_THRESHOLD
    ) -> ScoreChunks:
        """Yield chunks of seed row indices and scores, pruning seeds whose norm is too small for ``min_scores``."""
        candidate_matrix = np.zeros((self.matrix.shape[1], _padded(len(self.ids))))
        candidate_matrix[:, : len(self.ids)] = self.matrix.T
        rows = np.flatnonzero(
            seeds.lengths * self.lengths.max() * BOUND_MARGIN >= min_scores
        )
        chunk_size = max(1, _MAX_CHUNK_CELLS // candidate_matrix.shape[1])
        for start in range(0, len(rows), chunk_size):
            yield rows[start : start + chunk_size], seeds.matrix[
                rows[start : start + chunk_size]
            ] @ candidate_matrix


class SparseVectors:
    """Sparse vectors from ``id``, ``dims`` and ``weights``. A row may hold many entries for one id or one dimension."""

    def __init__(self, table: pa.Table) -> None:
        sizes = list_sizes(table["weights"])
        entry_ids, dims = (
            _expand_to_entries(table[name], sizes) for name in ("id", "dims")
        )
        self.ids = np.sort(flatten(pc.unique(flatten(table["id"]))))
        rows, _ = find_positions(self.ids, entry_ids)
        order = np.argsort(
            rows.astype(np.min_scalar_type(len(self.ids))), kind="stable"
        )
        self.rows = rows[order]
        self.dims = dims[order]
        self.weights = flatten(table["weights"])[order]

    def bands(self) -> list[InvertedIndex]:
        return [InvertedIndex(self)]


class InvertedIndex:
    """Sparse candidates indexed by dimension: a dense matrix for frequent dimensions, posting lists for the rest."""

    def __init__(self, vectors: SparseVectors) -> None:
        self.ids = vectors.ids
        self.width = _padded(len(vectors.ids))
        order = np.argsort(vectors.dims)
        self.columns = vectors.rows[order]
        self.weights = vectors.weights[order]
        self.dims, self.starts, counts = np.unique(
            vectors.dims[order], return_index=True, return_counts=True
        )
        self.is_common = counts * _DENSE_DIM_RATIO >= self.width
        self.long_usage = np.where(
            self.is_common | (counts < _LONG_POSTING_LIST_SIZE), 0, counts
        )
        self.rare_usage = np.where(self.is_common, 0, counts - self.long_usage)
        self.matrix_row = np.cumsum(self.is_common) - 1
        self.matrix = np.zeros((self.is_common.sum(), self.width))
        is_dense = np.repeat(self.is_common, counts)
        np.add.at(
            self.matrix,
            (np.repeat(self.matrix_row, counts)[is_dense], self.columns[is_dense]),
            self.weights[is_dense],
        )

    def grids(
        self, seeds: SparseVectors, min_scores: np.ndarray | None = None
    ) -> ScoreChunks:
        """Yield chunks of seed row indices and scores. No seeds are pruned by norm, as all vectors have unit norm."""
        dims, in_index = find_positions(self.dims, seeds.dims)
        rows = seeds.rows[in_index]
        weights = seeds.weights[in_index]
        cost = (
            np.bincount(rows, self.rare_usage[dims], len(seeds.ids))
            + self.width
            + len(self.matrix)
        )
        offsets = np.flatnonzero(np.diff(np.cumsum(cost) // _MAX_CHUNK_CELLS)) + 1
        for chunk in np.split(np.arange(len(seeds.ids)), offsets):
            span = slice(*np.searchsorted(rows, [chunk[0], chunk[-1] + 1]))
            yield chunk, self._multiply(
                len(chunk), rows[span] - chunk[0], dims[span], weights[span]
            )

    def _multiply(
        self, n_rows: int, rows: np.ndarray, dims: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        is_dense = self.is_common[dims]
        seed_matrix = np.zeros((n_rows, len(self.matrix)))
        np.add.at(
            seed_matrix,
            (rows[is_dense], self.matrix_row[dims[is_dense]]),
            weights[is_dense],
        )
        score_matrix = seed_matrix @ self.matrix
        counts = self.rare_usage[dims]
        posting_indices = np.repeat(
            self.starts[dims] - (np.cumsum(counts) - counts), counts
        ) + np.arange(counts.sum())
        flat_indices = (
            np.repeat(rows * self.width, counts) + self.columns[posting_indices]
        )
        np.add.at(
            score_matrix.reshape(-1),
            flat_indices,
            np.repeat(weights, counts) * self.weights[posting_indices],
        )
        long_entries = np.flatnonzero(self.long_usage[dims])
        long_postings = (
            rows[long_entries],
            weights[long_entries],
            self.starts[dims[long_entries]],
            self.long_usage[dims[long_entries]],
        )
        for row, weight, start, size in zip(
            *(values.tolist() for values in long_postings)
        ):
            np.add.at(
                score_matrix[row],
                self.columns[start : start + size],
                self.weights[start : start + size] * weight,
            )
        return score_matrix


def read_vectors(table: pa.Table) -> DenseVectors | SparseVectors:
    return SparseVectors(table) if "dims" in table.column_names else DenseVectors(table)


def find_top_k_matches(
    seed_table: pa.Table,
    bands: list[DenseVectors] | list[InvertedIndex],
    rule: TopKSpec,
) -> pa.Table:
    """Return each seed's ranked top-k matches, honouring optional ``floor`` (minimum sort key) and ``excluded`` ids."""
    seeds = read_vectors(seed_table)
    thresholds = np.full(len(seeds.ids), NO_THRESHOLD)
    if "floor" in seed_table.column_names:
        thresholds[np.searchsorted(seeds.ids, flatten(seed_table["id"]))] = flatten(
            seed_table["floor"]
        )
    excluded_rows, excluded_ids = _get_excluded_pairs(seed_table, seeds.ids, rule)
    rows = np.empty(0, int)
    ranks = np.empty(0, int)
    ids = np.empty(0, int)
    scores = np.empty(0)
    for band in bands:
        matches = [(rows, ids, scores)]
        columns, in_band = find_positions(band.ids, excluded_ids)
        excluded_cells = excluded_rows[in_band], columns
        for chunk, score_matrix in band.grids(seeds, (thresholds - 1) / rule.scale):
            score_matrix[:, len(band.ids) :] = -np.inf
            _mask_excluded_pairs(score_matrix, chunk, *excluded_cells)
            matches += [
                (chunk[r], band.ids[c], score)
                for r, c, score in _iter_top_k_cells(
                    score_matrix, thresholds[chunk], rule
                )
            ]
        rows, ranks, ids, scores = _select_top_k(
            *map(np.concatenate, zip(*matches)), rule
        )
        thresholds[rows[ranks == rule.k]] = rule.keys(scores[ranks == rule.k])
    return _to_match_table(seeds.ids[rows], ids, scores).add_column(
        1, "pos", pa.array(ranks, pa.int32())
    )


def search_tile(tile: pa.Table, rule: TopKSpec) -> pa.Table:
    """Return the top-k matches of the ``is_seed`` rows among the ``is_candidate`` rows.

    If the tile is flagged ``is_mutual``, also return each candidate's top-k seeds, reusing the same dot products.
    """
    seed_rows = tile.filter(pc.field("is_seed"))
    candidate_rows = tile.filter(pc.field("is_candidate"))
    if not (seed_rows.num_rows and candidate_rows.num_rows):
        return _to_match_table(*_EMPTY_MATCHES)
    candidates = read_vectors(candidate_rows)
    if not _is_mutual(tile):
        return find_top_k_matches(seed_rows, candidates.bands(), rule).drop_columns(
            "pos"
        )
    seeds = read_vectors(seed_rows)
    index = (
        candidates
        if isinstance(candidates, DenseVectors)
        else InvertedIndex(candidates)
    )
    return _build_top_k_table(
        seeds.ids, index.ids, index.grids(seeds), rule, mutual=True
    )


def pack_entries(entries: pa.Table) -> pa.Table:
    """L2-normalize the vectors in a block's ``id, dim, weight`` rows and serialize to one ``block, vectors`` row."""
    # Arrow sorts a table of many batches by merging them, which is slower than sorting whole columns.
    dim_order = np.argsort(flatten(entries["dim"]))
    columns = [flatten(entries[name])[dim_order] for name in ("id", "dim", "weight")]
    vectors = SparseVectors(pa.table(columns, names=["id", "dims", "weights"]))
    norms = np.sqrt(np.bincount(vectors.rows, np.square(vectors.weights)))
    normalized = vectors.weights / np.where(norms > 0, norms, np.inf)[vectors.rows]
    dims, weights = (
        as_lists(values, np.bincount(vectors.rows))
        for values in (vectors.dims, normalized)
    )
    return _serialize_block(
        entries["block"][0],
        pa.table({"id": vectors.ids, "dims": dims, "weights": weights}),
    )


def pack_unit_vectors(vectors: pa.Table) -> pa.Table:
    """Serialize a block's dense vectors to one ``block, vectors`` row. Their norms must be at most 1."""
    return _serialize_block(vectors["block"][0], vectors.select(["id", "weights"]))


def search_block_pairs(
    batches: Iterator[pa.RecordBatch], rule: TopKSpec
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's top-k matches across this task's block pairs, deserializing one pair at a time."""
    matches_by_block = {}
    for pair in (batch.slice(row, 1) for batch in batches for row in range(len(batch))):
        seeds = _deserialize_block(pair["seed_vectors"][0])
        candidates = _deserialize_block(pair["match_vectors"][0])
        for side, matches in zip(
            ("seed", "match"),
            _match_blocks(seeds, candidates, rule, pair["mutual"][0].as_py()),
        ):
            block_key = side, pair[f"{side}_block"][0].as_py()
            matches_by_block[block_key] = _merged(
                [matches_by_block.get(block_key, _EMPTY_MATCHES), matches], rule
            )
    for matches in matches_by_block.values():
        yield from _to_match_table(*matches).to_batches()


def best_of_slices(
    batches: Iterator[pa.RecordBatch], rule: TopKSpec
) -> Iterator[pa.RecordBatch]:
    """Yield the equivalent of :func:`search_tile` for sliced tiles whose slices are all in this partition."""
    for rows, sums, _ in _sum_slice_scores(batches):
        ids = sums.index.to_numpy(np.int64), sums.columns.to_numpy(np.int64)
        yield from _build_top_k_table(
            *ids, _iter_padded_chunks(sums), rule, _is_mutual(rows)
        ).to_batches()


def partial_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial scores from this task's slices of each tile, to be summed with those of other tasks."""
    for rows, sums, keep_zeros in _sum_slice_scores(batches):
        for scores in (sums, sums.T) if _is_mutual(rows) else (sums,):
            for chunk, score_matrix in _iter_padded_chunks(scores):
                indices = np.nonzero(
                    (score_matrix[:, : scores.shape[1]] != 0) | keep_zeros
                )
                pairs = _to_match_table(
                    scores.index.to_numpy()[chunk[indices[0]]],
                    scores.columns.to_numpy()[indices[1]],
                    score_matrix[indices],
                )
                yield from pairs.append_column(
                    "tile", pa.repeat(rows["tile"][0], pairs.num_rows)
                ).to_batches()


def _sum_slice_scores(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, pd.DataFrame, bool]]:
    """Yield each tile's last slice, summed scores by seed and candidate id, and whether it contains ``SENTINEL_DIM``.

    Rows must be sorted by ``tile`` and ``slice``. Only one slice is held in memory at a time.
    """
    for _, slices in groupby(
        iter_key_groups(batches, "tile", "slice"), key=lambda rows: rows["tile"][0]
    ):
        sums, has_sentinel = None, False
        for rows in slices:
            sums = (
                _compute_score_matrix(rows)
                if sums is None
                else sums.add(_compute_score_matrix(rows), fill_value=0).fillna(0)
            )
            has_sentinel |= SENTINEL_DIM in flatten(rows["dims"])
        yield rows, sums, has_sentinel


def _serialize_block(block: pa.Scalar, vectors: pa.Table) -> pa.Table:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, vectors.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(vectors)
    return pa.table(
        {"block": [block.as_py()], "vectors": [sink.getvalue().to_pybytes()]}
    )


def _deserialize_block(serialized: pa.BinaryScalar) -> DenseVectors | SparseVectors:
    return read_vectors(pa.ipc.open_stream(serialized.as_buffer()).read_all())


def _match_blocks(
    seeds: DenseVectors | SparseVectors,
    candidates: DenseVectors | SparseVectors,
    rule: TopKSpec,
    mutual: bool,
) -> tuple[Matches, Matches]:
    if isinstance(seeds, SparseVectors):
        return _select_top_k_bidirectional(
            seeds.ids,
            candidates.ids,
            InvertedIndex(candidates).grids(seeds),
            rule,
            mutual,
        )
    seed_maxima, candidate_maxima = _compute_segment_maxima(seeds, candidates)
    reverse_matches = (
        _rescore_top_segments(candidates, seeds, candidate_maxima, rule)
        if mutual
        else _EMPTY_MATCHES
    )
    return _rescore_top_segments(seeds, candidates, seed_maxima, rule), reverse_matches


def _compute_segment_maxima(
    seeds: DenseVectors, candidates: DenseVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each seed's maximum score per candidate segment, and vice versa, in single precision."""
    left = seeds.matrix.astype(np.float32)
    right = candidates.matrix.astype(np.float32)
    seed_maxima = np.empty((-(-len(right) // _SCREENED_RUN), len(left)), np.float32)
    candidate_maxima = np.empty(
        (-(-len(left) // _SCREENED_RUN), len(right)), np.float32
    )
    for segment in range(len(candidate_maxima)):
        rows = slice(segment * _SCREENED_RUN, (segment + 1) * _SCREENED_RUN)
        for first_segment in range(0, len(seed_maxima), _RUNS_PER_SCREEN):
            columns = slice(
                first_segment * _SCREENED_RUN,
                (first_segment + _RUNS_PER_SCREEN) * _SCREENED_RUN,
            )
            score_matrix = left[rows] @ right[columns].T
            starts = np.arange(0, score_matrix.shape[1], _SCREENED_RUN)
            seed_maxima[first_segment : first_segment + _RUNS_PER_SCREEN, rows] = (
                np.maximum.reduceat(score_matrix, starts, axis=1).T
            )
            candidate_maxima[segment, columns] = score_matrix.max(axis=0)
    return seed_maxima, candidate_maxima


def _rescore_top_segments(
    seeds: DenseVectors,
    candidates: DenseVectors,
    segment_maxima: np.ndarray,
    rule: TopKSpec,
) -> Matches:
    """Compute exact matches for the candidate segments that :func:`_compute_segment_maxima` cannot rule out.

    A seed's top ``k + 1`` segments contain at least ``k`` vectors other than itself. A segment whose maximum is below
    theirs by more than the single-precision error plus the sort key rounding cannot contain a top-k match.
    """
    min_scores = np.full(len(seeds.ids), -2.0)
    if len(segment_maxima) > rule.k:
        margin = (
            2 * (seeds.matrix.shape[1] + 2) * float(np.finfo(np.float32).eps)
            + 1 / rule.scale
        )
        min_scores = (
            np.partition(segment_maxima, -rule.k - 1, axis=0)[-rule.k - 1].astype(float)
            - margin
        )
    matches = [_EMPTY_MATCHES]
    thresholds = np.maximum(rule.keys(min_scores), NO_THRESHOLD)
    for segment, max_scores in enumerate(segment_maxima):
        rows, span = np.flatnonzero(max_scores >= min_scores), slice(
            segment * _SCREENED_RUN, (segment + 1) * _SCREENED_RUN
        )
        if len(rows):
            ids = candidates.ids[span]
            score_matrix = np.full((len(rows), _padded(len(ids))), -np.inf)
            score_matrix[:, : len(ids)] = seeds.matrix[rows] @ candidates.matrix[span].T
            if rule.skip_self:
                self_columns, has_self_match = find_positions(ids, seeds.ids[rows])
                score_matrix[has_self_match, self_columns] = -np.inf
            matches += [
                (seeds.ids[rows[r]], ids[c], scores)
                for r, c, scores in _iter_top_k_cells(
                    score_matrix, thresholds[rows], rule
                )
            ]
    return tuple(map(np.concatenate, zip(*matches)))


def _merged(parts: list[Matches], rule: TopKSpec) -> Matches:
    seed_ids, _, match_ids, scores = _select_top_k(
        *map(np.concatenate, zip(*parts)), rule
    )
    return seed_ids, match_ids, scores


def _is_mutual(tile: pa.Table) -> bool:
    return "is_mutual" in tile.column_names and tile["is_mutual"][0].as_py()


def _compute_score_matrix(tile: pa.Table) -> pd.DataFrame:
    seeds = SparseVectors(tile.filter(pc.field("is_seed")))
    candidates = InvertedIndex(SparseVectors(tile.filter(pc.field("is_candidate"))))
    scores = np.empty((len(seeds.ids), len(candidates.ids)))
    for chunk, chunk_scores in candidates.grids(seeds) if scores.size else ():
        scores[chunk] = chunk_scores[:, : len(candidates.ids)]
    return pd.DataFrame(scores, seeds.ids, candidates.ids, copy=False)


def _iter_padded_chunks(scores: pd.DataFrame) -> ScoreChunks:
    n_rows, n_columns = scores.shape
    for chunk in (
        np.array_split(
            np.arange(n_rows), min(scores.size // _MAX_CHUNK_CELLS + 1, n_rows)
        )
        if scores.size
        else ()
    ):
        yield chunk, np.ascontiguousarray(
            np.pad(
                scores.to_numpy()[chunk], ((0, 0), (0, _padded(n_columns) - n_columns))
            )
        )


def _build_top_k_table(
    seed_ids: np.ndarray,
    match_ids: np.ndarray,
    score_chunks: ScoreChunks,
    rule: TopKSpec,
    mutual: bool,
) -> pa.Table:
    return _to_match_table(
        *map(
            np.concatenate,
            zip(
                *_select_top_k_bidirectional(
                    seed_ids, match_ids, score_chunks, rule, mutual
                )
            ),
        )
    )


def _select_top_k_bidirectional(
    seed_ids: np.ndarray,
    match_ids: np.ndarray,
    score_chunks: ScoreChunks,
    rule: TopKSpec,
    mutual: bool,
) -> tuple[Matches, Matches]:
    """Select the top k per row and, if ``mutual``, per column. Columns only buffer scores above their running top-k threshold."""
    forward_matches, reverse_matches = [_EMPTY_MATCHES], [_EMPTY_MATCHES]
    thresholds = np.full(len(match_ids), 0.0 if rule.positive_only else -np.inf)
    self_columns, has_self_match = find_positions(
        match_ids, seed_ids if rule.skip_self else seed_ids[:0]
    )
    for chunk, score_matrix in score_chunks:
        score_matrix[:, len(match_ids) :] = -np.inf
        _mask_excluded_pairs(
            score_matrix, chunk, np.flatnonzero(has_self_match), self_columns
        )
        for start in range(0, len(chunk) if mutual else 0, 2 * rule.k):
            above_threshold = np.flatnonzero(
                score_matrix[start : start + 2 * rule.k, : len(match_ids)] > thresholds
            )
            rows, columns = np.divmod(above_threshold, len(match_ids))
            reverse_matches.append(
                (
                    columns,
                    seed_ids[chunk[start + rows]],
                    score_matrix[start + rows, columns],
                )
            )
            if sum(len(part[0]) for part in reverse_matches) >= 2 * rule.k * len(
                match_ids
            ):
                columns, ranks, ids, scores = _select_top_k(
                    *map(np.concatenate, zip(*reverse_matches)), rule
                )
                thresholds[columns[ranks == rule.k]], reverse_matches = scores[
                    ranks == rule.k
                ], [(columns, ids, scores)]
        top_cells = _iter_top_k_cells(
            score_matrix, np.full(len(score_matrix), NO_THRESHOLD), rule
        )
        forward_matches += [
            (seed_ids[chunk[rows]], match_ids[columns], scores)
            for rows, columns, scores in top_cells
        ]
    columns, ids, scores = _merged(reverse_matches, rule)
    return tuple(map(np.concatenate, zip(*forward_matches))), (
        match_ids[columns],
        ids,
        scores,
    )


def _to_match_table(
    seed_ids: np.ndarray, match_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table({"seed_id": seed_ids, "match_id": match_ids, "score": scores})


def _iter_top_k_cells(
    score_matrix: np.ndarray, thresholds: np.ndarray, rule: TopKSpec
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices, column indices and scores of each row's top-k cells, one rank at a time.

    Only the maximum of each column segment is compared. ``argmax`` breaks ties by first index, i.e. by smallest id.
    """
    segments = score_matrix.reshape(len(score_matrix), -1, _SEGMENT_SIZE)
    max_keys = rule.keys(segments.max(axis=2))
    rows = np.arange(len(score_matrix))
    for _ in range(rule.k):
        segment = max_keys[rows].argmax(axis=1)
        meets_threshold = max_keys[rows, segment] >= thresholds[rows]
        rows = rows[meets_threshold]
        segment = segment[meets_threshold]
        if not len(rows):
            return
        keys = rule.keys(segments[rows, segment])
        column = keys.argmax(axis=1)
        yield rows, segment * _SEGMENT_SIZE + column, segments[rows, segment, column]
        segments[rows, segment, column] = keys[np.arange(len(rows)), column] = -np.inf
        max_keys[rows, segment] = keys.max(axis=1)


def _select_top_k(
    rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, rule: TopKSpec
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((ids, -rule.keys(scores), rows))
    ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows[order], rows[order])
    top_indices = order[ranks <= rule.k]
    return (
        rows[top_indices],
        ranks[ranks <= rule.k],
        ids[top_indices],
        scores[top_indices],
    )


def _get_excluded_pairs(
    seed_table: pa.Table, seed_ids: np.ndarray, rule: TopKSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Return the excluded pairs as parallel arrays of seed row indices (ascending) and candidate ids."""
    pair_seed_ids = excluded_ids = seed_ids if rule.skip_self else seed_ids[:0]
    if "excluded" in seed_table.column_names:
        pair_seed_ids = np.concatenate(
            [
                pair_seed_ids,
                _expand_to_entries(
                    seed_table["id"], list_sizes(seed_table["excluded"])
                ),
            ]
        )
        excluded_ids = np.concatenate([excluded_ids, flatten(seed_table["excluded"])])
    order = np.argsort(pair_seed_ids, kind="stable")
    return np.searchsorted(seed_ids, pair_seed_ids[order]), excluded_ids[order]


def _mask_excluded_pairs(
    score_matrix: np.ndarray,
    chunk: np.ndarray,
    excluded_rows: np.ndarray,
    excluded_columns: np.ndarray,
) -> None:
    span = slice(*np.searchsorted(excluded_rows, [chunk[0], chunk[-1] + 1]))
    rows, in_chunk = find_positions(chunk, excluded_rows[span])
    score_matrix[rows, excluded_columns[span][in_chunk]] = -np.inf


def _expand_to_entries(column: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    return (
        flatten(column)
        if pa.types.is_list(column.type)
        else np.repeat(flatten(column), sizes)
    )


def _padded(n_columns: int) -> int:
    return -(-n_columns // _SEGMENT_SIZE) * _SEGMENT_SIZE
