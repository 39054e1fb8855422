"""A hidden Markov model over integer symbols, with distributed Baum-Welch training and scoring.

The recursions follow Rabiner, "A Tutorial on Hidden Markov Models" (1989). To vectorise them across many sequences in
bounded memory, sequences are split into fixed-length segments. The forward recursion first runs over each segment from
every possible initial state, producing a transfer matrix. Chaining these matrices connects the segments, so all results
match those of a single pass over the whole sequence.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.frames import limit_arrow_batches
from reelwise.llm.packed import sizes_to_bounds, group_sums, concat_ranges
from reelwise.operators.arrays import flatten, list_sizes

SEGMENT_SYMBOLS = 128
_SEGMENTS_AT_ONCE = 1024
_FIRST_STAY = 0.9
# Average pseudocount per symbol in each state's emission prior, distributed in proportion to overall symbol frequency.
_PRIOR_PER_SYMBOL = 0.05

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Hmm:
    """HMM probabilities or, during training, the expected counts used to estimate them.

    Attributes:
        start: Initial state distribution.
        transitions: Transition matrix, indexed by ``[from_state, to_state]``.
        emissions: Emission matrix, indexed by ``[symbol, state]``.
    """

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute the exact log10 likelihood of each sequence using the scaled forward recursion."""
        segments, segment_bounds = _split_into_segments(
            symbols, bounds, len(self.emissions)
        )
        *_, log_likelihoods = self._link(segments, segment_bounds, np.float64)
        return group_sums(log_likelihoods, segment_bounds, float)

    def add_expected_counts(
        self, symbols: np.ndarray, bounds: np.ndarray, counts: Hmm
    ) -> float:
        """Run the E-step in single precision, accumulating into ``counts``, and return the total log10 likelihood."""
        n_symbols, n_states = self.emissions.shape
        segments, segment_bounds = _split_into_segments(symbols, bounds, n_symbols)
        forward_msgs, backward_msgs, log_likelihoods = self._link(
            segments, segment_bounds, np.float32
        )
        transitions, emissions = self._padded(np.float32)
        is_last = np.isin(np.arange(len(segments)) + 1, segment_bounds)
        ones = np.ones_like(transitions)
        for rows, block in _iter_segment_blocks(segments):
            evidence = emissions.take(block, axis=0)
            predicted = forward_msgs[rows]
            forward = np.empty_like(evidence)
            for t in range(len(block)):
                evidence[t] /= (predicted * evidence[t]) @ ones
                predicted = (
                    np.multiply(predicted, evidence[t], out=forward[t]) @ transitions
                )
            # The backward pass converts the forward values to state posteriors in place.
            next_msg = backward_msgs[rows] / ((predicted * backward_msgs[rows]) @ ones)
            at_sequence_end = np.vstack([block[1:] == n_symbols, is_last[rows]])
            for t in reversed(range(len(block))):
                backward = next_msg @ transitions.T
                next_msg[at_sequence_end[t]] = 0
                counts.transitions[:] += forward[t].T @ next_msg * transitions
                forward[t] *= backward
                next_msg = evidence[t] * backward
            for state, posterior in enumerate(forward.reshape(-1, n_states).T):
                counts.emissions[:, state] += np.bincount(
                    block.ravel(), posterior, n_symbols + 1
                )[:-1]
            counts.start[:] += forward[0, np.roll(is_last, 1)[rows]].sum(axis=0)
        return log_likelihoods.sum()

    def _link(
        self, segments: np.ndarray, segment_bounds: np.ndarray, dtype: type
    ) -> tuple[np.ndarray, ...]:
        """Return each segment's incoming forward and backward messages and its log10 likelihood contribution.

        The forward message is the distribution of the segment's first state given the preceding symbols. The backward
        message is the relative likelihood of the remaining symbols for each state that may follow the segment.
        """
        transitions, emissions = self._padded(dtype)
        block_results = [
            _compute_transfer_matrices(block, transitions, emissions)
            for _, block in _iter_segment_blocks(segments)
        ]
        matrices, log_scales = map(np.concatenate, zip(*block_results))
        forward_msgs = np.tile(self.start.astype(dtype), (len(segments), 1))
        backward_msgs = np.ones_like(forward_msgs)
        fwd_idx = segment_bounds[:-1]
        bwd_idx = segment_bounds[1:] - 1
        last_idx = segment_bounds[1:] - 1
        while (active := fwd_idx < last_idx).any():
            fwd_idx = fwd_idx[active] + 1
            bwd_idx = bwd_idx[active] - 1
            last_idx = last_idx[active]
            forward_msgs[fwd_idx] = _normalize(
                np.einsum(
                    "nji,ni->nj", matrices[fwd_idx - 1], forward_msgs[fwd_idx - 1]
                ),
                1,
            )
            backward_msgs[bwd_idx] = _normalize(
                np.einsum(
                    "nji,nj->ni", matrices[bwd_idx + 1], backward_msgs[bwd_idx + 1]
                ),
                1,
            )
        return (
            forward_msgs,
            backward_msgs,
            log_scales + np.log10(np.einsum("nji,ni->n", matrices, forward_msgs)),
        )

    def _padded(self, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        """Return the transitions and emissions, adding a padding symbol that every state emits with probability 1."""
        emissions = np.vstack([self.emissions, np.ones(len(self.start))])
        return self.transitions.astype(dtype, order="C"), emissions.astype(
            dtype, order="C"
        )


def fit_hmm(
    sequences: DataFrame,
    frequencies: np.ndarray,
    n_states: int,
    iterations: int,
    seed: int,
) -> Hmm:
    """Fit an HMM on all rows of a materialised, single-column table of symbol arrays with the given frequencies.

    In each iteration, every partition accumulates its expected counts, Spark aggregates them by parameter, and only the
    totals are collected. A high initial self-transition probability lets states specialise in a language or style
    within a few iterations.
    """
    limit_arrow_batches(sequences.sparkSession)
    symbol_probs = (frequencies / frequencies.sum())[:, None]
    noise = np.random.default_rng(seed).lognormal(size=(len(symbol_probs), n_states))
    transitions = _FIRST_STAY * np.eye(n_states) + (1 - _FIRST_STAY) / n_states
    model = Hmm(
        np.full(n_states, 1 / n_states),
        transitions,
        _normalize(symbol_probs * noise, 0),
    )
    for iteration in range(iterations):
        counts, log_likelihood = _compute_expected_counts(sequences, model)
        log.info(
            "Baum-Welch iteration %d began at log10 likelihood %.1f",
            iteration + 1,
            log_likelihood,
        )
        emissions = _normalize(
            counts.emissions + _PRIOR_PER_SYMBOL * len(symbol_probs) * symbol_probs, 0
        )
        model = Hmm(
            _normalize(counts.start + 1, 0),
            _normalize(counts.transitions + 1, 1),
            emissions,
        )
    return model


def _compute_expected_counts(sequences: DataFrame, model: Hmm) -> tuple[Hmm, float]:
    n_symbols, n_states = model.emissions.shape
    state_cols = [f"state_{state}" for state in range(n_states)]

    def allocate_counts() -> tuple[np.ndarray, Hmm]:
        """Allocate one buffer for the log likelihood (row 0) and all counts, and an ``Hmm`` view of the counts."""
        buffer = np.zeros((2 + n_states + n_symbols, n_states), order="F")
        return buffer, Hmm(buffer[1], *np.split(buffer[2:], [n_states]))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, counts = allocate_counts()
        for batch in batches:
            buffer[0, 0] += model.add_expected_counts(
                flatten(batch[0]), sizes_to_bounds(list_sizes(batch[0])), counts
            )
        nonzero_rows = np.flatnonzero(buffer.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *buffer[nonzero_rows].T], ["parameter", *state_cols]
        )

    partial_counts = sequences.mapInArrow(
        count_partition,
        ", ".join(["parameter bigint", *(f"{s} double" for s in state_cols)]),
    )
    totals = (
        partial_counts.groupBy("parameter")
        .agg(*(F.sum(col).alias(col) for col in state_cols))
        .toArrow()
    )
    buffer, counts = allocate_counts()
    buffer[flatten(totals["parameter"])] = np.column_stack(
        [flatten(totals[col]) for col in state_cols]
    )
    return counts, buffer[0, 0]


def _compute_transfer_matrices(
    block: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's scaled transfer matrix (first state to the state after it) and its log10 scale factor."""
    n_states = len(transitions)
    n_segments = block.shape[1]
    forward = np.repeat(
        np.eye(n_states, dtype=transitions.dtype)[:, :, None], n_segments, axis=2
    )
    scales = np.ones((len(block) + 1, n_segments), transitions.dtype)
    for t, symbols in enumerate(block):
        forward *= np.divide(emissions.take(symbols, axis=0).T, scales[t], order="C")[
            :, None, :
        ]
        forward = (transitions.T @ forward.reshape(n_states, -1)).reshape(forward.shape)
        forward.reshape(-1, n_segments).sum(axis=0, out=scales[t + 1])
    return forward.transpose(2, 0, 1), np.log10(scales[:-1]).sum(axis=0, dtype=float)


def _split_into_segments(
    symbols: np.ndarray, bounds: np.ndarray, pad_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences into padded, fixed-length segments and return them with each sequence's segment bounds."""
    sizes = np.diff(bounds)
    segment_bounds = sizes_to_bounds(-(-sizes // SEGMENT_SYMBOLS))
    segments = np.full(segment_bounds[-1] * SEGMENT_SYMBOLS, pad_symbol, np.int32)
    segments[concat_ranges(segment_bounds[:-1] * SEGMENT_SYMBOLS, sizes)] = symbols
    return segments.reshape(-1, SEGMENT_SYMBOLS), segment_bounds


def _iter_segment_blocks(segments: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield bounded-size blocks of segments, transposed to one row per time step."""
    for start in range(0, len(segments), _SEGMENTS_AT_ONCE):
        rows = slice(start, start + _SEGMENTS_AT_ONCE)
        yield rows, np.ascontiguousarray(segments[rows].T, np.intp)


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
