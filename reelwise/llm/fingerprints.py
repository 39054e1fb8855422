"""Similarity digests from improbable features (Roussev, "Data Fingerprinting with Similarity Digests", 2010).

Each 64-byte window is ranked by how rare its entropy level is in the corpus. A window is selected as a feature if it
is the rarest in enough of the popularity windows that contain it. A text's features are inserted into a sequence of
small Bloom filters, and the similarity of two texts is the bit overlap of their filters, adjusted for chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from reelwise.llm.frames import (
    make_batched_udf,
    limit_arrow_batches,
    iter_slices,
    text_of,
)
from reelwise.llm.packed import (
    PackedStrings,
    sizes_to_bounds,
    concat_ranges,
    sliding_argmin,
)

FEATURE_BYTES = 64
ENTROPY_LEVELS = 1001
POPULARITY_WINDOW = 64
MIN_POPULARITY = 16
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
_ENTROPY_FRACTION_BITS = 10
_CHANCE_OVERLAP_STDDEVS = 3
_FILTER_PAIR_BATCH_SIZE = 1 << 14
_SLICE_BYTES = 1 << 17


def rank_entropy_levels(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank the entropy levels by their window count across the corpus, with rank 0 as the rarest.

    Ties are broken in favour of higher entropy. Digests are comparable only if they were built with the same ranks.
    """

    def count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPY_LEVELS + 1, np.int64)
        for batch in batches:
            for rows in iter_slices(batch[0], _SLICE_BYTES):
                counts += np.bincount(
                    compute_entropy_levels(PackedStrings.of(batch[0][rows])),
                    minlength=len(counts),
                )
        yield pa.record_batch({"level": np.arange(ENTROPY_LEVELS), "n": counts[:-1]})

    limit_arrow_batches(docs.sparkSession)
    partial_counts = docs.select(text_of(text_col)).mapInArrow(
        count_levels, "level bigint, n bigint"
    )
    totals = dict(partial_counts.groupBy("level").sum("n").collect())
    return np.argsort(
        sorted(range(ENTROPY_LEVELS), key=lambda level: (totals.get(level, 0), -level))
    )


def digest(text: str | Column, entropy_ranks: np.ndarray) -> Column:
    """Compute a text's digest: concatenated 256-byte Bloom filters, about one per 8 KB. Does not shuffle.

    Equal texts have equal digests. A text shorter than a window, including an empty or null one, is a single feature.
    Ties between equally rare windows go to the first, features are deduplicated, and no part of a text is skipped.
    """
    ranks = np.append(entropy_ranks, ENTROPY_LEVELS).astype(np.uint32)

    def compute_digests(column: pa.Array) -> pa.Array:
        texts = PackedStrings.of(column)
        return _build_bloom_filters(*_select_features(texts, ranks), len(texts))

    return make_batched_udf(compute_digests, "binary", _SLICE_BYTES)(text_of(text))


def digest_similarity(left_col: str | Column, right_col: str | Column) -> Column:
    """Compute the similarity of two digests, from 0 to 1: roughly the fraction of features they share.

    Each filter is scored by its chance-adjusted bit overlap with its best match in the other digest. Scores are
    averaged, weighted by the number of set bits. Equal digests score 1, and the result is null if either is null.
    """

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [_compare_digests(a, b) if a and b else None for a, b in pairs],
            pa.float64(),
        )

    return make_batched_udf(compare, "double")(left_col, right_col)


def compute_entropy_levels(texts: PackedStrings) -> np.ndarray:
    """Return the entropy level (0 to 1,000) of the window at each byte, or ``ENTROPY_LEVELS`` if it overruns a text."""
    data, width = texts.data, FEATURE_BYTES
    # Count each byte's other occurrences in the window, both when it enters the window and when it leaves.
    entry_counts = np.zeros(len(data), np.uint8)
    exit_counts = np.zeros(len(data), np.uint8)
    for lag in range(1, width):
        matches = (data[lag:] == data[:-lag]).view(np.uint8)
        entry_counts[lag:] += matches
        exit_counts[:-lag] += matches
    probs = np.arange(1, width + 1) / width
    scale = (ENTROPY_LEVELS - 1 << _ENTROPY_FRACTION_BITS) / np.log2(width)
    increments = np.diff(np.rint(-probs * np.log2(probs) * scale), prepend=0).astype(
        np.int32
    )
    deltas = increments.take(entry_counts)
    deltas[width:] -= increments.take(exit_counts[:-width])
    levels = np.roll(
        np.cumsum(deltas, dtype=np.int32) >> _ENTROPY_FRACTION_BITS, 1 - width
    )
    tail_sizes = np.minimum(texts.sizes, width - 1)
    levels[concat_ranges(texts.bounds[1:] - tail_sizes, tail_sizes)] = ENTROPY_LEVELS
    return levels


def _select_features(
    texts: PackedStrings, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each selected feature, in order and deduplicated within each text."""
    # Popularity windows may extend beyond a text. The invalid windows at its end separate it from the next text.
    padding = np.full(POPULARITY_WINDOW - 1, ENTROPY_LEVELS, np.uint32)
    window_ranks = np.concatenate([padding, ranks.take(compute_entropy_levels(texts))])
    popular = np.flatnonzero(
        np.bincount(sliding_argmin(window_ranks, POPULARITY_WINDOW)) >= MIN_POPULARITY
    )
    starts = popular[window_ranks[popular] < ENTROPY_LEVELS] - len(padding)
    short_docs = np.flatnonzero(texts.sizes < FEATURE_BYTES)
    doc_idx = np.append(np.searchsorted(texts.bounds, starts, "right") - 1, short_docs)
    starts = np.append(starts, texts.bounds[short_docs])
    features = texts.substrings(
        starts, np.minimum(starts + FEATURE_BYTES, texts.bounds[doc_idx + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, features), np.uint64, len(starts)
    )
    order = np.lexsort((hashes, doc_idx))
    is_first = np.ones(len(doc_idx), bool)
    is_first[order[1:]] = (np.diff(doc_idx[order]) != 0) | (np.diff(hashes[order]) != 0)
    order = np.argsort(doc_idx[is_first], kind="stable")
    return doc_idx[is_first][order], hashes[is_first][order]


def _build_bloom_filters(
    doc_idx: np.ndarray, hashes: np.ndarray, n_texts: int
) -> pa.Array:
    counts = np.bincount(doc_idx, minlength=n_texts)
    filter_bounds = sizes_to_bounds(-(-counts // FEATURES_PER_FILTER))
    filter_idx = (
        filter_bounds[doc_idx]
        + (np.arange(len(doc_idx)) - sizes_to_bounds(counts)[doc_idx])
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_bounds[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_idx = np.divmod(hashes, FILTER_BITS)
        bits[filter_idx, bit_idx] = True
    return (
        PackedStrings(np.packbits(bits), filter_bounds * (FILTER_BITS // 8))
        .to_arrow()
        .cast(pa.binary())
    )


def _compare_digests(left_digest: bytes, right_digest: bytes) -> float:
    left, right = (
        np.frombuffer(raw, np.uint64).reshape(-1, FILTER_BITS // 64)
        for raw in (left_digest, right_digest)
    )
    left_bits, right_bits = (
        np.bitwise_count(filters).sum(axis=1, dtype=float) for filters in (left, right)
    )
    left_total = 0.0
    right_scores = np.zeros(len(right))
    step = max(_FILTER_PAIR_BATCH_SIZE // len(right), 1)
    for start in range(0, len(left), step):
        batch_bits = left_bits[start : start + step]
        overlap = np.bitwise_count(left[start : start + step, None] & right).sum(
            axis=2, dtype=float
        )
        left_total += (
            _chance_adjusted_overlap(overlap, batch_bits[:, None], right_bits).max(
                axis=1
            )
            @ batch_bits
        )
        right_scores = np.maximum(
            right_scores,
            _chance_adjusted_overlap(overlap, right_bits, batch_bits[:, None]).max(
                axis=0
            ),
        )
    return (left_total + right_scores @ right_bits) / (
        left_bits.sum() + right_bits.sum()
    )


def _chance_adjusted_overlap(
    overlap: np.ndarray, own_bits: np.ndarray, other_bits: np.ndarray
) -> np.ndarray:
    density = other_bits / FILTER_BITS
    expected = own_bits * density
    excess = np.maximum(
        overlap
        - expected
        - _CHANCE_OVERLAP_STDDEVS * np.sqrt(expected * (1 - density)),
        0,
    )
    return excess / np.maximum(excess + (own_bits - overlap), 1e-9)
