"""Quality filtering with heuristic rules and a calibrated logistic regression on hashed word and character n-grams.

The features are relative n-gram frequencies, so a text's margin is computed by averaging looked-up weights. Scoring
needs neither a feature matrix nor a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from reelwise.llm.frames import (
    as_struct,
    make_batched_udf,
    text_of,
    append_struct_fields,
)
from reelwise.llm.packed import (
    PackedStrings,
    sizes_to_bounds,
    group_sums,
    bounds_to_group_ids,
    is_utf8_char_start,
)
from reelwise.llm.text_rules import RULE_SCHEMA, apply_rules
from reelwise.operators.arrays import as_lists

WORD_NGRAM_ORDERS = (1, 2)
CHAR_NGRAM_ORDERS = (2, 3)
BUCKET_BITS = 16
# Sentinel bucket for n-grams that would run past the end of their text. Its weight is always 0.
_NO_BUCKET = 1 << BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 18
_FOLDS = 3
_EPOCHS = 4
_LEARNING_RATE = 2.0
_L2 = 1e-7

_Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier with one weight per hash bucket. P(good) is ``sigmoid(slope * margin + offset)``."""

    weights: np.ndarray
    slope: float
    offset: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a classifier on up to ``max_rows`` labelled documents, sampled by ``doc_id`` hash and not truncated.

    Trains one model per fold of a 3-fold split and returns their average, calibrated by Platt scaling on the
    out-of-fold margins. Labels are 1 for good and 0 for bad. Null ids, null labels and ids with conflicting labels are
    ignored. If either class has fewer than three rows, the model predicts the smoothed positive rate for every text,
    which is 0.5 when there are no labels.
    """
    label = col(label_col).cast("int")
    sample_order = [xxhash64("doc_id"), "doc_id"]
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(avg(label).alias("label"))
        .filter(col("label").isin(0, 1))
    )
    sampled_labels = (
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*sample_order)
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", text_of(text_col).alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    features_udf = make_batched_udf(
        _extract_sparse_features,
        "buckets array<int>, shares array<float>",
        _SLICE_BYTES,
    )
    train_df = labelled_docs.distinct().orderBy(*sample_order, "text").limit(max_rows)
    train_table = (
        train_df.select("label", features_udf("text").alias("features"))
        .select("label", "features.*")
        .toArrow()
    )

    targets = train_table["label"].to_numpy()
    n_positive = targets.sum()
    n_negative = len(targets) - targets.sum()
    if min(n_positive, n_negative) < _FOLDS:
        return QualityModel(
            np.zeros(_NO_BUCKET + 1),
            0.0,
            float(np.log((n_positive + 1) / (n_negative + 1))),
        )
    examples = [
        (b.values.to_numpy(), f.values.to_numpy())
        for b, f in zip(train_table["buckets"], train_table["shares"])
    ]
    folds = np.where(targets == 1, np.cumsum(targets), np.cumsum(1 - targets)) % _FOLDS
    fold_weights = [
        _fit_adagrad(examples, targets, np.flatnonzero(folds != fold))
        for fold in range(_FOLDS)
    ]
    margins = np.array(
        [
            fold_weights[int(fold)][buckets] @ freqs
            for fold, (buckets, freqs) in zip(folds, examples)
        ]
    )
    return QualityModel(
        np.mean(fold_weights, axis=0), *_fit_platt_scaling(margins, targets)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    keep_threshold: float = 0.5,
    high_threshold: float = 0.9,
    text_col: str = "text",
) -> DataFrame:
    """Append the rule metrics, ``base_failed``, ``kept``, ``quality_probability`` and ``quality_tier``.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
    8-word windows that occur more than once). A text fails the rules if it has under 20 words or over 30% repeated
    words. It is kept if it passes and its probability is at least ``keep_threshold``. The tier is low, medium or high.

    Null and empty texts have all-zero counts and fail the rules. Texts are never truncated, and duplicate rows are
    preserved and get the same result.
    """

    def score_batch(column: pa.Array) -> pa.Array:
        texts = PackedStrings.of(column)
        words, word_bounds = texts.words()
        distinct_words, word_ids = words.distinct()
        margins = sum(
            group_sums(model.weights.take(buckets), bounds, float)
            / np.maximum(np.diff(bounds), 1)
            for buckets, bounds in _hash_ngrams(
                texts, distinct_words, word_ids, word_bounds
            )
        )
        probability = _sigmoid(model.slope * margins + model.offset)
        rule_results = apply_rules(texts, word_ids, word_bounds)
        tier = np.select(
            [probability >= high_threshold, probability >= keep_threshold],
            ["high", "medium"],
            "low",
        )
        is_kept = ~rule_results["base_failed"] & (probability >= keep_threshold)
        return as_struct(
            **rule_results,
            kept=is_kept,
            quality_probability=probability,
            quality_tier=tier,
        )

    result_schema = (
        f"{RULE_SCHEMA}, kept boolean, quality_probability double, quality_tier string"
    )
    return append_struct_fields(
        docs,
        make_batched_udf(score_batch, result_schema, _SLICE_BYTES)(text_of(text_col)),
    )


def _hash_ngrams(
    texts: PackedStrings,
    distinct_words: pa.Array,
    word_ids: np.ndarray,
    word_bounds: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each word and character n-gram order, yield the hash bucket at every start position and the text bounds."""
    word_hashes = np.fromiter(
        map(zlib.crc32, distinct_words.to_numpy(zero_copy_only=False)), np.uint32
    )[word_ids]
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    char_bounds = sizes_to_bounds(
        group_sums(is_utf8_char_start(texts.data), texts.bounds)
    )
    for unigrams, bounds, orders in (
        (word_hashes, word_bounds, WORD_NGRAM_ORDERS),
        (code_points, char_bounds, CHAR_NGRAM_ORDERS),
    ):
        hashes = np.zeros(len(unigrams), np.uint32)
        sizes = np.diff(bounds)
        for order in range(1, max(orders) + 1):
            shifted = unigrams[order - 1 :]
            hashes[: len(shifted)] += shifted
            hashes = (hashes ^ hashes >> 15) * _HASH_MULTIPLIER
            if order in orders:
                buckets = hashes >> 32 - BUCKET_BITS
                for offset in range(1, order):
                    buckets[bounds[1:][sizes >= offset] - offset] = _NO_BUCKET
                yield buckets, bounds


def _extract_sparse_features(column: pa.Array) -> pa.Array:
    texts = PackedStrings.of(column)
    words, word_bounds = texts.words()
    keys, freqs = [], []
    for buckets, bounds in _hash_ngrams(texts, *words.distinct(), word_bounds):
        is_valid = buckets != _NO_BUCKET
        row_idx = bounds_to_group_ids(bounds)[is_valid].astype(np.int64)
        keys.append(row_idx << BUCKET_BITS | buckets[is_valid])
        freqs.append(1 / np.diff(bounds)[row_idx])
    keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    sizes = np.bincount(keys >> BUCKET_BITS, minlength=len(texts))
    return as_struct(
        buckets=as_lists((keys % _NO_BUCKET).astype(np.int32), sizes),
        shares=as_lists(
            np.bincount(inverse, np.concatenate(freqs)).astype(np.float32), sizes
        ),
    )


def _fit_adagrad(
    examples: Sequence[_Example], targets: np.ndarray, train_idx: np.ndarray
) -> np.ndarray:
    """Minimise L2-regularised log loss with AdaGrad. The features sum to a constant, which acts as the intercept."""
    weights = np.zeros(_NO_BUCKET + 1)
    grad_sq_sums = np.full(_NO_BUCKET + 1, 1e-5)
    for i in np.tile(train_idx, _EPOCHS):
        buckets = examples[i][0].astype(np.intp)
        freqs = examples[i][1]
        active_weights = weights[buckets]
        gradient = (
            _sigmoid(active_weights @ freqs) - targets[i]
        ) * freqs + _L2 * active_weights
        grad_sq_sums[buckets] = active_sq_sums = grad_sq_sums[buckets] + gradient**2
        weights[buckets] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
            active_sq_sums
        )
    return weights


def _fit_platt_scaling(margins: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method. Smoothed targets keep the slope finite if the classes are separable."""
    n_positive = targets.sum()
    smoothed_targets = np.where(
        targets == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(targets) - n_positive + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coef = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(design_matrix @ coef)
        hessian = design_matrix.T * (
            predicted * (1 - predicted)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coef -= 0.5 * np.linalg.solve(
            hessian, design_matrix.T @ (predicted - smoothed_targets)
        )
    return float(coef[0]), float(coef[1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
