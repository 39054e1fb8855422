"""Main-text extraction with a tree-structured conditional random field over the DOM.

Each node is *boilerplate*, *content*, or a *wrapper* with a content descendant. A pairwise potential links each node's
state to its parent's, and a unary potential weights the node's own evidence by its share of the page's text. Both are
log-linear in the node's features. Upward and downward sum-product passes give each text block's exact marginal
probability of being content. As a result, a short paragraph in an article is classified as content, and a long one in a
comment section as boilerplate.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from reelwise.llm.dom import DomForest
from reelwise.llm.dom_features import (
    BINS_PER_FEATURE,
    N_NODE_FEATURES,
    extract_markup_words,
    compute_node_features,
)
from reelwise.llm.frames import make_batched_udf, text_of
from reelwise.llm.packed import sizes_to_bounds

BOILERPLATE, WRAPPER, CONTENT = range(3)
LABEL_ATTRIBUTE = "data-main"
_LABEL_PATTERN = re.compile(rf"""{LABEL_ATTRIBUTE}=["']?([01])""")
# Allowed child states (columns) for each parent state (rows).
_ALLOWED_TRANSITIONS = np.array([[1, 0, 0], [1, 1, 1], [1, 1, 1]])
_WORD_FEATURE_OFFSET = N_NODE_FEATURES * BINS_PER_FEATURE
_PAGES_PER_STEP = 16
_STEPS = 400
_LEARNING_RATE = 0.3
_L2 = 1e-3
# Mixes the rows of a word feature's weights. Word features are scaled up relative to numeric features, and their
# weights are partly shared between the wrapper and content parent states.
_WORD_MIXING_MATRIX = np.array(
    [[3, 0, 0, 0], [0, 3, 1.5, 0], [0, 1.5, 3, 0], [0, 0, 0, 3]]
)
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class ContentModel:
    """CRF weights indexed by ``[feature, parent_state, node_state]``. Each feature's last row is its unary weights."""

    words: dict[str, int]
    weights: np.ndarray


@dataclass(frozen=True)
class _ForestFeatures:
    """Feature IDs for a DOM forest. Word features are stored per shape because many nodes share the same markup."""

    forest: DomForest
    measured: np.ndarray
    shares: np.ndarray
    word_shapes: np.ndarray
    word_ids: np.ndarray

    @classmethod
    def of(cls, forest: DomForest, vocabulary: dict[str, int]) -> _ForestFeatures:
        bins, text_shares = compute_node_features(forest)
        shape_word_pairs = [
            (shape, vocabulary[word])
            for shape, markup in enumerate(forest.markup)
            for word in extract_markup_words(*markup)
            if word in vocabulary
        ]
        feature_ids = bins + np.arange(N_NODE_FEATURES) * BINS_PER_FEATURE
        return cls(
            forest,
            feature_ids,
            text_shares,
            *np.array(shape_word_pairs, np.int64).reshape(-1, 2).T,
        )

    def potentials(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise (parent-child) potentials and the unary log potentials.

        Pairwise potentials sum to 1 for each parent state, so children influence their parent only through their
        evidence, not their count.
        """
        shape_scores = _sum_tables_by_id(
            self.word_shapes[:, None],
            _WORD_MIXING_MATRIX @ weights[self.word_ids],
            len(self.forest.markup),
        )
        scores = sum(
            (weights.take(ids, axis=0) for ids in self.measured.T),
            shape_scores[self.forest.shapes],
        )
        logits = np.where(_ALLOWED_TRANSITIONS, scores[:, :3], -np.inf)
        transitions = np.exp(logits - logits.max(axis=2, keepdims=True))
        return (
            transitions / transitions.sum(axis=2, keepdims=True),
            scores[:, 3] * self.shares[:, None],
        )

    def gradient(self, weights: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return the gradient of the log likelihood of the true states: observed minus expected feature counts."""
        transitions, log_unary = self.potentials(weights)
        residuals = -compute_pair_marginals(
            self.forest.parents, self.forest.depths, transitions, log_unary
        )
        residuals[
            np.arange(len(states)),
            np.append(states, WRAPPER)[self.forest.parents],
            states,
        ] += 1
        transition_grad = residuals - transitions * residuals.sum(axis=2, keepdims=True)
        node_grad = np.hstack(
            [transition_grad, (residuals.sum(axis=1) * self.shares[:, None])[:, None]]
        )
        shape_grad = _sum_tables_by_id(
            self.forest.shapes[:, None], node_grad, len(self.forest.markup)
        )
        word_grad = _sum_tables_by_id(
            self.word_ids[:, None],
            _WORD_MIXING_MATRIX.T @ shape_grad[self.word_shapes],
            len(weights),
        )
        return word_grad + _sum_tables_by_id(self.measured, node_grad, len(weights))


def fit_content_model(
    labelled_pages: DataFrame, max_pages: int = 2000, html_col: str = "html"
) -> ContentModel:
    """Maximise the conditional likelihood of up to ``max_pages`` labelled pages, sampled by a hash of their HTML.

    Labels are embedded in the markup: ``data-main="1"`` marks an element as content, and ``data-main="0"`` excludes an
    element nested inside content. Everything else is boilerplate. Unlabelled pages are ignored, and ``ValueError`` is
    raised if no page is labelled.
    """
    pages = labelled_pages.select(text_of(html_col).alias("html")).filter(
        col("html").contains(LABEL_ATTRIBUTE)
    )
    sample = [
        row.html for row in pages.orderBy(xxhash64("html"), "html").take(max_pages)
    ]
    if not sample:
        raise ValueError(f"No page has an element labelled with {LABEL_ATTRIBUTE}")
    forests = [
        DomForest.parse(sample[i : i + _PAGES_PER_STEP])
        for i in range(0, len(sample), _PAGES_PER_STEP)
    ]
    distinct_words = {
        word
        for forest in forests
        for markup in forest.markup
        for word in extract_markup_words(*markup)
    }
    vocabulary = {
        word: word_id
        for word_id, word in enumerate(sorted(distinct_words), _WORD_FEATURE_OFFSET)
    }
    batches = [
        (_ForestFeatures.of(forest, vocabulary), _get_label_states(forest))
        for forest in forests
    ]

    weights = np.zeros((_WORD_FEATURE_OFFSET + len(vocabulary), 4, 3))
    squared_grad_sum = np.ones_like(weights)
    tail_weight_sum = np.zeros_like(weights)
    for step in range(_STEPS):
        features, states = batches[step % len(batches)]
        gradient = features.gradient(weights, states) - _L2 * weights
        squared_grad_sum += gradient**2
        weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        tail_weight_sum += weights * (2 * step >= _STEPS)
    # Average the weights over the second half of training: this is far less sensitive to page order than the last step.
    return ContentModel(vocabulary, tail_weight_sum / (_STEPS // 2))


def extract_main_text(
    pages: DataFrame,
    model: ContentModel,
    threshold: float = 0.5,
    html_col: str = "html",
) -> DataFrame:
    """Append a ``text`` column of the blocks whose content probability is at least ``threshold``. Does not shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in page order with
    blank lines. Scripts, styles and form controls are always excluded. Null or empty HTML yields an empty string. Pages
    are parsed in full regardless of length or validity, and duplicate rows are preserved.
    """

    def extract(column: pa.Array) -> pa.Array:
        forest = DomForest.parse(column.to_pylist())
        potentials = _ForestFeatures.of(forest, model.words).potentials(model.weights)
        is_content = (
            compute_pair_marginals(forest.parents, forest.depths, *potentials)[
                :, :, CONTENT
            ].sum(axis=1)
            >= threshold
        )
        blocks = (
            compress(forest.texts[start:end], is_content[start:end])
            for start, end in pairwise(forest.page_bounds)
        )
        return pa.array(
            ["\n\n".join(filter(None, texts)) for texts in blocks], pa.string()
        )

    return pages.withColumn(
        "text", make_batched_udf(extract, "string", _SLICE_BYTES)(text_of(html_col))
    )


def compute_pair_marginals(
    parents: np.ndarray,
    depths: np.ndarray,
    transitions: np.ndarray,
    log_unary: np.ndarray,
) -> np.ndarray:
    """Compute the joint marginals of parent and child states by sum-product, one depth level of all trees at a time.

    A root is treated as the child of a wrapper. Its parent index, -1, refers to the working arrays' extra last row.
    """
    levels = np.split(
        np.argsort(depths, kind="stable"), sizes_to_bounds(np.bincount(depths))[1:-1]
    )
    log_beliefs = np.vstack([log_unary, np.zeros(3)])
    pair_marginals = np.empty_like(transitions)
    for nodes in reversed(levels):
        beliefs = np.exp(
            np.maximum(
                log_beliefs[nodes] - log_beliefs[nodes].max(axis=1, keepdims=True), -300
            )
        )
        joint = transitions[nodes] * beliefs[:, None, :]
        messages = joint.sum(axis=2)
        pair_marginals[nodes] = joint / messages[:, :, None]
        np.add.at(log_beliefs, parents[nodes], np.log(messages))
    marginals = np.zeros_like(log_beliefs)
    marginals[-1, WRAPPER] = 1
    for nodes in levels:
        pair_marginals[nodes] *= marginals[parents[nodes], :, None]
        marginals[nodes] = pair_marginals[nodes].sum(axis=1)
    return pair_marginals


def _sum_tables_by_id(ids: np.ndarray, tables: np.ndarray, n_ids: int) -> np.ndarray:
    """Sum weight tables by ID, adding each table to every ID in the corresponding row of ``ids``."""
    sums = [
        np.bincount(ids.ravel(), np.repeat(values, ids.shape[1]), n_ids)
        for values in tables.reshape(-1, 12).T
    ]
    return np.column_stack(sums).reshape(n_ids, 4, 3)


def _get_label_states(forest: DomForest) -> np.ndarray:
    labels = [_LABEL_PATTERN.search(attributes) for _, attributes in forest.markup]
    is_content = []
    for parent, shape in zip(forest.parents.tolist(), forest.shapes.tolist()):
        is_content.append(
            labels[shape][1] == "1"
            if labels[shape]
            else parent >= 0 and is_content[parent]
        )
    return np.where(
        is_content,
        CONTENT,
        np.where(forest.subtree_sums(is_content) > 0, WRAPPER, BOILERPLATE),
    )
