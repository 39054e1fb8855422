"""DOM node features for the content model: markup words, subtree statistics and position in the page."""

from __future__ import annotations

import re

import numpy as np

from reelwise.llm.dom import HEADING_TAGS, PARAGRAPH_TAGS, TEXT, DomForest
from reelwise.llm.packed import bounds_to_group_ids

N_NODE_FEATURES = 15
BINS_PER_FEATURE = 256
_STEM_LENGTH = 5
_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|\S*)""", re.IGNORECASE
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?![\w-])|display\s*:\s*none|aria-hidden=["']?true""", re.IGNORECASE
)
# Phrases typical of the short boilerplate around an article. The model learns how much weight to give a match.
_BOILERPLATE_CUE_PATTERN = re.compile(
    r"©|advertis|all rights|comment|cookie|log in|newsletter|privacy|related|reply|share|sign up|sponsor|subscri"
)
_CUE_MAX_CHARS = 200
(
    _ABSENT,
    _BEFORE,
    _AFTER,
    _ANCESTOR,
    _SAME,
    _INSIDE,
    _PARENT,
    _ELDER_SIBLING,
    _YOUNGER_SIBLING,
) = range(9)


def extract_markup_words(tag: str, attributes: str) -> list[str]:
    """Return the tag, the word stems from its class, id, role and itemprop, and a marker if it is hidden.

    Attributes of ``<body>`` are ignored because they describe the whole page.
    """
    words = {f"<{tag}>"}
    if attributes and tag != "body":
        attribute_values = " ".join(_NAMING_ATTRIBUTE_PATTERN.findall(attributes))
        words.update(
            word.lower()[:_STEM_LENGTH]
            for word in _IDENTIFIER_WORD_PATTERN.findall(attribute_values)
        )
        words.update(["[hidden]"] if _HIDDEN_PATTERN.search(attributes) else [])
    return sorted(words)


def compute_node_features(forest: DomForest) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's bin index for every feature, and its subtree's fraction of the page's non-link text."""
    tags = np.array([tag for tag, _ in forest.markup], object)

    def has_tag(*names: str) -> np.ndarray:
        return np.isin(tags, names)[forest.shapes]

    bounds = forest.page_bounds
    subtree_sums = forest.subtree_sums
    page_ids = bounds_to_group_ids(bounds)
    is_text = has_tag(TEXT)
    is_paragraph = has_tag(*PARAGRAPH_TAGS)
    own_chars = np.fromiter(map(len, forest.texts), np.int64)
    chars = subtree_sums(own_chars)
    non_link_chars = subtree_sums(own_chars - forest.link_chars)
    n_blocks = subtree_sums(is_text)
    text_fraction = non_link_chars / np.maximum(non_link_chars[bounds[page_ids]], 1)
    link_density = 1 - non_link_chars / np.maximum(chars, 1)

    # A page's main container is the element with the most non-link text in its direct paragraphs.
    containers = np.where(
        is_paragraph[forest.parents], forest.parents[forest.parents], forest.parents
    )[is_text]
    main_container = _argmax_per_page(
        np.bincount(containers, non_link_chars[is_text], len(page_ids)),
        page_ids,
        bounds,
    )
    # The headline is the heading that appears in the page title, falling back to the h1 nearest the main container.
    in_title = np.zeros(len(page_ids), bool)
    for node in np.flatnonzero(is_text & has_tag(*HEADING_TAGS)[forest.parents]):
        text, title = forest.texts[node], forest.titles[page_ids[node]]
        in_title[forest.parents[node]] |= 2 * len(text) >= len(title) and text in title
    proximity = 1 / (1 + np.abs(np.arange(len(page_ids)) - main_container[page_ids]))
    headline = _argmax_per_page(
        2 * in_title + (has_tag("h1") & (non_link_chars > 0)) * proximity,
        page_ids,
        bounds,
    )

    has_cue = np.array(
        [
            0 < len(text) < _CUE_MAX_CHARS
            and bool(_BOILERPLATE_CUE_PATTERN.search(text.lower()))
            for text in forest.texts
        ]
    )
    first_block = np.append(np.flatnonzero(is_text), 0)[np.cumsum(is_text) - is_text]
    sibling_group_keys = forest.parents * len(tags) + forest.shapes
    _, sibling_group_ids, sibling_group_sizes = np.unique(
        sibling_group_keys, return_inverse=True, return_counts=True
    )
    landmarks = (
        has_tag("h1"),
        has_tag("article"),
        has_tag("main"),
        has_tag("nav", "footer", "aside"),
        forest.controls,
    )
    headline_relation = _relation_to_targets(forest, headline[page_ids])
    main_relation = _relation_to_targets(forest, main_container[page_ids])
    n_direct_paragraphs = np.bincount(
        containers, non_link_chars[is_text] > 0, len(page_ids)
    )
    n_headline_parent_blocks = np.where(
        headline < 0,
        0,
        subtree_sums(is_text & (non_link_chars > 0))[forest.parents[headline]],
    )
    feature_bins = [
        _log2_bin(chars),
        _log2_bin(n_blocks),
        _log2_bin(chars // np.maximum(n_blocks, 1)),
        _log2_bin(
            np.where(
                forest.parents < 0,
                1,
                np.minimum(sibling_group_sizes[sibling_group_ids], 8),
            )
        ),
        np.ceil(5 * link_density),
        np.ceil(3 * link_density) * 4 + np.minimum(n_blocks, 3),
        np.floor(8 * np.sqrt(text_fraction)),
        np.where(
            forest.parents < 0,
            6,
            5 * non_link_chars // np.maximum(non_link_chars[forest.parents], 1),
        ),
        sum(
            (subtree_sums(landmark) > 0) << bit
            for bit, landmark in enumerate(landmarks)
        ),
        has_cue[first_block] & (n_blocks > 0),
        headline_relation,
        main_relation,
        headline_relation * 9 + main_relation,
        headline_relation * 5 + np.minimum(n_direct_paragraphs, 4),
        headline_relation * 5 + np.minimum(n_headline_parent_blocks[page_ids], 4),
    ]
    return (
        3 * np.column_stack(feature_bins).astype(np.int64)
        + (is_text + 2 * is_paragraph)[:, None],
        text_fraction,
    )


def _log2_bin(values: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(values)[1], 12)


def _argmax_per_page(
    scores: np.ndarray, page_ids: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the first node with the highest score in each page, or -1 if no score is positive."""
    best_nodes = np.lexsort((-scores, page_ids))[bounds[:-1]]
    return np.where(scores[best_nodes] > 0, best_nodes, -1)


def _relation_to_targets(forest: DomForest, targets: np.ndarray) -> np.ndarray:
    """Classify each node's tree relationship to its target node (parent, ancestor, sibling, etc.)."""
    nodes = np.arange(len(targets))
    is_sibling = forest.parents == forest.parents[targets]
    conditions = {
        _ABSENT: targets < 0,
        _SAME: nodes == targets,
        _PARENT: nodes == forest.parents[targets],
        _ANCESTOR: (nodes < targets) & (targets < forest.ends),
        _INSIDE: (targets < nodes) & (nodes < forest.ends[targets]),
        _ELDER_SIBLING: is_sibling & (nodes < targets),
        _YOUNGER_SIBLING: is_sibling,
        _BEFORE: nodes < targets,
    }
    return np.select(list(conditions.values()), list(conditions), _AFTER)
