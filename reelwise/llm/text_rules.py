"""Word, symbol and repetition metrics, and the heuristic rules that reject short or repetitive texts."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelwise.llm.packed import (
    PackedStrings,
    group_sums,
    is_ascii_whitespace,
    bounds_to_group_ids,
    is_utf8_char_start,
    window_starts,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
RULE_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean"
)


def apply_rules(
    texts: PackedStrings, word_ids: np.ndarray, word_bounds: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the ``RULE_SCHEMA`` columns for a batch of texts. Identical words must share an id in ``word_ids``."""
    n_words = np.diff(word_bounds)
    n_repeat_words = _count_repeated_words(word_ids, word_bounds)
    is_symbol = np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    text_bytes = texts.substrings(texts.bounds[:-1], texts.bounds[1:])
    return {
        "n_words": n_words,
        "word_chars": group_sums(
            is_utf8_char_start(texts.data) & ~is_ascii_whitespace(texts.data),
            texts.bounds,
        ),
        "n_symbols": group_sums(is_symbol, texts.bounds),
        "n_dup_lines": np.fromiter(map(_count_duplicate_lines, text_bytes), np.int64),
        "n_repeat_words": n_repeat_words,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by a word n-gram occurring more than once in that text."""
    starts, _ = window_starts(bounds, REPEAT_WINDOW)
    is_repeated = np.zeros(len(word_ids), bool)
    if len(starts):
        windows = np.column_stack(
            [
                bounds_to_group_ids(bounds)[starts],
                sliding_window_view(word_ids, REPEAT_WINDOW)[starts],
            ]
        )
        _, window_ids = PackedStrings(
            windows.ravel().view(np.uint8),
            np.arange(len(starts) + 1) * windows[0].nbytes,
        ).distinct()
        duplicate_starts = starts[np.bincount(window_ids)[window_ids] > 1]
        for offset in range(REPEAT_WINDOW):
            is_repeated[duplicate_starts + offset] = True
    return group_sums(is_repeated, bounds)
