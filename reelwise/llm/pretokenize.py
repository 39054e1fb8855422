r"""Vectorized pre-tokenization for byte-level BPE tokenizers, applied to a whole batch of bytes.

Splits match the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

from __future__ import annotations

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from reelwise.llm.packed import is_utf8_char_start

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Contraction suffixes that stay attached to the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_char_class_cache: dict[int, int] = {}


def find_word_boundaries(data: np.ndarray, is_text_boundary: np.ndarray) -> np.ndarray:
    """Return a word-boundary mask with one entry per UTF-8 byte, plus one for the end of the buffer.

    ``is_text_boundary`` marks where texts start and end.
    """
    char_classes = _classify_bytes(data)
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a plain space, attach it to that word.
    word_starts = (
        np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_text_boundary[1:-1]
        )
        + 1
    )
    last_whitespace = word_starts - 1
    is_boundary[word_starts] = data[last_whitespace] != ord(" ")
    while (is_continuation := ~is_utf8_char_start(data[last_whitespace])).any():
        last_whitespace -= is_continuation
    is_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return is_boundary


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    ascii_classes = bytes(map(_classify_code_point, range(128))).ljust(256)
    char_classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii_idx = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    unique_points, inverse = np.unique(code_points, return_inverse=True)
    non_ascii_classes = np.array(
        [_classify_code_point(point) for point in unique_points.tolist()], np.uint8
    )
    char_classes[non_ascii_idx] = np.repeat(
        non_ascii_classes[inverse],
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return char_classes


def _classify_code_point(point: int) -> int:
    """Classify a code point using the tokenizer library, whose Unicode version may differ from Python's."""
    if point not in _char_class_cache:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
        _char_class_cache[point] = next(
            (
                char_class
                for char_class, c in samples.items()
                if len(pre_tokenize(c + chr(point))) == 1
            ),
            _SPACE,
        )
    return _char_class_cache[point]
