"""Pack a batch of strings into one contiguous byte array for vectorized processing with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class PackedStrings:
    """Byte strings stored in a contiguous buffer, where string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> PackedStrings:
        """Create an instance from an Arrow string or binary array. Nulls become empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, values = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(values or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def distinct(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode the strings, returning the distinct values and each string's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def substrings(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        return map(
            self.data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
        )

    def words(self) -> tuple[PackedStrings, np.ndarray]:
        """Split on ASCII whitespace. Return the words, each with one trailing space, and each text's word bounds."""
        data = np.insert(self.data, self.bounds[1:], ord(" "))
        is_whitespace = is_ascii_whitespace(data)
        keep_mask = ~is_whitespace
        keep_mask[1:] |= ~is_whitespace[:-1]
        separator_indices = np.flatnonzero(keep_mask & is_whitespace)
        data[separator_indices] = ord(" ")
        data = data[keep_mask]
        words = PackedStrings(
            data, np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1])
        )
        return words, np.searchsorted(
            separator_indices, self.bounds + np.arange(len(self.bounds))
        )

    def lower_ascii(self) -> PackedStrings:
        is_upper = self.data - np.uint8(ord("A")) < 26
        return PackedStrings(self.data + is_upper * np.uint8(32), self.bounds)


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are a space or a control character from tab through carriage return."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that start a UTF-8 code point."""
    return data & 0xC0 != 0x80


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to boundary offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def group_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each consecutive group of values. Empty groups sum to 0."""
    sums = np.zeros(len(bounds) - 1, dtype)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=dtype)
    return sums


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every ``width``-element window that fits within a group, and the count per group."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), counts


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` uint32 values. Ties go to the first."""
    index_value_pairs = np.empty((len(values), 2), "<u4")
    index_value_pairs[:, 0], index_value_pairs[:, 1] = (
        np.arange(len(values), dtype=np.uint32),
        values,
    )
    minima = index_value_pairs.view("<u8").ravel()
    scratch = np.empty(len(values), "<u8")
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima, scratch = (
            np.minimum(
                minima[:-step], minima[step:], out=scratch[: len(minima[step:])]
            ),
            minima,
        )
        current_width += step
    return minima.astype(np.uint32)
