"""Byte-level BPE encoding and decoding using forced-boundary splitting.

A merge can only join bytes that are adjacent in some token, so a byte pair that occurs in no token is a guaranteed
token boundary. Texts are split at these boundaries and at the pre-tokenizer's word boundaries. The resulting fragments
are deduplicated per batch and encoded independently, and their token ids are concatenated.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelwise.llm.frames import make_batched_udf, text_of
from reelwise.llm.packed import (
    PackedStrings,
    sizes_to_bounds,
    bounds_to_group_ids,
    concat_ranges,
)
from reelwise.llm.pretokenize import find_word_boundaries
from reelwise.operators.arrays import as_lists, list_sizes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_NO_MERGE = np.iinfo(np.int32).max
# Vectorized merging takes one pass per merge. The few fragments that need more passes fall back to a heap-based merge.
_MAX_VECTORIZED_PASSES = 32


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE vocabulary.

    Attributes:
        tokens: the bytes of each token, indexed by token id.
        specials: mapping from special token to id. Special tokens are matched anywhere in the text.
        byte_ids: the token id of each single byte.
        joinable: for each byte pair, whether it occurs inside any token.
        pairs: sorted mergeable token id pairs, packed as ``left << 32 | right``.
        pair_ranks: the merge rank of each entry in ``pairs``. Lower ranks merge first.
        merged_ids: the token id produced by each merge, indexed by rank.
    """

    tokens: PackedStrings
    specials: dict[bytes, int]
    byte_ids: np.ndarray
    joinable: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> ByteBpe:
        """Load a ``tokenizers`` JSON file, defaulting to the 50k vocabulary in ``$TOKENIZER_DIR``.

        The file is only needed on the driver. Its truncation, padding and post-processing settings are ignored.
        Raises ``ValueError`` for unsupported tokenizer types.
        """
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
        _validate_byte_bpe_spec(spec)
        token_to_id = spec["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_token = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in token_to_id.items()
        }
        joinable = np.zeros(1 << 16, bool)
        joinable[
            [
                a << 8 | b
                for token in id_to_token.values()
                for a, b in zip(token, token[1:])
            ]
        ] = True
        specials = {
            added["content"].encode(): added["id"] for added in spec["added_tokens"]
        }
        id_to_token |= {token_id: token for token, token_id in specials.items()}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        pairs = np.array(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            np.int64,
        )
        return cls(
            tokens=PackedStrings.of(
                pa.array(
                    [
                        id_to_token.get(token_id)
                        for token_id in range(max(id_to_token) + 1)
                    ]
                )
            ),
            specials=specials,
            byte_ids=np.array([token_to_id[char] for char in alphabet], np.int32),
            joinable=joinable,
            pairs=np.append(np.sort(pairs), np.iinfo(np.int64).max),
            pair_ranks=np.append(np.argsort(pairs), _NO_MERGE).astype(np.int32),
            merged_ids=np.array(
                [token_to_id[left + right] for left, right in merges], np.int32
            ),
        )

    def fragments(self, texts: PackedStrings) -> PackedStrings:
        """Split the texts at every guaranteed token boundary."""
        is_segment_boundary = np.zeros(len(texts.data) + 1, bool)
        special_spans = self._special_spans(texts)
        is_segment_boundary[texts.bounds] = is_segment_boundary[
            special_spans.ravel()
        ] = True
        split_mask = find_word_boundaries(texts.data, is_segment_boundary)
        split_mask[1:-1] |= ~self.joinable.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        split_mask[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return PackedStrings(texts.data, np.flatnonzero(split_mask))

    def encode(self, texts: PackedStrings) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text's ids."""
        fragments = self.fragments(texts)
        unique_fragments, inverse = fragments.distinct()
        ids, bounds = self._encode_fragments(unique_fragments)
        sizes = np.diff(bounds)[inverse]
        return (
            ids[concat_ranges(bounds[inverse], sizes)],
            sizes_to_bounds(sizes)[np.searchsorted(fragments.bounds, texts.bounds)],
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Decode each group of token ids to text. Unknown ids are skipped and invalid UTF-8 is replaced with U+FFFD."""
        token_bytes = PackedStrings.of(
            self.tokens.to_arrow().take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
            )
        )
        byte_offsets = token_bytes.bounds[bounds]
        return [
            text.decode(errors="replace")
            for text in token_bytes.substrings(byte_offsets[:-1], byte_offsets[1:])
        ]

    def _special_spans(self, texts: PackedStrings) -> np.ndarray:
        data = texts.data.tobytes()
        bounds = texts.bounds.tolist()
        spans = []
        if found_tokens := sorted(
            (token for token in self.specials if token in data), key=len, reverse=True
        ):
            pattern = re.compile(b"|".join(map(re.escape, found_tokens)))
            spans = [
                match.span()
                for text_span in zip(bounds, bounds[1:])
                for match in pattern.finditer(data, *text_span)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_fragments(
        self, unique_fragments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        fragments = PackedStrings.of(unique_fragments)
        # ids holds each token's id at its first byte and -1 at its remaining bytes.
        ids = self.byte_ids[fragments.data]
        starts = fragments.bounds[:-1]
        sizes = fragments.sizes
        for token, token_id in self.specials.items():
            if (idx := unique_fragments.index(token).as_py()) >= 0:
                ids[starts[idx] : starts[idx] + sizes[idx]] = [token_id] + [-1] * (
                    len(token) - 1
                )
                sizes[idx] = 0
        if unfinished := self._merge_in_step(ids, starts, sizes):
            rank_by_pair = dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))
            for positions in unfinished:
                ids[positions] = self._merge_by_heap(
                    ids[positions].tolist(), rank_by_pair
                )
        positions = np.flatnonzero(ids >= 0)
        return ids[positions], np.searchsorted(positions, fragments.bounds)

    def _merge_in_step(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> list[np.ndarray]:
        """Run vectorized merges on ``ids`` in place. Each pass applies every unfinished fragment's lowest-rank merge.

        Returns the token positions of each fragment still unfinished at the pass limit.
        """
        positions = concat_ranges(starts, sizes)
        fragment_ids = bounds_to_group_ids(sizes_to_bounds(sizes))
        ranks = np.full(len(positions), _NO_MERGE, np.int32)
        stale_idx = np.arange(len(positions))
        for _ in range(_MAX_VECTORIZED_PASSES):
            stale_idx = stale_idx[(stale_idx >= 0) & (stale_idx < len(positions) - 1)]
            stale_idx = stale_idx[
                fragment_ids[stale_idx] == fragment_ids[stale_idx + 1]
            ]
            ranks[stale_idx] = self._ranks(
                ids[positions[stale_idx]], ids[positions[stale_idx + 1]]
            )
            min_ranks = np.full(len(sizes), _NO_MERGE, np.int32)
            np.minimum.at(min_ranks, fragment_ids, ranks)
            min_ranks = min_ranks[fragment_ids]
            is_active = min_ranks != _NO_MERGE
            merge_idx = np.flatnonzero((ranks == min_ranks) & is_active)
            # Pairs overlap within a run of identical ids, so merge only every other pair.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_starts) & 1 == 0]
            ids[positions[merge_idx]], ids[positions[merge_idx + 1]] = (
                self.merged_ids[ranks[merge_idx]],
                -1,
            )
            ranks[merge_idx], is_active[merge_idx + 1] = -1, False
            active_idx = np.flatnonzero(is_active)
            positions = positions[active_idx]
            fragment_ids = fragment_ids[active_idx]
            ranks = ranks[active_idx]
            new_token_idx = np.flatnonzero(ranks < 0)
            ranks[new_token_idx], stale_idx = _NO_MERGE, np.concatenate(
                [new_token_idx - 1, new_token_idx]
            )
            if not len(positions):
                return []
        return np.split(positions, np.flatnonzero(np.diff(fragment_ids)) + 1)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        encoded = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        unique_pairs = encoded.dictionary.to_numpy()
        idx = np.searchsorted(self.pairs, unique_pairs)
        return np.where(
            self.pairs[idx] == unique_pairs, self.pair_ranks[idx], _NO_MERGE
        )[encoded.indices.to_numpy()]

    def _merge_by_heap(self, ids: list[int], rank_by_pair: dict[int, int]) -> list[int]:
        """Apply merges to a single fragment of any length in O(n log n) time."""
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))

        def get_rank(pos: int) -> int | None:
            return (
                rank_by_pair.get(ids[pos] << 32 | ids[next_pos[pos]])
                if pos >= 0 and next_pos[pos] < len(ids)
                else None
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(ids))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self.merged_ids[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return ids


def encode(docs: DataFrame, vocabulary: ByteBpe, text_col: str = "text") -> DataFrame:
    """Append ``token_ids``, matching the ``tokenizers`` library with no special tokens added. Requires no shuffle.

    Null and empty texts produce an empty array. Text is never truncated, and duplicate rows are preserved.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, bounds = vocabulary.encode(PackedStrings.of(texts))
        return as_lists(ids, np.diff(bounds))

    return docs.withColumn(
        "token_ids", make_batched_udf(encode_batch, "array<int>")(text_of(text_col))
    )


def decode(
    docs: DataFrame, vocabulary: ByteBpe, ids_col: str = "token_ids"
) -> DataFrame:
    """Append ``decoded``, keeping special tokens. A null array decodes to ""; null or unknown ids are skipped."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        return pa.array(
            vocabulary.decode(ids, sizes_to_bounds(list_sizes(id_lists))), pa.string()
        )

    return docs.withColumn(
        "decoded", make_batched_udf(decode_batch, "string")(col(ids_col))
    )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, otherwise a code point from U+0100 upward."""
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return [
        chr(0x100 + non_printable.index(byte)) if byte in non_printable else chr(byte)
        for byte in range(256)
    ]


def _validate_byte_bpe_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            added[option]
            for added in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE with the standard word splitting and no normalisation is supported"
        )
