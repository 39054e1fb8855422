"""Exact substring deduplication: remove every byte in a long repeated substring, using a prefix-doubling suffix sort.

Ranking the suffix at every byte would shuffle over 100 times the corpus size, so the suffix array is sparse:

1. *Anchors* are content-defined positions (minimisers), about one per 45 bytes. Identical strings have anchors at the
   same offsets. An anchor's initial rank comes from a 128-bit digest of its initial prefix.
2. Prefix doubling extends non-unique anchors until they are unique or past the length threshold. This resolves each
   repeat from its first anchor to its last.
3. The ends of a repeat fall between anchors. Only in those regions is the suffix at every byte examined: suffixes are
   sorted by anchor rank and compared by digest. The result therefore matches that of a full suffix array.

Texts are split into overlapping blocks so that every *window* of the threshold length lies in exactly one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring,
    when,
)

from reelwise.limits import get_compute_partition_count
from reelwise.llm.frames import (
    as_struct,
    make_batched_udf,
    limit_arrow_batches,
    unpack_rows,
    iter_slices,
    write_intermediate,
    compute_and_store,
    text_of,
    pack_row,
)
from reelwise.llm.packed import (
    PackedStrings,
    sizes_to_bounds,
    concat_ranges,
    sliding_argmin,
    is_utf8_char_start,
)
from reelwise.llm.prefix_doubling import (
    NO_RANK,
    OFFSET_BITS,
    ColumnArrays,
    to_column_arrays,
    double_prefixes,
    rerank,
)
from reelwise.operators.arrays import as_lists, flatten, list_sizes
from reelwise.operators.joins import join_lookup

MIN_LENGTH = 200
_GRAM_BYTES = 8
_GRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_BITS, _PARTITION_BITS = 27, 22
_SLICE_BYTES = 1 << 17
_PIECES_PER_BUCKET = 50_000
_SPAN_SCHEMA = "start bigint, end bigint"
_SETTLED, _UNSETTLED, _WITNESS = range(3)


@dataclass(frozen=True)
class _SamplingParams:
    """Sizes derived from the length threshold. Every window contains the full initial prefix of its first anchor."""

    window: int

    @property
    def span(self) -> int:
        """Minimiser window size: every run of this many bytes selects one anchor."""
        return 12 * self.window // 25

    @property
    def first_length(self) -> int:
        """Initial prefix length. Its excess over ``span`` at least doubles per step, so three reach the threshold."""
        return self.span + -(-(self.window - self.span) // 8)

    @property
    def block_windows(self) -> int:
        return (1 << OFFSET_BITS) - self.window


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Remove the UTF-8 bytes covered by any substring of ``min_length`` bytes that occurs more than once.

    Appends ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal runs, as ``start`` and ``end`` byte offsets) and
    ``kept``, the remaining bytes. Occurrences may overlap or share a document, but never cross document boundaries.
    Every occurrence is removed, so no tie-breaking is needed and duplicate rows lose their entire text if it is long
    enough. With ``whole_characters``, spans expand to character boundaries and ``kept`` is valid UTF-8. Null and empty
    texts have zero bytes, and texts are never truncated.
    """
    if not 32 <= min_length <= 1 << OFFSET_BITS - 2:
        raise ValueError(f"min_length must be from 32 to {1 << OFFSET_BITS - 2}")
    limit_arrow_batches(docs.sparkSession)
    sampling = _SamplingParams(min_length)
    text_bytes = text_of(col("row")[text_col]).cast("binary")
    rows = _assign_block_ids(docs.select(pack_row()), text_bytes, sampling)
    block_start = col("index") * sampling.block_windows
    blocks = _explode_blocks(
        rows.select("first_block", "n_blocks", text_bytes.alias("bytes"))
    )
    blocks = blocks.select(
        "block",
        substring("bytes", block_start + 1, (1 << OFFSET_BITS) - 1).alias("bytes"),
    )
    blocks = blocks.filter(F.length("bytes") >= min_length)
    candidates = compute_and_store(
        docs.sparkSession, lambda: _find_candidate_spans(blocks, sampling)
    )
    spans = compute_and_store(
        docs.sparkSession, lambda: _find_repeated_spans(candidates, blocks, min_length)
    )

    block_spans = spans.join(
        _explode_blocks(rows.drop("row")),
        shiftright("start", OFFSET_BITS) == col("block"),
    )
    shift = block_start - shiftleft("block", OFFSET_BITS)
    doc_span = struct(
        (col("start") + shift).alias("start"), (col("end") + shift).alias("end")
    )
    spans_by_doc = write_intermediate(
        block_spans.groupBy("first_block").agg(collect_list(doc_span).alias("spans"))
    )
    remove_spans_udf = make_batched_udf(
        lambda texts, span_lists: _remove_spans(
            PackedStrings.of(texts), span_lists, whole_characters
        ),
        "n_bytes bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>, kept binary",
    )
    result = rows.join(spans_by_doc, "first_block", "left").select(
        "row", remove_spans_udf(text_bytes, "spans").alias("cut")
    )
    return unpack_rows(
        result, {name: col("cut")[name] for name in result.schema["cut"].dataType.names}
    )


def _assign_block_ids(
    df: DataFrame, text_bytes: Column, sampling: _SamplingParams
) -> DataFrame:
    """Materialize the rows with ``n_blocks`` and ``first_block``. Each text's blocks get consecutive ids."""
    with_block_counts = df.withColumn(
        "n_blocks", floor(F.length(text_bytes) / sampling.block_windows).cast("int") + 1
    )
    exploded = with_block_counts.withColumn(
        "index", explode(sequence(lit(1), "n_blocks"))
    )
    first_blocks = exploded.withColumn("id", monotonically_increasing_id()).filter(
        col("index") == 1
    )
    partition_id = shiftright("id", 33)
    local_id = col("id") % (1 << 33)
    is_in_range = (partition_id < 1 << _PARTITION_BITS) & (
        local_id + col("n_blocks") < 1 << _BLOCK_BITS
    )
    first_block_id = when(
        is_in_range, shiftleft(partition_id, _BLOCK_BITS) + local_id
    ).otherwise(
        raise_error(
            f"Use under {1 << _PARTITION_BITS} partitions of under {1 << _BLOCK_BITS} documents"
        )
    )
    return write_intermediate(
        first_blocks.select("row", "n_blocks", first_block_id.alias("first_block"))
    )


def _explode_blocks(df: DataFrame) -> DataFrame:
    indexed = df.withColumn("index", explode(sequence(lit(0), col("n_blocks") - 1)))
    return indexed.withColumn("block", col("first_block") + col("index"))


def _find_candidate_spans(blocks: DataFrame, sampling: _SamplingParams) -> DataFrame:
    schema = (
        "position bigint, offset int, before int, after int, high bigint, low bigint"
    )
    anchors = rerank(
        blocks.mapInArrow(lambda batches: _select_anchors(batches, sampling), schema),
        ["high", "low"],
    )
    initial_prefixes = anchors.withColumns(
        {"length": lit(sampling.first_length), "anchor_rank": col("rank")}
    )
    return double_prefixes(initial_prefixes, sampling.window).mapInArrow(
        lambda batches: (
            _classify_spans(to_column_arrays(batch), sampling)
            for batch in filter(len, batches)
        ),
        f"kind bigint, {_SPAN_SCHEMA}, anchor_rank bigint",
    )


def _find_repeated_spans(
    candidates: DataFrame, blocks: DataFrame, window: int
) -> DataFrame:
    """Return spans (``start`` and ``end`` positions) whose union equals the union of all repeated windows."""
    settled, unsettled, witnesses = (
        candidates.filter(col("kind") == k) for k in (_SETTLED, _UNSETTLED, _WITNESS)
    )
    witnesses = join_lookup(
        witnesses,
        write_intermediate(unsettled.select("anchor_rank").distinct()),
        "anchor_rank",
        "left_semi",
    )
    block_spans = unsettled.unionByName(witnesses).join(
        blocks, shiftright("start", OFFSET_BITS) == col("block")
    )
    span_bytes = substring(
        "bytes", col("start") % (1 << OFFSET_BITS) + 1, col("end") - col("start")
    )
    segments = write_intermediate(
        block_spans.select("start", "anchor_rank", span_bytes.alias("bytes"))
    )

    n_buckets = (
        get_compute_partition_count(segments.sparkSession)
        + segments.count() // _PIECES_PER_BUCKET
    )
    sorted_segments = segments.repartitionByRange(
        "anchor_rank", "start"
    ).sortWithinPartitions("anchor_rank")
    schema = (
        f"{_SPAN_SCHEMA}, bucket bigint, positions array<bigint>, digests array<bigint>"
    )
    partial_results = write_intermediate(
        sorted_segments.mapInArrow(
            lambda batches: _compare_windows(batches, window, n_buckets), schema
        )
    )

    def compare_bucket(table: pa.Table) -> pa.Table:
        return _find_duplicate_windows(
            flatten(table["positions"]), flatten(table["digests"]), window
        )[0]

    bucket_spans = (
        partial_results.filter(isnull("start"))
        .groupBy("bucket")
        .applyInArrow(compare_bucket, _SPAN_SCHEMA)
    )
    return bucket_spans.union(
        partial_results.select(bucket_spans.columns).dropna()
    ).union(settled.select(bucket_spans.columns))


def _select_anchors(
    batches: Iterator[pa.RecordBatch], sampling: _SamplingParams
) -> Iterator[pa.RecordBatch]:
    """Yield the anchors of each block with the digest of their initial prefix.

    ``offset`` is the distance to the anchor selected by the last ``span`` bytes of that prefix. An anchor is the first
    anchor of the windows that start up to ``before`` bytes before it. Windows that start less than ``after`` bytes
    after it end within the block and before the next anchor's initial prefix ends.
    """
    span = sampling.span
    prefix_length = sampling.first_length
    for batch in (
        full_batch[rows]
        for full_batch in filter(len, batches)
        for rows in iter_slices(full_batch["bytes"], _SLICE_BYTES)
    ):
        blocks = PackedStrings.of(batch["bytes"])
        ngrams = np.ndarray(
            len(blocks.data) - _GRAM_BYTES + 1, "<u8", blocks.data, strides=(1,)
        )
        minimisers = sliding_argmin(
            ngrams * _GRAM_HASH_MULTIPLIER >> 32, span - _GRAM_BYTES + 1
        )
        is_run_start = np.append(True, minimisers[1:] != minimisers[:-1])
        is_run_start[blocks.bounds[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        positions = minimisers[run_starts].astype(np.int64)
        block_idx = np.searchsorted(blocks.bounds, run_starts, "right") - 1
        end_limits = np.minimum(
            np.append(positions[1:], len(blocks.data)) + prefix_length,
            blocks.bounds[block_idx + 1] + 1,
        )
        in_block = positions + prefix_length <= blocks.bounds[block_idx + 1]
        positions = positions[in_block]
        block_idx = block_idx[in_block]
        run_starts = run_starts[in_block]
        end_limits = end_limits[in_block]
        columns = {
            "position": (flatten(batch["block"])[block_idx] << OFFSET_BITS)
            + positions
            - blocks.bounds[block_idx],
            "offset": (minimisers[positions + prefix_length - span] - positions).astype(
                np.int32
            ),
            "before": (positions - run_starts).astype(np.int32),
            "after": (end_limits - sampling.window - positions).astype(np.int32),
        }
        high, low = _hash_windows(blocks, positions, prefix_length).T
        yield pa.record_batch(columns | {"high": high, "low": low})


def _classify_spans(anchors: ColumnArrays, sampling: _SamplingParams) -> pa.RecordBatch:
    """Classify the byte spans of a batch of blocks using the prefix doubling results.

    *Settled* spans are confirmed repeats. The other spans cover windows that share a first anchor and contain no
    unique anchor. They are *unsettled* if they extend beyond the settled bytes. Otherwise they are kept as a *witness*,
    since they may be the only match for an unsettled window elsewhere, unless they are known copies of earlier bytes.
    """
    position = anchors["position"]
    rank = anchors["anchor_rank"]
    window = sampling.window
    starts = position - anchors["before"]
    stops = position + anchors["after"]
    # If the next anchor is also repeated, extend the range up to that anchor's windows or to the end of the chain.
    is_chained = np.append(
        stops[:-1] + window - sampling.first_length == position[1:], False
    )
    chain_stops = np.minimum.accumulate(np.where(is_chained, stops[-1], stops)[::-1])[
        ::-1
    ]
    stops = np.where(is_chained, np.minimum(np.roll(starts, -1), chain_stops), stops)
    starts, ends, rank = (
        starts[stops > starts],
        stops[stops > starts] + window - 1,
        rank[stops > starts],
    )

    match_starts, lengths, source_starts = (
        anchors[name][anchors["rank"] != NO_RANK]
        for name in ("position", "length", "rank")
    )
    match_ends = match_starts + lengths
    distances = match_starts - source_starts
    settled = _merge_spans(match_starts, match_ends)
    is_copy = distances > 0
    copy_spans = _merge_spans(
        match_starts[is_copy], match_ends[is_copy], distances[is_copy]
    )
    kinds = np.where(_is_contained(starts, ends, *settled), _WITNESS, _UNSETTLED)
    needs_comparison = ~_is_contained(starts, ends, *copy_spans)
    return pa.record_batch(
        {
            "kind": np.append(
                np.full(len(settled[0]), _SETTLED), kinds[needs_comparison]
            ),
            "start": np.append(settled[0], starts[needs_comparison]),
            "end": np.append(settled[1], ends[needs_comparison]),
            "anchor_rank": np.append(
                np.full(len(settled[0]), -1), rank[needs_comparison]
            ),
        }
    )


def _compare_windows(
    batches: Iterator[pa.RecordBatch], window: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows in text segments sorted by anchor rank.

    The first and last rank of a slice may continue in other slices or tasks, for example for a frequent passage. Their
    distinct windows are therefore also emitted, bucketed by digest, for a second comparison.
    """
    for batch in (
        full_batch[rows]
        for full_batch in filter(len, batches)
        for rows in iter_slices(full_batch["bytes"])
    ):
        segments = PackedStrings.of(batch["bytes"])
        ranks = flatten(batch["anchor_rank"])
        n_windows = segments.sizes - window + 1
        positions = concat_ranges(flatten(batch["start"]), n_windows)
        digests = _hash_windows(
            segments, concat_ranges(segments.bounds[:-1], n_windows), window
        )
        spans, distinct_idx = _find_duplicate_windows(positions, digests, window)

        distinct_idx = distinct_idx[
            np.repeat((ranks == ranks[0]) | (ranks == ranks[-1]), n_windows)[
                distinct_idx
            ]
        ]
        distinct_idx = distinct_idx[np.argsort(digests[distinct_idx, 0] % n_buckets)]
        buckets, sizes = np.unique(
            digests[distinct_idx, 0] % n_buckets, return_counts=True
        )
        list_columns = as_lists(positions[distinct_idx], sizes), as_lists(
            digests[distinct_idx].ravel(), 2 * sizes
        )
        by_bucket = pa.table(
            [buckets, *list_columns], ["bucket", "positions", "digests"]
        )
        yield from pa.concat_tables(
            [spans, by_bucket], promote_options="default"
        ).to_batches()


def _find_duplicate_windows(
    positions: np.ndarray, digests: np.ndarray, window: int
) -> tuple[pa.Table, np.ndarray]:
    """Return the spans of windows with a duplicate digest, and the index of one window per distinct digest."""
    distinct_digests, inverse = PackedStrings(
        digests.ravel().view(np.uint8), 16 * np.arange(len(positions) + 1)
    ).distinct()
    duplicate_starts = np.sort(positions[np.bincount(inverse)[inverse] > 1])
    distinct_idx = np.empty(len(distinct_digests), np.int64)
    distinct_idx[inverse] = np.arange(len(inverse))
    return (
        pa.table(
            _merge_spans(duplicate_starts, duplicate_starts + window), ["start", "end"]
        ),
        distinct_idx,
    )


def _hash_windows(texts: PackedStrings, starts: np.ndarray, length: int) -> np.ndarray:
    digests = b"".join(
        map(xxhash.xxh3_128_digest, texts.substrings(starts, starts + length))
    )
    return np.frombuffer(digests, "<i8").reshape(-1, 2)


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, labels: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted spans that overlap or touch. With labels, only merge consecutive spans with the same label."""
    is_group_start = np.ones(len(starts), bool)
    if labels is None:
        is_group_start[1:] = starts[1:] > np.maximum.accumulate(ends)[:-1]
    else:
        is_group_start[1:] = (starts[1:] > ends[:-1]) | (labels[1:] != labels[:-1])
    return starts[is_group_start], np.maximum.reduceat(
        ends, np.flatnonzero(is_group_start)
    )


def _is_contained(
    starts: np.ndarray,
    ends: np.ndarray,
    outer_starts: np.ndarray,
    outer_ends: np.ndarray,
) -> np.ndarray:
    """Return a mask of the spans fully contained in a single outer span. The outer spans must be sorted."""
    return (
        np.append(-1, np.maximum.accumulate(outer_ends))[
            np.searchsorted(outer_starts, starts, "right")
        ]
        >= ends
    )


def _remove_spans(
    texts: PackedStrings, spans: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    doc_idx = np.repeat(np.arange(len(texts)), list_sizes(spans))
    starts, ends = (
        flatten(offsets) + texts.bounds[doc_idx]
        for offsets in spans.flatten().flatten()
    )
    if whole_characters:
        is_continuation = np.append(~is_utf8_char_start(texts.data), False)
        while is_continuation[starts].any() or is_continuation[ends].any():
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    # Pad the offsets by one between texts so that spans never merge across documents.
    order = np.argsort(starts)
    padded_bounds = texts.bounds + np.arange(len(texts) + 1)
    starts, ends = _merge_spans((starts + doc_idx)[order], (ends + doc_idx)[order])
    doc_idx = np.searchsorted(padded_bounds, starts, "right") - 1
    run_bounds = np.concatenate(
        [
            [0],
            np.column_stack([starts - doc_idx, ends - doc_idx]).ravel(),
            [len(texts.data)],
        ]
    )
    is_kept = np.repeat(np.arange(len(run_bounds) - 1) % 2 == 0, np.diff(run_bounds))
    n_removed = np.bincount(doc_idx, ends - starts, len(texts)).astype(np.int64)
    removed_spans = as_struct(
        start=starts - padded_bounds[doc_idx], end=ends - padded_bounds[doc_idx]
    )
    return as_struct(
        n_bytes=texts.sizes,
        n_removed=n_removed,
        removed_spans=as_lists(
            removed_spans, np.bincount(doc_idx, minlength=len(texts))
        ),
        kept=PackedStrings(
            texts.data[is_kept], sizes_to_bounds(texts.sizes - n_removed)
        )
        .to_arrow()
        .cast(pa.binary()),
    )
