"""Block-wise lookups against a table of any size, without replicating the table for each block.

Shuffling a lookup row to every block that needs it approaches one copy per use as the number of blocks grows. Instead,
the table is materialized once in chunks, and each block's task scans the chunks and keeps only the matching rows.
Writes scale with the table size and task memory is bounded, while reads scale with the table size times the number of
blocks. The chunks are broadcast if they fit within the broadcast threshold.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial, update_wrapper
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from reelwise.operators.arrays import (
    flatten,
    coalesce_batches,
    packed,
    unpacked,
    unpack_chunks,
)
from reelwise.operators.joins import fits_broadcast
from reelwise.sources.scratch import materialize_packed

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOOKUP_CHUNK_BYTES = 1 << 21

BlockFunction = Callable[[pa.Table, pa.Table], pa.Table]


def map_blocks_with_lookup(
    blocks: DataFrame, lookup: DataFrame, key: str, work: BlockFunction, schema: str
) -> DataFrame:
    """Apply ``work`` to each block and the ``lookup`` rows that match it on the integer column ``key``.

    ``blocks`` must come from :func:`reelwise.operators.arrays.repartition_packed`, and each must fit in a task's
    memory. Empty blocks are skipped.
    """
    lookup_chunks = materialize_packed(
        lookup.dropna(subset=key).mapInArrow(
            partial(_pack_lookup_chunks, key=key), "piece binary"
        )
    )
    # Append an empty chunk so the blocks are still processed when the lookup table has no rows.
    empty_chunk = lookup.sparkSession.range(1, numPartitions=1).select(
        lit(packed(lookup.limit(0).toArrow()))
    )
    lookup_chunks = lookup_chunks.union(empty_chunk)
    if fits_broadcast(lookup_chunks):
        broadcast_chunks = lookup.sparkSession.sparkContext.broadcast(
            lookup_chunks.toArrow()
        )

        def apply_broadcast_lookup(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if block := unpack_chunks(batches):
                yield from work(
                    block,
                    _select_matching_rows(block, broadcast_chunks.value["piece"], key),
                ).to_batches()

        return blocks.mapInArrow(apply_broadcast_lookup, schema)
    lookup_chunks = lookup_chunks.coalesce(1).withColumn(
        "is_first", monotonically_increasing_id() == 0
    )
    block_chunks = blocks.mapInArrow(
        _collect_block_chunks, "is_first boolean, chunks array<binary>"
    )
    joined_df = lookup_chunks.hint("shuffle_replicate_nl").join(
        block_chunks, "is_first"
    )
    return joined_df.mapInArrow(
        update_wrapper(
            partial(_apply_block_lookup, key=key, work=work), _apply_block_lookup
        ),
        schema,
    )


def _pack_lookup_chunks(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    for table in coalesce_batches(batches, _LOOKUP_CHUNK_BYTES):
        yield pa.record_batch({"piece": [packed(table.sort_by(key))]})


def _collect_block_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit a row with the block's ``chunks`` to join to the first lookup chunk, and an empty row for all the others."""
    if chunks := [chunk for batch in batches for chunk in batch["chunk"].to_pylist()]:
        yield pa.record_batch({"is_first": [True, False], "chunks": [chunks, []]})


def _apply_block_lookup(
    batches: Iterator[pa.RecordBatch], key: str, work: BlockFunction
) -> Iterator[pa.RecordBatch]:
    batches = filter(len, batches)
    if first_batch := next(batches, None):
        block = pa.concat_tables(map(unpacked, first_batch["chunks"][0].values))
        lookup_chunks = (
            chunk for batch in chain([first_batch], batches) for chunk in batch["piece"]
        )
        yield from work(
            block, _select_matching_rows(block, lookup_chunks, key)
        ).to_batches()


def _select_matching_rows(
    block: pa.Table, lookup_chunks: Iterable[pa.BinaryScalar], key: str
) -> pa.Table:
    block_keys = np.sort(flatten(pc.unique(block[key]).drop_null()))
    matches = []
    for chunk in map(unpacked, lookup_chunks):
        chunk_keys = flatten(chunk[key])
        matches.append(
            chunk.filter(
                np.searchsorted(block_keys, chunk_keys)
                < np.searchsorted(block_keys, chunk_keys, "right")
            )
        )
    return pa.concat_tables(matches, promote_options="default")
