"""Helpers for processing row blocks in NumPy: partitioning them across tasks and converting their Arrow columns."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_TASKS = 100_000
_SHUFFLE_CHUNK_BYTES = 1 << 25


def repartition_round_robin(df: DataFrame, block_id: Column, n_tasks: int) -> DataFrame:
    """Assign blocks to partitions round-robin, adding ``task``. Hash partitioning a few large blocks would skew."""
    n_tasks = min(n_tasks, _MAX_TASKS)
    return df.withColumn(
        "task", pmod(block_id, lit(n_tasks)).cast("int")
    ).repartitionById(n_tasks, "task")


def repartition_packed(
    df: DataFrame, block_id: Column, n_tasks: int, sort_col: str
) -> DataFrame:
    """Like :func:`repartition_round_robin`, but shuffle many small rows in bulk as serialized ``chunk`` values.

    Each chunk is sorted by ``sort_col`` to improve compression. Read the chunks with :func:`unpack_chunks`.
    """
    n_tasks = min(n_tasks, _MAX_TASKS)

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, _SHUFFLE_CHUNK_BYTES):
            table = table.combine_chunks().sort_by(
                [("_task", "ascending"), (sort_col, "ascending")]
            )
            task_ids, starts = np.unique(flatten(table["_task"]), return_index=True)
            slices = (
                table[start:stop].drop_columns("_task")
                for start, stop in pairwise([*starts, len(table)])
            )
            yield pa.record_batch(
                {"task": task_ids, "chunk": list(map(packed, slices))}
            )

    assigned_df = df.withColumn("_task", pmod(block_id, lit(n_tasks)).cast("int"))
    return (
        assigned_df.mapInArrow(pack_chunks, "task int, chunk binary")
        .repartitionById(n_tasks, "task")
        .drop("task")
    )


def unpack_chunks(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """Deserialize this partition's :func:`repartition_packed` chunks into one table, or return None if it has none."""
    tables = [unpacked(chunk) for batch in batches for chunk in batch["chunk"]]
    return pa.concat_tables(tables) if tables else None


def group_by_block(
    df: DataFrame, block_cols: Sequence[str], n_tasks: int
) -> GroupedData:
    """Group by the block id columns, distributing the blocks evenly across partitions."""
    return repartition_round_robin(df, sum(map(col, block_cols)), n_tasks).groupBy(
        "task", *block_cols
    )


def iter_key_groups(
    batches: Iterator[pa.RecordBatch], *key_cols: str
) -> Iterator[pa.Table]:
    """Yield one table for each run of consecutive rows with the same values in ``key_cols``."""

    def iter_keyed_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([flatten(batch[name]) for name in key_cols])
            boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield keys[start].tolist(), batch[start:stop]

    for _, group in groupby(iter_keyed_slices(), key=itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in group])


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine batches into tables, yielding each table as soon as it reaches ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def packed(columns: pa.Table | dict) -> bytes:
    """Serialize a table to zstd-compressed Arrow IPC bytes."""
    table = pa.table(columns)
    stream = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(stream, table.schema, options=options) as writer:
        writer.write_table(table)
    return stream.getvalue().to_pybytes()


def unpacked(value: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table serialized by :func:`packed`."""
    return pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def distinct_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows within each batch."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def flatten(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the values of a scalar or list column as a flat NumPy array."""
    return (
        pc.list_flatten(column) if pa.types.is_list(column.type) else column
    ).to_numpy(zero_copy_only=False)


def list_sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the number of values in each row: 0 for a null list, and always 1 for a scalar column."""
    if not pa.types.is_list(column.type):
        return np.ones(len(column), int)
    return flatten(pc.list_value_length(column).fill_null(0))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix with one row per list."""
    return flatten(column).astype(np.float64).reshape(len(column), -1)


def as_lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build a list column by splitting ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def find_positions(
    unique_values: np.ndarray, search_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in ``unique_values`` of the matched ``search_values``, and a mask of which ones matched."""
    positions = flatten(
        pc.index_in(search_values, pa.array(unique_values)).fill_null(-1)
    )
    return positions[positions >= 0].astype(int), positions >= 0


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
