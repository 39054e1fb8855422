"""Suffix ranking by distributed prefix doubling.

Each suffix has a ``position``, the ``length`` of the prefix compared so far, and a ``rank``. Two suffixes share a rank
if and only if those prefixes are equal. Each iteration restores the ranks to text order, pairs each rank with that of
the suffix ``offset`` bytes ahead, and sorts the pairs in Spark to rerank them. A suffix is finished once it is unique
or its prefix is long enough (Dementiev et al., "Better External Memory Suffix Array Construction", 2008).

A position holds the text block index in its high bits and the offset within the block in its low ``OFFSET_BITS`` bits.
Prefixes never cross block boundaries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    inline,
    shiftright,
)
from pyspark.sql.types import StructType

from reelwise.llm.frames import write_intermediate
from reelwise.operators.arrays import as_lists, flatten

OFFSET_BITS = 14
NO_RANK = -1
_BLOCKS_PER_GROUP_BITS = 8

ColumnArrays = dict[str, np.ndarray]


def double_prefixes(suffixes: DataFrame, min_length: int) -> DataFrame:
    """Double the prefixes of ranked suffixes until each is unique or at least ``min_length`` long.

    ``offset`` must point into the suffix's compared prefix and depend only on that prefix's content. Returns one row
    per block, with each column as an array ordered by position. ``rank`` is ``NO_RANK`` unless the suffix's prefix
    still has duplicates.
    """
    fields = [*suffixes.dtypes, ("later_rank", "bigint")]
    schema = ", ".join(
        ["n_pairs bigint", *(f"{name} array<{dtype}>" for name, dtype in fields)]
    )

    def group_by_block_range(df: DataFrame, position: Column) -> GroupedData:
        return df.withColumn(
            "group", shiftright(position, OFFSET_BITS + _BLOCKS_PER_GROUP_BITS)
        ).groupBy("group")

    def initialize_blocks(ranked: pa.Table) -> pa.Table:
        return _extend_prefixes(
            to_column_arrays(ranked.drop_columns("group")), min_length
        )

    def update_blocks(blocks: pa.Table, ranked: pa.Table) -> pa.Table:
        columns = to_column_arrays(blocks.drop_columns(["group", "n_pairs"]))
        columns["rank"][columns["later_rank"] != NO_RANK] = NO_RANK
        columns["rank"][
            np.searchsorted(columns["position"], flatten(ranked["position"]))
        ] = flatten(ranked["rank"])
        return _extend_prefixes(columns, min_length)

    blocks = write_intermediate(
        group_by_block_range(suffixes, col("position")).applyInArrow(
            initialize_blocks, schema
        )
    )
    while not (active_blocks := blocks.filter(col("n_pairs") > 0)).isEmpty():
        pairs = active_blocks.select(
            inline(arrays_zip("position", "rank", "later_rank"))
        )
        ranked = rerank(
            pairs.toDF("position", "own", "later").filter(col("later") != NO_RANK),
            ["own", "later"],
        )
        cogrouped = group_by_block_range(blocks, col("position")[0]).cogroup(
            group_by_block_range(ranked, col("position"))
        )
        blocks = write_intermediate(cogrouped.applyInArrow(update_blocks, schema))
    return blocks.select(suffixes.columns)


def to_column_arrays(suffixes: pa.Table | pa.RecordBatch) -> ColumnArrays:
    """Convert suffixes, given as scalar or list columns, to flat NumPy arrays sorted by position."""
    order = np.argsort(flatten(suffixes["position"]), kind="stable")
    return {name: flatten(suffixes[name])[order] for name in suffixes.column_names}


def rerank(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort rows by their 64-bit keys, drop rows with unique keys, and replace the keys with ``rank``.

    The rank is the minimum position among rows with the same keys. Position is part of the sort key, so a run of equal
    keys can span many partitions. The first and last row of each partition are collected to merge those runs.
    """
    schema = (
        StructType([*df.schema.toNullable()])
        .add("rank", "long")
        .add("is_repeated", "boolean")
    )
    sorted_df = df.repartitionByRange(*keys, "position").sortWithinPartitions(
        *keys, "position"
    )
    ranked = write_intermediate(
        sorted_df.mapInArrow(
            lambda batches: _rank_sorted_partition(batches, keys), schema
        )
    )
    boundary_ranks = defaultdict(set)
    for rank, *key_values in (
        ranked.filter(col(keys[0]).isNotNull()).select("rank", *keys).collect()
    ):
        boundary_ranks[tuple(key_values)].add(rank)
    merged_ranks = {
        rank: min(ranks)
        for ranks in boundary_ranks.values()
        if len(ranks) > 1
        for rank in ranks
    }
    # Add a sentinel: Spark would optimize away a join to an empty table, making the plan depend on partition bounds.
    merged_ranks[NO_RANK] = NO_RANK
    rank_lookup = pa.table(
        {
            "rank": pa.array(merged_ranks, pa.int64()),
            "whole": pa.array(merged_ranks.values(), pa.int64()),
        }
    )
    joined = ranked.join(
        broadcast(df.sparkSession.createDataFrame(rank_lookup)), "rank", "left"
    )
    duplicates = joined.filter(col("is_repeated") | col("whole").isNotNull())
    return duplicates.withColumn("rank", coalesce("whole", "rank")).drop(
        *keys, "is_repeated", "whole"
    )


def _extend_prefixes(columns: ColumnArrays, min_length: int) -> pa.Table:
    """Extend each prefix shorter than ``min_length`` with the prefix of the suffix ``offset`` bytes ahead.

    If that suffix is unique or missing, the result is marked ``NO_RANK``.
    """
    position, rank, length, offset = (
        columns[name] for name in ("position", "rank", "length", "offset")
    )
    later_idx = np.searchsorted(position, position + offset).clip(max=len(position) - 1)
    is_short = length < min_length
    is_paired = (
        is_short
        & (rank != NO_RANK)
        & (position[later_idx] == position + offset)
        & (rank[later_idx] != NO_RANK)
    )
    columns = columns | {
        "rank": np.where(is_short & ~is_paired, NO_RANK, rank),
        "later_rank": np.where(is_paired, rank[later_idx], NO_RANK),
        "length": np.where(is_paired, offset + length[later_idx], length),
        "offset": np.where(is_paired, offset + offset[later_idx], offset),
    }
    _, block_starts, block_sizes = np.unique(
        position >> OFFSET_BITS, return_index=True, return_counts=True
    )
    list_columns = {
        name: as_lists(values, block_sizes) for name, values in columns.items()
    }
    return pa.table(
        {
            "n_pairs": np.add.reduceat(is_paired, block_starts, dtype=np.int64),
            **list_columns,
        }
    )


def _rank_sorted_partition(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rank a sorted partition and yield its rows with duplicate keys, plus its first and last row.

    Keys are set to null in all but those two boundary rows.
    """
    pending_row, is_first = None, True
    for batch in filter(len, batches):
        columns = dict(
            zip(batch.column_names, map(flatten, batch.columns)),
            rank=flatten(batch["position"]),
        )
        if pending_row is not None:
            columns = {
                name: np.append(flatten(pending_row[name]), values)
                for name, values in columns.items()
            }
        is_run_start = np.append(
            True, np.logical_or.reduce([np.diff(columns[key]) != 0 for key in keys])
        )
        columns["rank"] = columns["rank"][is_run_start][np.cumsum(is_run_start) - 1]
        columns["is_repeated"] = (columns["rank"] != columns["position"]) | np.append(
            ~is_run_start[1:], False
        )
        keyed_batch = pa.record_batch(columns)
        # The last row may have a duplicate in the next batch, so carry it over with its rank.
        interior_rows, pending_row = (
            pa.record_batch(
                columns | dict.fromkeys(keys, pa.nulls(len(keyed_batch), pa.int64()))
            )[:-1],
            keyed_batch[-1:],
        )
        if is_first and len(interior_rows):
            yield keyed_batch[:1]
            interior_rows, is_first = interior_rows[1:], False
        yield interior_rows.filter(interior_rows["is_repeated"])
    if pending_row is not None:
        yield pending_row
