"""Top-k per group, global top-n and row numbering, without shuffling a large group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
)

from reelwise.functions.numbers import score_sort_key
from reelwise.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``pos``.

    Spark applies the limit map-side before the shuffle, so each map task sends at most ``k`` rows of a skewed group.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("pos", position).filter(col("pos") <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, group_cols, order_by, 1).drop("pos")


def score_desc_order(score_col: str, tie_breaker: str) -> SortOrder:
    """Return the standard order for scored results: score at six decimals descending, then id ascending."""
    return [score_sort_key(score_col).desc(), tie_breaker]


def top_n_overall(df: DataFrame, ascending_cols: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order, ranked from 1 in ``pos``. Only those rows end up in one task."""
    keyed_row = struct(struct(*ascending_cols), struct(*df.columns).alias("row"))
    top_n_df = (
        df.orderBy(*ascending_cols)
        .limit(n)
        .agg(sort_array(collect_list(keyed_row))["row"].alias("rows"))
    )
    return top_n_df.select(posexplode("rows")).select(
        "col.*", (col("pos") + 1).alias("pos")
    )


def with_global_aggregate(
    summary: DataFrame, output_col: str, aggregate: Column
) -> DataFrame:
    """Add an aggregate over all rows to each row. Intended only for summaries with a small, fixed number of rows."""
    aggregated_df = summary.agg(
        collect_list(struct(*summary.columns)).alias("rows"),
        aggregate.alias(output_col),
    )
    return aggregated_df.select(inline("rows"), output_col)


def with_share(summary: DataFrame, count_col: str) -> DataFrame:
    """Add each row's ``share`` of the column total. Intended only for summaries with a small, fixed number of rows."""
    return with_global_aggregate(summary, "share", F.sum(count_col)).withColumn(
        "share", col(count_col) / col("share")
    )


def assign_sorted_blocks(
    df: DataFrame, order_by: SortOrder, block_size: int, output_col: str
) -> DataFrame:
    """Sort all rows and split them into blocks of ``block_size``, with the 0-based block id in ``output_col``.

    The sort is range-partitioned, and only one row count per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_row", monotonically_increasing_id())
    )
    partition_id = shiftright("_row", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = from_json(lit(str(list(offsets))), "array<bigint>")[partition_id]
    row_number = partition_offset + col("_row").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(output_col, floor(row_number / block_size)).drop("_row")
