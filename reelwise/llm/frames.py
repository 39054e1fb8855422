"""DataFrame helpers for document operators: text columns, batched UDFs, row IDs and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)

from reelwise.sources.scratch import new_scratch_path, scratch_scope

SLICE_SIZE = 1 << 20
_ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_of(column: str | Column) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def iter_slices(column: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive row slices of about ``slice_size`` text bytes or list elements. Rows are never split."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    lengths = lengths.fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // slice_size)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(column)])
    )


def make_batched_udf(
    func: Callable[..., pa.Array], return_type: str, slice_size: int = SLICE_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of its inputs, sized by the first input column."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(c[rows] for c in columns))
                for rows in iter_slices(columns[0], slice_size)
            ]
        )

    limit_arrow_batches(SparkSession.active())
    # Mark the UDF nondeterministic, or a filter on its result would make the optimiser evaluate it twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def append_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns."""
    tmp_col = _unused_column_name(df.columns)
    tmp_df = df.withColumn(tmp_col, struct_col)
    return tmp_df.withColumns(
        {field: col(tmp_col)[field] for field in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's working columns."""
    return struct("*").alias("row")


def unpack_rows(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the columns packed by ``pack_row`` and append the ``results`` columns."""
    tmp_col = _unused_column_name([*df.schema["row"].dataType.names, *results])
    tmp_df = df.select(
        "row.*",
        struct(*(value.alias(key) for key, value in results.items())).alias(tmp_col),
    )
    return tmp_df.withColumns({key: col(tmp_col)[key] for key in results}).drop(tmp_col)


def write_intermediate(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write an intermediate table to shared storage and read it back, letting Spark free upstream shuffle files."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def compute_and_store(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``compute``, then delete the intermediate tables it wrote."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return write_intermediate(compute(), path)


def store_with_row_ids(df: DataFrame) -> DataFrame:
    """Append a ``row_id`` that is unique even for duplicate rows, materialised so task retries cannot change it."""
    return write_intermediate(df.withColumn("row_id", monotonically_increasing_id()))


def _unused_column_name(existing_names: list[str]) -> str:
    return next(name for n in count() if (name := f"_{n}") not in existing_names)
