"""A factor model stored as user and movie vector tables: filtering, normalizing external schemas, and prediction."""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NumericType

from reelwise.functions.numbers import hash_bucket
from reelwise.functions.vectors import unrolled_dot, is_finite_vector
from reelwise.limits import Limits
from reelwise.operators.arrays import as_matrix, repartition_packed, flatten
from reelwise.operators.joins import fits_broadcast, find_hot_keys, join_lookup
from reelwise.operators.lookups import map_blocks_with_lookup
from reelwise.settings import AlsParams

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Candidate names for the id and vector columns of an exported table, in order of preference.
ID_COLUMNS = ("userId", "movieId", "id", "userid", "movieid", "uid", "mid")
VECTOR_COLUMNS = ("features", "factors", "vectors", "vector", "embedding", "embeddings")

_SIDES = ("user", "movie")
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class FactorModel:
    """Two ``id, features`` tables with ``n_factors`` finite values per vector. Predictions are dot products."""

    users: DataFrame
    movies: DataFrame
    n_factors: int

    def for_users(self, ids_df: DataFrame) -> FactorModel:
        """Return the model restricted to users whose ``user_id`` appears in ``ids_df``."""
        return replace(self, users=_filter_vectors_by_id(self.users, ids_df, "user_id"))

    def for_movies(self, ids_df: DataFrame) -> FactorModel:
        """Return the model restricted to movies whose ``movie_id`` appears in ``ids_df``."""
        return replace(
            self, movies=_filter_vectors_by_id(self.movies, ids_df, "movie_id")
        )

    def both_sides(self) -> DataFrame:
        """Union both tables, adding a ``side`` column set to ``user`` or ``movie``."""
        users = self.users.select(lit("user").alias("side"), "*")
        return users.unionByName(self.movies.withColumn("side", lit("movie")))

    def predict(self, pairs: DataFrame, drop_cold: bool = False) -> DataFrame:
        """Add an unclipped ``prediction``. Pairs lacking either vector get null, or are dropped with ``drop_cold``."""
        # Join the broadcast side last so that no pair is shuffled with a vector attached.
        joined_df = pairs
        sides = sorted(
            zip(_SIDES, (self.users, self.movies)),
            key=lambda side: fits_broadcast(side[1]),
        )
        if not fits_broadcast(sides[-1][1]):
            return self._predict_in_blocks(pairs, drop_cold)
        for side, vectors in sides:
            lookup = vectors.select(
                col("id").alias(f"{side}_id"), col("features").alias(f"_{side}")
            )
            joined_df = join_lookup(
                joined_df,
                lookup,
                f"{side}_id",
                "inner" if drop_cold else "left",
                sample_from=pairs,
            )
        return joined_df.select(
            *pairs.columns,
            unrolled_dot("_user", "_movie", self.n_factors).alias("prediction"),
        )

    def _predict_in_blocks(self, pairs: DataFrame, drop_cold: bool) -> DataFrame:
        """Co-partition pairs and user vectors into blocks by user, then look up the movie vectors for each block.

        Vectors of hot users are replicated to every block, so their pairs can be partitioned by movie instead. If the
        movie is also hot, the pair is salted with its input partition id, which spreads even exact duplicates.
        """
        spark = pairs.sparkSession
        n_blocks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(pairs.count() / Limits.of(spark).task_rows),
        )
        is_hot_user, is_hot_movie = (
            col(key).isin(find_hot_keys(pairs, key)) for key in ("user_id", "movie_id")
        )
        user_block = hash_bucket(n_blocks, col("user_id").cast("bigint"))
        all_blocks = expr(f"sequence(0L, {n_blocks - 1})")
        unsalted_block = when(is_hot_user, hash_bucket(n_blocks, "movie_id")).otherwise(
            user_block
        )
        salted_block = hash_bucket(
            n_blocks, spark_partition_id(), "user_id", "movie_id"
        )
        assigned_pairs = pairs.withColumn(
            "_block",
            when(is_hot_user & is_hot_movie, salted_block).otherwise(unsalted_block),
        )

        users = self.users.selectExpr("id AS user_id", "features AS _features")
        users = users.withColumn(
            "_block",
            explode(when(is_hot_user, all_blocks).otherwise(array(user_block))),
        )
        # Arrow is slow to write long runs of null lists, so give the pairs an empty list instead.
        combined_df = assigned_pairs.withColumn("_features", array())
        combined_df = combined_df.unionByName(
            users.withColumnRenamed("user_id", "_owner"), allowMissingColumns=True
        )
        blocks = repartition_packed(combined_df, col("_block"), n_blocks, "user_id")
        movies = self.movies.selectExpr("id AS movie_id", "features")
        schema = f"{pairs.schema.toNullable().toDDL()}, prediction double"
        return map_blocks_with_lookup(
            blocks,
            movies,
            "movie_id",
            partial(_predict_block, drop_cold=drop_cold),
            schema,
        )


def filter_valid_vectors(
    vectors: DataFrame, n_factors: int = AlsParams.n_factors
) -> DataFrame:
    """Keep rows with a non-null id and exactly ``n_factors`` finite values."""
    return vectors.filter(
        isnotnull("id")
        & (array_size("features") == n_factors)
        & is_finite_vector("features")
    )


def normalize_vector_schema(df: DataFrame) -> DataFrame:
    """Convert an exported table to ``id, features``, matching columns by known name and falling back to data type."""
    id_index = _find_column(df, ID_COLUMNS, NumericType)
    vector_index = _find_column(df, VECTOR_COLUMNS, ArrayType)
    if id_index is None or vector_index is None:
        raise ValueError(
            f"Found no {'id' if id_index is None else 'vector'} column among {df.dtypes}"
        )
    renamed_df = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    return renamed_df.select(
        renamed_df[id_index].cast("bigint").alias("id"),
        renamed_df[vector_index].cast("array<float>").alias("features"),
    )


def _predict_block(block: pa.Table, movies: pa.Table, drop_cold: bool) -> pa.Table:
    """Add a ``prediction`` to each pair in the block. Rows with an ``_owner`` hold that user's ``_features``."""
    users = block.select(["_owner", "_features"]).filter(block["_owner"].is_valid())
    pairs = block.drop_columns(["_block", *users.column_names]).filter(
        block["_owner"].is_null()
    )
    joined = pairs.select(["user_id", "movie_id"]).append_column(
        "row", pa.array(np.arange(len(pairs)))
    )
    for side, ids in zip(_SIDES, (users["_owner"], movies["movie_id"])):
        key = f"{side}_id"
        lookup = pa.table({key: ids.cast(pa.int64()), side: np.arange(len(ids))})
        joined = joined.drop_columns(key).append_column(
            key, joined[key].cast(pa.int64())
        )
        joined = joined.join(
            lookup,
            key,
            join_type="inner" if drop_cold else "left outer",
            use_threads=False,
        )
    user_rows, movie_rows = (flatten(joined[side].fill_null(-1)) for side in _SIDES)
    is_cold = (user_rows < 0) | (movie_rows < 0)
    predictions = np.zeros(len(joined))
    if not is_cold.all():
        user_matrix = as_matrix(users["_features"])
        movie_matrix = as_matrix(movies["features"])
        warm_rows = np.flatnonzero(~is_cold)
        for batch in np.array_split(
            warm_rows, math.ceil(len(warm_rows) / _PAIR_BATCH_SIZE)
        ):
            # Sum one factor at a time, as unrolled_dot does, so both code paths round identically.
            predictions[batch] = reduce(
                np.add,
                (user_matrix[user_rows[batch]] * movie_matrix[movie_rows[batch]]).T,
            )
    return pairs.take(joined["row"]).append_column(
        "prediction", pa.array(predictions, mask=is_cold)
    )


def _filter_vectors_by_id(vectors: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    return vectors.join(
        ids_df.select(col(key).alias("id")).distinct(), "id", "left_semi"
    )


def _find_column(
    df: DataFrame, candidates: tuple[str, ...], data_type: type[DataType]
) -> int | None:
    by_name = [df.columns.index(name) for name in candidates if name in df.columns]
    by_type = [
        position
        for position, field in enumerate(df.schema)
        if isinstance(field.dataType, data_type)
    ]
    return next(iter(by_name + by_type), None)
