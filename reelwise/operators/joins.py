"""Skew-aware joins between a large fact table and a lookup table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from reelwise.functions.numbers import hash_bucket
from reelwise.functions.text import title_or_fallback
from reelwise.limits import Limits, get_compute_partition_count
from reelwise.sources.scratch import materialize

# Any key outside the 256 most frequent has under 0.4% of the rows; adaptive query execution handles that skew.
_MAX_HOT_KEYS = 256
_SALT_BUCKETS_PER_TASK = 8
_MAX_SALT_BUCKETS = 4096
_SAMPLED_ROWS_PER_HOT_KEY = 100


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def measured(lookup: DataFrame) -> DataFrame:
    """Materialize ``lookup`` to get accurate size statistics, unless it already fits the broadcast threshold.

    Spark's estimates ignore filters and aggregations, so a large estimate may be far off.
    """
    return lookup if fits_broadcast(lookup) else materialize(lookup)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run ``facts.join(lookup, key, how)``, handling skew in ``facts``. Supports inner, left, semi and anti joins.

    A lookup within the broadcast threshold is left for Spark to broadcast. Otherwise, hot keys are detected from a
    sample of the join key, their fact rows are salted and their lookup rows are replicated to every salt bucket.
    If ``facts`` is expensive to compute twice, pass a cheaper DataFrame with the same keys as ``sample_from``.
    """
    hot_keys = (
        []
        if fits_broadcast(lookup)
        else find_hot_keys(facts if sample_from is None else sample_from, key)
    )
    if not hot_keys:
        return facts.join(lookup, key, how)
    n_salt_buckets = min(
        _SALT_BUCKETS_PER_TASK * get_compute_partition_count(facts.sparkSession),
        _MAX_SALT_BUCKETS,
    )
    buckets_per_key = (
        when(col(key).isin(hot_keys), n_salt_buckets).otherwise(1).cast("bigint")
    )
    # Salting by input partition id spreads even exact duplicates and, unlike a random salt, is stable on task retry.
    id_cols = [name for name, dtype in facts.dtypes if dtype == "bigint"]
    salted_facts = facts.withColumn(
        "_lane", hash_bucket(buckets_per_key, spark_partition_id(), *id_cols)
    )
    replicated_lookup = lookup.withColumn(
        "_lane", explode(sequence(lit(0), buckets_per_key - 1))
    )
    return salted_facts.join(replicated_lookup, [key, "_lane"], how).drop("_lane")


def join_both_skewed(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two tables that may both be skewed. Hot keys of ``right`` are joined with the sides swapped."""
    hot_keys = find_hot_keys(right, key)
    if not hot_keys:
        return join_lookup(left, right, key)
    is_hot = col(key).isin(hot_keys)
    hot_joined_df = join_lookup(
        right.filter(is_hot), measured(left.filter(is_hot)), key
    )
    return join_lookup(left, right.filter(~is_hot), key).unionByName(hot_joined_df)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the most frequent non-null keys estimated, from a sample, to have too many rows for one task."""
    threshold = Limits.of(df.sparkSession).hot_key_rows
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts = df.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    hot_keys_df = counts.filter(col("count") >= threshold * fraction).orderBy(
        desc("count")
    )
    return [row[key] for row in hot_keys_df.take(_MAX_HOT_KEYS)]


def semi_join_keys(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Semi join ``df`` to a table of distinct keys. Uses a hash join, so tasks hold keys in memory and sort no rows."""
    lookup = keys_df if fits_broadcast(keys_df) else keys_df.hint("shuffle_hash")
    return join_lookup(df, lookup, key, "left_semi").select(df.columns)


def filter_by_keys(
    df: DataFrame, key: str, ids: DataFrame | Collection[int]
) -> DataFrame:
    """Keep rows whose ``key`` is in ``ids``, given as a collection or as a DataFrame with that column."""
    if isinstance(ids, DataFrame):
        return semi_join_keys(df, key, measured(ids.select(key).distinct()))
    return df.filter(col(key).isin(list(ids)))


def require_keys(
    df: DataFrame, key: str, ids: Collection[int], entity_name: str
) -> DataFrame:
    """Return the rows for a small set of ids. Raises ``LookupError`` naming ``entity_name`` if any id is missing."""
    matched_df = filter_by_keys(df, key, ids)
    missing_ids = set(ids) - {
        row[key] for row in matched_df.select(key).distinct().collect()
    }
    if missing_ids:
        raise LookupError(
            f"No {entity_name} for {key} {', '.join(map(str, sorted(missing_ids)))}"
        )
    return matched_df


def join_catalogue(
    df: DataFrame,
    catalogue: DataFrame,
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Append the columns of a catalogue with one row per movie. An inner join drops movies not in the catalogue.

    A catalogue too large to broadcast requires key sampling, so ``df`` is materialized unless ``sample_from`` is given.
    """
    if sample_from is None and not fits_broadcast(catalogue):
        df = materialize(df)
    catalogue_cols = [name for name in catalogue.columns if name != "movie_id"]
    return join_lookup(df, catalogue, "movie_id", how, sample_from).select(
        *df.columns, *catalogue_cols
    )


def attach_titles(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Append ``title``, falling back to an id-based label for movies missing from the catalogue."""
    titled_df = join_catalogue(df, catalogue.select("movie_id", "title"), "left")
    return titled_df.withColumn("title", title_or_fallback())
