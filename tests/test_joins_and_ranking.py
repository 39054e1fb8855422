import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from reelwise.operators.joins import (
    filter_by_keys,
    find_hot_keys,
    join_both_skewed,
    join_lookup,
    require_keys,
)
from reelwise.operators.ranking import assign_sorted_blocks, top_k_per_group
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: half the rows are duplicates with key 0; the rest have about 300 keys or a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") > 10, col("id") % 600)
    return spark.range(3000, numPartitions=4).select(key.cast("long").alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, no_broadcast, how):
    lookup_df = spark.range(400).select((col("id") % 200).alias("key"), "id")
    assert_same_rows(
        collect_rows(join_lookup(facts, lookup_df, "key", how)),
        collect_rows(facts.join(lookup_df, "key", how)),
    )


def test_hot_key_is_spread_across_partitions(spark, facts, no_broadcast, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert find_hot_keys(facts, "key") == [0]
    joined_df = join_lookup(facts, spark.range(600).toDF("key"), "key").select(
        "key", spark_partition_id()
    )
    assert (
        len({partition_id for key, partition_id in collect_rows(joined_df) if key == 0})
        > 1
    )


def test_filter_by_keys_accepts_list_or_dataframe(spark, facts):
    keys_df = spark.createDataFrame([(13,), (13,), (None,), (15,)], "key long")
    assert (
        filter_by_keys(facts, "key", [13, 15]).count()
        == filter_by_keys(facts, "key", keys_df).count()
        == 10
    )


def test_require_keys_raises_on_missing_keys(facts):
    assert require_keys(facts, "key", [13], "fact").count() == 5
    with pytest.raises(LookupError, match="No fact for key 2, 4"):
        require_keys(facts, "key", [4, 13, 2], "fact")


def test_join_handles_skew_on_both_sides(spark, facts, no_broadcast):
    right_df = spark.range(400).select(
        when(col("id") < 100, col("id")).otherwise(13).alias("key"), "id"
    )
    assert_same_rows(
        collect_rows(join_both_skewed(facts, right_df, "key")),
        collect_rows(facts.join(right_df, "key")),
    )


def test_top_k_per_group_limits_before_shuffle(facts, capsys):
    top_k_per_group(facts, ["key"], ["key"], 3).explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]


def test_sorted_blocks_span_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    blocks_df = assign_sorted_blocks(
        spark.range(1000, numPartitions=3), [desc("id")], 64, "run"
    )
    assert sorted(collect_rows(blocks_df)) == [
        (n, (999 - n) // 64) for n in range(1000)
    ]
