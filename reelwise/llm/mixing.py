"""Interleave sources by target weight, keeping each source less than one block away from its target share.

A distributed sort numbers each source's blocks, and a join with the Pfair schedule assigns their slots. Per-source data
stays in DataFrames regardless of the number of sources. The scheduler only needs a few statistics per *tier* (a group
of equally weighted sources), and the tempered weights of ``n`` documents form fewer than ``sqrt(2 * n)`` tiers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    bround,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from reelwise.llm.frames import (
    unpack_rows,
    write_intermediate,
    store_with_row_ids,
    pack_row,
)
from reelwise.llm.pfair import PfairScheduler, build_schedule
from reelwise.operators.joins import join_lookup

_ROW_KEY = ["name", "draw", "copy"]


@dataclass(frozen=True)
class Mixture:
    """Relative target weights, given as a mapping or as a DataFrame with one ``weight`` per ``source``.

    The key ``None`` refers to the null source. ``other`` is the combined weight of all unlisted sources.
    """

    weights: Mapping[str | None, float] | DataFrame
    other: float = 0

    def __post_init__(self) -> None:
        _validate_weights(
            [self.other]
            if isinstance(self.weights, DataFrame)
            else [*self.weights.values(), self.other]
        )


def build_tempered_mixture(
    docs: DataFrame, exponent: float = 0.5, source_col: str = "source"
) -> Mixture:
    """Build a mixture that downweights large sources.

    A source whose document count ``n`` exceeds the mean ``m`` gets the weight ``m * (n / m) ** exponent``. Smaller
    sources are weighted by their count, so they are used in full and none ends the mixture early. Every source gets
    its own weight, however small it is.
    """
    counts = write_intermediate(
        docs.groupBy(col(source_col).cast("string").alias("source")).agg(
            count("*").alias("n")
        )
    )
    mean = counts.agg(avg("n")).first()[0] or 1.0
    tempered_weight = bround(mean * F.pow(col("n") / mean, exponent))
    return Mixture(
        counts.select(
            "source", least("n", tempered_weight).cast("bigint").alias("weight")
        )
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    block_rows: int = 1,
    epochs: int = 1,
    seed: int = 42,
    source_col: str = "source",
    range_slots: int = 100_000,
) -> DataFrame:
    """Add ``block``, ``epoch``, ``target_share``, ``release``, ``deadline`` and ``slot`` columns to each document.

    Each source's documents are shuffled by a hash of ``doc_id`` and split into blocks of ``block_rows``; the last block
    may be partial. The mixture ends at the first slot whose source is exhausted after ``epochs`` passes. Every input
    row is returned, with a null ``slot`` if it is not scheduled, plus one copy for each later epoch that schedules it.

    The weights of sources with no documents are ignored. Shares are exact at any scale. ``range_slots`` is the number
    of slots a task schedules at once and does not affect the result. Deadline ties go to the source listed first; a
    weights DataFrame is treated as ordered by weight descending, then by name with nulls last. Rows of a source with
    duplicate or null IDs are treated as separate documents, in input order. Document text is never inspected. ``docs``
    must be deterministic because it is scanned more than once.
    """
    if min(block_rows, epochs, range_slots) < 1:
        raise ValueError("block_rows, epochs and range_slots must be at least 1")
    spark = docs.sparkSession
    source_tiers, weights = _build_tiers(spark, mixture)
    rows, keys = _assign_row_keys(docs, seed, source_col)
    ranked = _with_global_rank(
        _assign_lanes(keys, source_tiers, len(weights) - 1),
        "tier",
        "lane",
        "draw",
        "name",
        "copy",
    )
    n_blocks = expr(f"(count(*) + {block_rows - 1}) div {block_rows} AS n_blocks")
    lanes = _with_global_rank(
        ranked.groupBy("tier", "lane").agg(F.min("rank").alias("first_row"), n_blocks),
        "first_row",
    )

    first_lanes, n_lanes, max_turns = _compute_tier_stats(lanes, len(weights), epochs)
    scheduler = PfairScheduler(_to_integer_weights(weights), n_lanes)
    tiers = _create_broadcast_df(
        spark, tier=range(len(weights)), first_lane=first_lanes, n_lanes=n_lanes
    )
    lane_lookup = lanes.join(tiers, "tier").withColumn(
        "member", col("rank") - col("first_lane")
    )
    with_lanes = join_lookup(
        ranked,
        write_intermediate(
            lane_lookup.select("lane", "member", "n_lanes", "first_row", "n_blocks")
        ),
        "lane",
    )

    with_epochs = with_lanes.withColumn(
        "epoch", explode(sequence(lit(0), lit(epochs - 1)))
    )
    with_blocks = with_epochs.withColumn(
        "block", expr(f"epoch * n_blocks + (rank - first_row) div {block_rows}")
    )
    with_turns = with_blocks.withColumn("turn", expr("block * n_lanes + member"))
    with_slots = with_turns.join(
        build_schedule(spark, scheduler, max_turns, range_slots),
        ["tier", "turn"],
        "left",
    )
    with_params = with_slots.filter("epoch = 0 OR slot IS NOT NULL").withColumn(
        "terms", _scheduling_params(scheduler, "tier", "turn")
    )
    assignments = write_intermediate(
        with_params.select(*_ROW_KEY, "block", "epoch", "terms.*", "slot")
    )
    return unpack_rows(
        rows.join(assignments, _ROW_KEY),
        {name: col(name) for name in assignments.drop(*_ROW_KEY).columns},
    )


def schedule_pfair_period(block_counts: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one period, scheduled earliest deadline first, given its blocks per period."""
    scheduler = PfairScheduler(block_counts, [1] * len(block_counts))
    slots = [[] for _ in block_counts]
    for source, _, slot in scheduler.run([0] * len(block_counts), 0, scheduler.period):
        slots[source].append(slot)
    return slots


def _validate_weights(weights: Iterable[float | None]) -> None:
    if not all(weight is not None and 0 <= weight < math.inf for weight in weights):
        raise ValueError("A mixture's weights must be finite and not negative")


def _to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale the weights to integers, preserving the exact ratios of their decimal representations."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    return [int(weight * scale) for weight in exact_weights]


def _scheduling_params(
    scheduler: PfairScheduler, tier_col: str, turn_col: str
) -> Column:
    """Return a struct column with each turn's ``target_share``, ``release`` and ``deadline``.

    A time is null if the weight is zero or the value would overflow a 64-bit integer.
    """

    def compute_params(tiers: pa.Array, turns: pa.Array) -> pa.Array:
        pairs = list(zip(tiers.to_pylist(), turns.to_pylist()))
        fields = [
            pa.array(
                [
                    scheduler.weights[tier] / max(scheduler.period, 1)
                    for tier, _ in pairs
                ],
                pa.float64(),
            )
        ]
        for time_fn in (scheduler.release, scheduler.deadline):
            times = (
                time_fn(tier, turn) if scheduler.weights[tier] else math.inf
                for tier, turn in pairs
            )
            fields.append(
                pa.array([time if time < 2**63 else None for time in times], pa.int64())
            )
        return pa.StructArray.from_arrays(
            fields, ["target_share", "release", "deadline"]
        )

    # Use a UDF because products of exact weights can exceed the precision of every Spark numeric type.
    return arrow_udf(
        compute_params, "target_share double, release bigint, deadline bigint"
    )(tier_col, turn_col)


def _source_sort_key(source_col: str) -> Column:
    """Return a non-null, non-empty key that sorts by source name, with the null source last."""
    return coalesce(concat(lit("0"), col(source_col).cast("string")), lit("1")).alias(
        "name"
    )


def _assign_row_keys(
    docs: DataFrame, seed: int, source_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each row a unique key and return ``(keyed rows, keys only)``.

    Full rows are materialized only when their source and ID are duplicated.
    """
    key_cols = ["name", "draw"]
    rows = docs.select(
        _source_sort_key(source_col),
        xxhash64(lit(seed), "doc_id").alias("draw"),
        pack_row(),
    )
    counts = write_intermediate(rows.groupBy(key_cols).count())
    duplicate_keys = write_intermediate(counts.filter("count > 1").select(key_cols))
    duplicate_rows = write_intermediate(
        rows.withColumn("copy", monotonically_increasing_id()).join(
            duplicate_keys, key_cols, "left_semi"
        )
    )
    unique_rows = rows.join(duplicate_keys, key_cols, "left_anti").withColumn(
        "copy", lit(0)
    )
    unique_keys = counts.filter("count = 1").select(*key_cols, lit(0).alias("copy"))
    return unique_rows.unionByName(duplicate_rows), unique_keys.unionByName(
        duplicate_rows.select(_ROW_KEY)
    )


def _build_tiers(
    spark: SparkSession, mixture: Mixture
) -> tuple[DataFrame, list[float]]:
    """Return a ``name`` to ``tier`` lookup table and each tier's weight. The last tier is for unlisted sources."""
    if isinstance(mixture.weights, DataFrame):
        weights_df = write_intermediate(
            mixture.weights.select(_source_sort_key("source"), "weight")
        )
        weights = [
            weight for (weight,) in weights_df.select("weight").distinct().collect()
        ]
        _validate_weights(weights)
        if not weights_df.groupBy("name").count().filter("count > 1").isEmpty():
            raise ValueError("A mixture must name each source only once")
        weights.sort(reverse=True)
        schema = f"tier bigint, weight {dict(weights_df.dtypes)['weight']}"
        tiers = spark.createDataFrame(
            pa.table({"tier": range(len(weights)), "weight": weights}), schema
        )
        source_tiers = weights_df.join(broadcast(tiers), "weight")
    else:
        weights = [*mixture.weights.values()]
        columns = {
            "source": pa.array([*mixture.weights], pa.string()),
            "tier": pa.array(range(len(weights)), pa.int64()),
        }
        source_tiers = spark.createDataFrame(pa.table(columns)).select(
            _source_sort_key("source"), "tier"
        )
    return write_intermediate(source_tiers.select("name", "tier")), [
        *weights,
        mixture.other,
    ]


def _assign_lanes(
    keys: DataFrame, source_tiers: DataFrame, other_tier: int
) -> DataFrame:
    """Add ``tier`` and ``lane`` (scheduling queue). Each listed source has its own lane; the rest share lane ``""``."""
    lane = when(col("tier").isNotNull(), col("name")).otherwise("")
    tier = coalesce("tier", lit(other_tier))
    return join_lookup(keys, source_tiers, "name", "left").withColumns(
        {"lane": lane, "tier": tier}
    )


def _compute_tier_stats(
    lanes: DataFrame, n_tiers: int, epochs: int
) -> tuple[list[int], list[int], list[int]]:
    """Return each tier's first lane rank, lane count, and number of turns before one of its lanes is exhausted."""
    first_lanes, n_lanes, max_turns = ([0] * n_tiers for _ in range(3))
    tier_stats = lanes.groupBy("tier").agg(
        F.min("rank"), count("*"), F.min(struct("n_blocks", "rank"))
    )
    for (
        tier,
        first_lane,
        lane_count,
        (min_blocks, shortest_lane),
    ) in tier_stats.collect():
        first_lanes[tier], n_lanes[tier] = first_lane, lane_count
        max_turns[tier] = min_blocks * epochs * lane_count + shortest_lane - first_lane
    return first_lanes, n_lanes, max_turns


def _with_global_rank(df: DataFrame, *keys: str) -> DataFrame:
    """Add a 0-based global ``rank`` ordered by ``keys``. Only partition sizes are collected to the driver."""
    sorted_df = store_with_row_ids(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    )
    with_partition_ids = sorted_df.withColumn("part", shiftright("row_id", 33))
    sizes = dict(sorted(with_partition_ids.groupBy("part").count().collect()))
    offsets = [
        rows_before - (partition_id << 33)
        for partition_id, rows_before in zip(
            sizes, accumulate(sizes.values(), initial=0)
        )
    ]
    with_offsets = with_partition_ids.join(
        _create_broadcast_df(df.sparkSession, part=[*sizes], shift=offsets), "part"
    )
    return with_offsets.select(
        *df.columns, (col("row_id") + col("shift")).alias("rank")
    )


def _create_broadcast_df(
    spark: SparkSession, **columns: Sequence[int | None]
) -> DataFrame:
    table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    return broadcast(spark.createDataFrame(table))
