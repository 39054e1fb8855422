"""Size thresholds for selecting execution strategies. They never affect a model or an exact result."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.reelwise."


@dataclass(frozen=True)
class Limits:
    """Size limits for broadcasts and individual tasks. Override a field with ``--conf spark.reelwise.<field>=N``.

    Attributes:
        broadcast_entries: maximum total elements in a broadcast set of candidate vectors.
        scan_vectors: term vector count up to which a full scan is cheaper than deduplicating first.
        head_vectors: minimum number of dense vectors each seed is scored against before the index is used.
        cone_cell_vectors: candidates per cell of the dense vector index.
        term_cell_vectors: candidates per cell of the term vector index.
        lane_vectors: seed vectors that one task scores against a cell.
        block_vectors: rating vectors per block in a nearest-neighbour search.
        tile_entries: vector elements a neighbour-search task holds in memory; larger tiles are split by dimension.
        block_votes: score contributions that one task aggregates into its users' recommendation lists.
        task_rows: ratings per task for prediction or deduplication.
        hot_key_rows: row count at which a join key is treated as skewed and spread across several tasks.
        solver_block_rows: ratings per task in the least-squares solver.
        als_block_rows: ratings per MLlib ALS block above which a warning names the setting to change.
        small_fit_mb: ratings size in megabytes, at 24 bytes per rating, up to which training shuffles its vectors.
        fit_block_rows: ratings per task for larger training sets, whose vectors are written to storage instead.
    """

    broadcast_entries: int = 2_000_000
    scan_vectors: int = 20_000
    head_vectors: int = 4096
    cone_cell_vectors: int = 32_768
    term_cell_vectors: int = 2048
    lane_vectors: int = 20_000
    block_vectors: int = 4096
    tile_entries: int = 4_000_000
    block_votes: int = 8_000_000
    task_rows: int = 2_000_000
    hot_key_rows: int = 100_000
    solver_block_rows: int = 500_000
    als_block_rows: int = 10_000_000
    small_fit_mb: int = 48
    fit_block_rows: int = 5_000_000

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        """Read the limits from the session's Spark configuration, falling back to the defaults."""
        return cls(
            *(
                int(spark.conf.get(CONF_PREFIX + field.name, str(field.default)))
                for field in fields(cls)
            )
        )


def get_compute_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, which adaptive query execution would size by bytes alone."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
