"""Helpers for starting streaming queries and committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelwise.operators.arrays import distinct_rows
from reelwise.sources.scratch import materialize, scratch_scope
from reelwise.sources.stored_table import StoredTable

# Late rows are never dropped, so state grows without bound. RocksDB keeps it off-heap, changelog checkpointing uploads
# only each batch's changes, and disabling row count tracking avoids an extra read per row.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchTransform = Callable[[DataFrame, StoredTable], DataFrame]


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer, paired with a function that reads its output.

    The checkpoint is stored in the job's directory, so building the same job on the same directory resumes it.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with an optional trigger, such as ``processingTime="1 minute"``.

        State store configs set on the session take precedence over the defaults.
        """
        conf = self.spark.conf
        missing_confs = {
            name: value
            for name, value in _STATE_STORE_DEFAULTS.items()
            if conf.get(name, None) is None
        }
        for name, value in missing_confs.items():
            conf.set(name, value)
        try:
            return (self.writer.trigger(**trigger) if trigger else self.writer).start()
        finally:
            for name in missing_confs:
                conf.unset(name)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the current result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def viewed_as(self, transform: Callable[[DataFrame], DataFrame]) -> StreamJob:
        """Return a copy of this job that applies ``transform`` to its output on read."""
        return replace(self, read=lambda: transform(self.read()))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. For use with :func:`commit_batches`.

    Previously seen rows are kept in Spark's state store, which is versioned by batch id. Rows are first deduplicated
    within each Arrow batch, so that a heavily duplicated row does not skew a single task.
    """
    return stream.mapInArrow(distinct_rows, stream.schema).dropDuplicates()


def append_to_files(stream: DataFrame, folder: str, *partition_by: str) -> StreamJob:
    """Append a stateless stream to Parquet files. The file sink's metadata log guarantees exactly-once output."""
    spark = stream.sparkSession
    path = f"{folder}/table"
    writer = stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{folder}/progress"
    )
    return StreamJob(
        spark,
        writer.partitionBy(*partition_by),
        lambda: spark.read.schema(stream.schema).parquet(path),
    )


def commit_batches(
    stream: DataFrame,
    folder: str,
    key: Sequence[str] = (),
    step: BatchTransform | None = None,
    schema: str | None = None,
    pre_aggregate: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamJob:
    """Commit each micro-batch to a stored table, as an upsert if ``key`` is given and as an append otherwise.

    ``step`` takes the batch and the current table and returns the rows to commit, which must match ``schema``. The
    batch is reduced by ``pre_aggregate`` and materialised before it is passed to ``step``. Commits are labelled with
    their batch id, so replaying a batch after a restart is idempotent.
    """
    spark = stream.sparkSession
    table = StoredTable(
        spark, f"{folder}/table", schema or stream.schema.toNullable().toDDL(), key
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if table.has(label):
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        elif step is None:
            table.commit(batch_df, label)
        else:
            with scratch_scope(spark):
                # Read back in the job's session, because adaptive query execution is disabled in the stream's session.
                table.commit(
                    step(materialize(pre_aggregate(batch_df), spark), table), label
                )

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/progress"
    )
    return StreamJob(spark, writer.foreachBatch(commit_batch), table.read)
