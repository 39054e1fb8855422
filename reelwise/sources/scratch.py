"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of any executor, cuts the lineage of iterative jobs, and gives the optimiser a
measured size where it would otherwise have to guess.
"""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Use small row groups so that a reader holds only a few packed values in memory at a time.
_PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 1 << 23,
}

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_active_writers: Counter[SparkSession] = Counter()
_active_writers_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = _get_temp_dir().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


@functools.cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="reelwise-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path."""
    parent = (
        _scoped_scratch_dir.get()
        or f"{get_scratch_root(spark)}/reelwise-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to scratch storage and read it back, using ``spark`` if given or else its own session."""
    spark = spark or frame.sparkSession
    path = new_scratch_path(spark, "table")
    with _enable_shuffle_cleanup(frame.sparkSession):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def materialize_packed(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but tuned for a few large values that are already compressed."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "packed")
    with _enable_shuffle_cleanup(spark):
        frame.write.options(**_PACKED_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a write finishes, rather than on driver garbage collection.

    An explicit session setting is left unchanged. Otherwise the last concurrent writer to finish unsets the config.
    """
    with _active_writers_lock:
        if (
            manages_conf := spark in _active_writers
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        ):
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
            _active_writers[spark] += 1
    try:
        yield
    finally:
        with _active_writers_lock:
            if manages_conf:
                _active_writers[spark] -= 1
                if not _active_writers[spark]:
                    del _active_writers[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame``, preserving its partitions. A table scan would split and coalesce them."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def passing_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialise frequently read packed numeric data as an uncompressed temporary table, deleted on exit."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "passing")
    fs, hadoop_path = files.resolve_filesystem(spark, path)
    try:
        frame.write.option("parquet.enable.dictionary", False).parquet(
            path, compression="none"
        )
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables created in this context to a dedicated directory, and delete it on exit.

    Any data needed afterwards must be written elsewhere before the context exits.
    """
    scope_dir = new_scratch_path(spark, "scope")
    fs, hadoop_path = files.resolve_filesystem(spark, scope_dir)
    fs.mkdirs(hadoop_path)
    token = _scoped_scratch_dir.set(scope_dir)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        fs.delete(hadoop_path, True)
