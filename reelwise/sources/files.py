"""Small-file I/O and directory listing on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path`` if it exists, otherwise raise ``FileNotFoundError`` naming the missing input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Missing {what}: nothing found at {path}")
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if it already exists."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    fs.create(hadoop_path, False).close()


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, content: Any, replace: bool = False
) -> None:
    """Write JSON to a hidden temporary file and rename it, so that readers never see a partial write.

    Fails if ``path`` already exists, unless ``replace`` is set.
    """
    fs, hadoop_path = resolve_filesystem(spark, path)
    temp_path = f"{hadoop_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    stream = fs.create(resolve_filesystem(spark, temp_path)[1], False)
    try:
        stream.write(
            bytearray(json.dumps(content, indent=2, ensure_ascii=False), "utf-8")
        )
    finally:
        stream.close()
    _rename(spark, temp_path, path, replace)


def record_or_verify_inputs(
    spark: SparkSession, path: str, inputs: dict, what_else: str
) -> None:
    """Record the inputs of a resumable job. Raises ``ValueError`` if a previous run recorded different inputs."""
    if not exists(spark, path):
        write_json(spark, path, inputs)
    elif read_json(spark, path) != json.loads(json.dumps(inputs)):
        raise ValueError(f"{path} belongs to {what_else}")


def write_if_absent(
    spark: SparkSession, folder: str, write: Callable[[str], object]
) -> str:
    """If ``folder`` does not exist, call ``write`` on a temporary path and rename that to ``folder`` on success."""
    if not exists(spark, folder):
        parent, _, name = folder.rpartition("/")
        temp_path = f"{parent}/draft-{uuid.uuid4().hex}-{name}"
        write(temp_path)
        _rename(spark, temp_path, folder)
    return folder


def _rename(spark: SparkSession, draft: str, path: str, replace: bool = False) -> None:
    (fs, source), (_, target), hadoop = (
        resolve_filesystem(spark, draft),
        resolve_filesystem(spark, path),
        spark._jvm.org.apache.hadoop.fs,
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = (
        hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
    )
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        source, target, options
    )
