"""Parquet table I/O. The table ``name`` is stored as the file or directory ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources import files


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table. Raises ``FileNotFoundError`` if it is missing."""
    return spark.read.parquet(
        files.require_path(spark, table_path(folder, name), f"table '{name}'")
    )


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new table and read it back. Raises ``FileExistsError`` rather than overwriting an existing table."""
    path = table_path(folder, name)
    if files.exists(df.sparkSession, path):
        raise FileExistsError(f"{path} already exists; choose a new output folder")
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream. Files added later are picked up as new rows."""
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    # The file source rejects a path to a single file, but accepts a glob that matches a file or a directory.
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        table_path(folder, f"{{{name}}}")
    )
