"""A Parquet table that supports atomic appends and upserts from merges and streams without rewriting existing files."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from reelwise.functions.numbers import hash_bucket
from reelwise.limits import get_compute_partition_count
from reelwise.sources import files

# Compaction commit labels: a snapshot supersedes all earlier commits, a digest only the most recent ones.
_SNAPSHOT = "snapshot"
_DIGEST = "digest"
_MAX_LIVE_COMMITS = 16
_BUCKET = "key_bucket"


class _CommitLog:
    """Log of completed commits, each named ``<sequence>-<live commits retained>-<buckets>-<random id>-<label>``."""

    def __init__(self, commits: Iterable[str], n_buckets: int) -> None:
        self.all: list[str] = []
        self.live: list[str] = []
        self.labels: set[str] = set()
        self.n_buckets = n_buckets
        for commit in commits:
            self.add(commit)

    def add(self, commit: str) -> None:
        _, n_kept, n_buckets, _, label = commit.split("-", 4)
        self.all.append(commit)
        self.labels.add(label)
        self.live[int(n_kept) :], self.n_buckets = [commit], int(n_buckets)

    def new_name(self, n_kept: int, label: str) -> str:
        return f"{len(self.all):09d}-{n_kept}-{self.n_buckets}-{uuid.uuid4().hex[:12]}-{label}"


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table stored as a directory of numbered commits. The writer loads the commit log only once.

    A commit is a Parquet directory that becomes visible only once its empty marker file exists, so an interrupted job
    leaves the table unchanged. With a ``key``, a commit's rows are upserted; without one they are appended. Keyed
    commits are hash-partitioned by key, with the bucket count fixed to the session's shuffle partition count at the
    first commit. Nothing is ever deleted: superseded directories are left to the storage system's retention policy.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()

    @cached_property
    def columns(self) -> list[str]:
        return self._fields.names

    def is_new(self) -> bool:
        """Return whether the table has no completed commits."""
        return not self._log.all

    def has(self, label: str) -> bool:
        """Return whether a commit with this label has completed."""
        return label in self._log.labels

    def commit(self, df: DataFrame, label: str) -> None:
        """Append or upsert rows. For a keyed table, ``df`` must have at most one row per key."""
        self._write(df, len(self._log.live), label)
        if len(self._log.live) > _MAX_LIVE_COMMITS:
            self._compact()

    def read(self) -> DataFrame:
        """Read the current rows, reloading the commit log to include commits from other jobs."""
        return self._merged(self._read_log().live)

    def read_first(self) -> DataFrame:
        """Read the rows of the first commit."""
        return self._merged(self._log.all[:1])

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Read the current rows whose key occurs in the materialised ``df``, scanning only the matching buckets."""
        if self.is_new():
            return self._merged([])
        keys_df = df.select(
            *(col(name).cast(self._fields[name].dataType) for name in self.key)
        )
        buckets = [
            bucket for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        versions_df = self._scan(self._log.live).filter(col(_BUCKET).isin(buckets))
        return self._latest(
            versions_df.join(keys_df, list(self.key), "left_semi"), len(self._log.live)
        )

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @cached_property
    def _log(self) -> _CommitLog:
        return self._read_log()

    def _read_log(self) -> _CommitLog:
        return _CommitLog(
            files.list_names(self.spark, f"{self.path}/_commits"),
            get_compute_partition_count(self.spark),
        )

    def _bucket(self) -> Column:
        return hash_bucket(self._log.n_buckets, *self.key).cast("int")

    def _write(self, df: DataFrame, n_kept: int, label: str) -> None:
        commit = self._log.new_name(n_kept, label)
        df = df.to(self._fields)
        if self.key:
            df = df.withColumn(_BUCKET, self._bucket()).repartitionById(
                self._log.n_buckets, _BUCKET
            )
        df.write.parquet(
            f"{self.path}/{commit}", partitionBy=_BUCKET if self.key else None
        )
        marker_path = f"{self.path}/_commits/{commit}"
        try:
            files.create_marker(self.spark, marker_path)
        finally:
            # The storage system may report a failure even though the marker was created.
            if files.exists(self.spark, marker_path):
                self._log.add(commit)

    def _compact(self) -> None:
        """Compact the latest commits into one. An older commit is rewritten only once later ones add up to its size."""
        live_commits = self._log.live
        sizes = [
            files.get_size_bytes(self.spark, f"{self.path}/{commit}")
            for commit in live_commits
        ]
        n_kept = next(
            (
                i
                for i in range(len(live_commits) - 2)
                if sizes[i] <= sum(sizes[i + 1 :])
            ),
            len(live_commits) - 2,
        )
        self._write(
            self._merged(live_commits[n_kept:]),
            n_kept,
            _DIGEST if n_kept else _SNAPSHOT,
        )

    def _merged(self, commits: Sequence[str]) -> DataFrame:
        """Merge consecutive commits into their resulting rows. Buckets found only in the first are not shuffled."""
        if not commits:
            return self.spark.createDataFrame([], self.schema).limit(0)
        if not self.key:
            return self.spark.read.schema(self.schema).parquet(
                *(f"{self.path}/{commit}" for commit in commits)
            )
        base_df = self._scan(commits[:1])
        delta_commits = commits[1:]
        if not delta_commits:
            return base_df.select(self.columns)
        entry_names = {
            name
            for commit in delta_commits
            for name in files.list_names(self.spark, f"{self.path}/{commit}")
        }
        in_changed_bucket = col(_BUCKET).isin(
            [
                int(name.partition("=")[2])
                for name in entry_names
                if name.startswith(_BUCKET)
            ]
        )
        changes_df = self._scan(delta_commits)
        unmatched_df = base_df.filter(in_changed_bucket).join(
            changes_df.select(*self.key), list(self.key), "left_anti"
        )
        unchanged_df = unmatched_df.unionByName(
            base_df.filter(~in_changed_bucket)
        ).select(self.columns)
        return self._latest(changes_df, len(delta_commits)).union(unchanged_df)

    def _latest(self, versions_df: DataFrame, n_commits: int) -> DataFrame:
        if n_commits > 1:
            recency_rank = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("_commit"))
            )
            versions_df = versions_df.withColumn("_age", recency_rank).filter(
                "_age = 1"
            )
        return versions_df.select(self.columns)

    def _scan(self, commits: Sequence[str]) -> DataFrame:
        """Read all rows of the given keyed commits, with their bucket and their commit's index in ``commits``."""
        reader = self.spark.read.schema(f"{self.schema}, {_BUCKET} int")
        commit_dfs = (reader.parquet(f"{self.path}/{commit}") for commit in commits)
        return reduce(
            DataFrame.union,
            (df.withColumn("_commit", lit(i)) for i, df in enumerate(commit_dfs)),
        )
