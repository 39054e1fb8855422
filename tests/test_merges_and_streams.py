"""Merge and streaming results must be unaffected by arrival order, duplicate input, failures and restarts."""

import random
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.errors import StreamingQueryException

from reelwise.plans import inputs, preparation, streams
from reelwise.sources import files
from reelwise.sources.models import load_model
from reelwise.sources.tables import stream_table
from reelwise.streaming import ratings, serving
from tests import odd_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    collect_rows,
    write_tables,
)

STREAMED_TABLES = {
    "stream_ingest_ratings": "rating_lines",
    "stream_dedup_ratings": "ratings",
    "stream_top_rated_movies": "ratings",
    "stream_genre_stats_by_year": "ratings",
    "stream_favorite_movie": "ratings",
    "stream_popular_movies": "ratings",
    "stream_model_error": "rating_lines",
    "stream_serve_requests": "rec_requests",
    "stream_new_movie_features": "movie_lines",
}


class FileStreamSimulator:
    """Simulate a file source by writing one table's rows to a data directory in random order, one file at a time."""

    def __init__(self, base_dir, table, n_files):
        tables = odd_tables.build_tables()
        self.rows = tables.pop(table)
        random.Random(1).shuffle(self.rows)
        self._parts = [
            make_arrow_table(table, self.rows[n::n_files]) for n in range(n_files)
        ]
        self._path = base_dir / "data" / f"{table}.parquet"
        self._path.mkdir(parents=True)
        self.data_dir = write_tables(base_dir / "data", **tables)

    def deliver(self):
        pq.write_table(
            self._parts.pop(), self._path / f"part-{len(self._parts)}.parquet"
        )


@contextmanager
def stopping(monkeypatch, after_commit, error):
    """Inject a failure just before or just after the job's next commit, and expect ``error`` to be raised."""
    create_marker = files.create_marker

    def fail_on_commit(*args):
        if after_commit:
            create_marker(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(error):
        patch.setattr(files, "create_marker", fail_on_commit)
        yield


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_restart_replays_batch_idempotently(spark, tmp_path, name, table):
    query = getattr(streams, name)
    source = FileStreamSimulator(tmp_path, table, 2)
    output_dir = tmp_path / "output"
    source.deliver()
    query(spark, source.data_dir, str(output_dir))
    # Delete the checkpoint's commit log entry so Spark replays the batch, as after a crash between write and commit.
    for commit_file in ("0", ".0.crc"):
        (output_dir / "progress" / "commits" / commit_file).unlink()
    source.deliver()
    result_df = query(spark, source.data_dir, str(output_dir))
    assert_matches_sql(
        result_df, source.data_dir, getattr(streams, f"{name.upper()}_SQL")
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_stream_recovers_from_mid_batch_failure(
    spark, tmp_path, monkeypatch, after_commit
):
    source = FileStreamSimulator(tmp_path, "ratings", 2)
    output_dir = f"{tmp_path}/output"
    source.deliver()
    with stopping(monkeypatch, after_commit, StreamingQueryException):
        streams.stream_popular_movies(spark, source.data_dir, output_dir)
    source.deliver()
    result_df = streams.stream_popular_movies(spark, source.data_dir, output_dir)
    assert_matches_sql(result_df, source.data_dir, streams.STREAM_POPULAR_MOVIES_SQL)


def test_model_is_broadcast_once_across_micro_batches(spark, tmp_path, monkeypatch):
    source = FileStreamSimulator(tmp_path, "rec_requests", 3)
    broadcast_calls = []
    broadcast = SparkContext.broadcast
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: broadcast_calls.append(1) or broadcast(*args),
    )
    for _ in range(3):
        source.deliver()
    requests_df = stream_table(spark, source.data_dir, "rec_requests", 1)
    titles_df = inputs.titles(spark, source.data_dir)
    job = serving.serve_requests(
        requests_df, load_model(spark, source.data_dir), titles_df, f"{tmp_path}/output"
    )
    assert_matches_sql(
        job.catch_up(), source.data_dir, streams.STREAM_SERVE_REQUESTS_SQL
    )
    assert (
        len(broadcast_calls) == 1
        and len(list(tmp_path.glob("output/table/*-batch-*"))) == 3
    )


def test_running_ingest_accepts_or_quarantines_each_line_exactly_once(spark, tmp_path):
    source = FileStreamSimulator(tmp_path, "rating_lines", 3)
    source.deliver()
    job = ratings.ingest_lines(
        stream_table(spark, source.data_dir, "rating_lines", 1), f"{tmp_path}/output"
    )
    streaming_query = job.start()
    try:
        source.deliver()
        source.deliver()
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    accepted_ids = [
        row.line_id for row in ratings.get_accepted_lines(job.read()).collect()
    ]
    quarantined_rows = collect_rows(ratings.get_quarantined_lines(job.read()))
    assert sorted(accepted_ids + [row[0] for row in quarantined_rows]) == sorted(
        row[0] for row in source.rows
    )
    assert {("", "no_user"), ("1,2,5.5,100", "out_of_range"), ("1,2", "no_rating")} <= {
        row[2:] for row in quarantined_rows
    }
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("merge_rating_deliveries", "rating_lines"),
        ("merge_catalogue_deliveries", "movie_lines"),
    ],
)
def test_merge_handles_out_of_order_files_duplicates_and_failures(
    spark, odd_dir, tmp_path, monkeypatch, name, table
):
    tables = odd_tables.build_tables()

    def merge_file(file_number):
        lines = [line for line in tables[table] if line[1] == f"file-{file_number}.csv"]
        data_dir = write_tables(tmp_path, **{**tables, table: lines})
        return getattr(preparation, name)(spark, data_dir, f"{tmp_path}/stored")

    merge_file(2)
    with stopping(monkeypatch, False, InterruptedError):
        merge_file(0)
    merge_file(0)
    merge_file(1)
    assert_matches_sql(
        merge_file(0), odd_dir, getattr(preparation, f"{name.upper()}_SQL")
    )
