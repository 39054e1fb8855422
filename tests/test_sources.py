import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, isnull, lit

from reelwise.operators import merge
from reelwise.operators.cleaning import filter_valid_ratings
from reelwise.plans import features, serving
from reelwise.sources import files, scratch, stored_table
from reelwise.sources.stored_table import StoredTable
from reelwise.sources.tables import read_table
from tests.support import make_df, collect_rows, write_tables

# Synthetic malformed CSV lines, each mapped to its parsed rating (None if the line is rejected).
RATING_LINE_CASES = {
    "1,2,3.5,100": (1, 2, 3.5, 100),
    '"1"," 3 ","4",""': (1, 3, 4.0, None),
    "+1, 4 ,.5,1.5,extra": (1, 4, 0.5, None),
    "-9223372036854775808,5,5e0,99999999999999999999": (-(2**63), 5, 5.0, None),
    "1,6,4.0,7" + "," * 30_000: (1, 6, 4.0, 7),
    "userId,movieId,rating,timestamp": None,
    "": None,
    "1.0,2,3.5,100": None,
    "1e3,2,3.5,100": None,
    "1,2,4f,100": None,
    "1,2,0x1p2,100": None,
    '1,"2,3.5,100': None,
    "1,2,NaN,100": None,
}


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_path = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_path.exists() and scoped_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scoped_path.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session)


def test_local_session_creates_default_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    scratch_root = scratch.get_scratch_root(
        SimpleNamespace(conf={}, sparkContext=context)
    )
    assert checkpoint_dirs == [scratch_root] and Path(scratch_root).is_dir()


def test_write_json_overwrites_entire_file(spark, tmp_path):
    for content in ({"title": "Zoé" * 500}, {"n": 1}):
        files.write_json(spark, f"{tmp_path}/new/record.json", content, replace=True)
        assert files.read_json(spark, f"{tmp_path}/new/record.json") == content
    assert files.list_names(spark, f"{tmp_path}/new") == ["record.json"]


@pytest.mark.parametrize(
    ("n_starting_rows", "compaction"), [(50_000, "digest"), (3, "snapshot")]
)
def test_compaction_keeps_latest_row_per_key(
    spark, tmp_path, monkeypatch, n_starting_rows, compaction
):
    monkeypatch.setattr(stored_table, "_MAX_LIVE_COMMITS", 3)
    table = StoredTable(spark, str(tmp_path), "id bigint, version int", ["id"])
    expected = {}
    id_batches = [
        range(n_starting_rows),
        range(-2, 2),
        range(1, 5),
        range(0),
        range(-1, 1),
        range(4, 6),
    ]
    for version, ids in enumerate(id_batches):
        table.commit(
            spark.range(ids.start, ids.stop).withColumn("version", lit(version)),
            f"v{version}",
        )
        expected |= dict.fromkeys(ids, version)
    assert sorted(collect_rows(table.read())) == sorted(expected.items())
    assert table.has(compaction) and table.has("v1") and not table.has("v9")
    assert table.read_first().count() == n_starting_rows


def test_appended_rows_are_compacted_without_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "_MAX_LIVE_COMMITS", 3)
    table = StoredTable(spark, str(tmp_path), "id bigint")
    for batch in range(8):
        table.commit(spark.range(batch, batch + 2, numPartitions=1), f"batch-{batch}")
    assert sorted(row.id for row in table.read().collect()) == sorted(
        [*range(8), *range(1, 9)]
    )
    assert len({Path(file_path).parent for file_path in table.read().inputFiles()}) <= 3


def test_single_row_upsert_reads_one_bucket(spark, tmp_path):
    table = merge.get_current_ratings_table(spark, str(tmp_path))
    merge.initialize_ratings(
        table,
        make_df(spark, "ratings", [(user_id, 1, 3.0, 10) for user_id in range(100)]),
    )
    other_buckets = {path: path.read_bytes() for path in tmp_path.glob("*/*/*.parquet")}
    other_buckets = {
        path: data
        for path, data in other_buckets.items()
        if 7 not in pq.read_table(path)["user_id"].to_pylist()
    }
    assert len(other_buckets) == 3
    # Corrupt the other buckets so that the merge fails if it reads any of them.
    for path, data in other_buckets.items():
        path.write_bytes(bytes(len(data)))
    merge.merge_ratings(table, make_df(spark, "ratings", [(7, 1, 5.0, 20)]))
    for path, data in other_buckets.items():
        path.write_bytes(data)
    assert sorted(collect_rows(table.read())) == [
        (7, 1, 5.0, 20) if n == 7 else (n, 1, 3.0, 10) for n in range(100)
    ]


def test_failed_commit_is_not_visible_to_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(PySparkException):
        table.commit(
            spark.range(8).filter(isnull(assert_true(col("id") < 7))), "broken"
        )
    assert table.is_new() and table.read().isEmpty()
    table.commit(spark.range(2), "first")
    table.commit(spark.range(2), "second")
    assert sorted(collect_rows(table.read())) == [(0,), (0,), (1,), (1,)]


def test_saved_models_include_feature_vectors_and_movie_ids(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path)
    features.build_content_features(spark, odd_dir, output_dir)
    vectors = {
        row.movie_id: row.features
        for row in read_table(spark, output_dir, "content_features").collect()
    }
    assert {vector.size for vector in vectors.values()} == {4096}
    assert vectors[72].numNonzeros() == 0

    matrix_df = features.build_rating_matrix(spark, odd_dir, output_dir)
    matrix_movies_df = read_table(spark, output_dir, "rating_matrix_movies")
    assert sorted(collect_rows(matrix_movies_df)) == sorted(
        set(collect_rows(matrix_df.select("movie_id")))
    )


def test_conversion_reports_rejected_vectors_and_never_overwrites(
    spark, odd_dir, tmp_path
):
    serving.convert_factor_exports(spark, odd_dir, str(tmp_path))
    report = json.loads((tmp_path / "conversion.json").read_text())
    assert report["user_factors"] == {"n_kept": 49, "n_refused": 7, "n_factors": 20}
    health_df = serving.check_serving_artifacts(spark, str(tmp_path)).select(
        "artifact", "ok"
    )
    assert dict(collect_rows(health_df)) == {
        "user_factors": True,
        "movie_factors": True,
        "movies": False,
    }
    with pytest.raises(FileExistsError):
        serving.convert_factor_exports(spark, odd_dir, str(tmp_path))


@pytest.fixture
def export_dir(tmp_path):
    """Write a valid ten-factor model export, its movie catalogue and one request."""
    return write_tables(
        tmp_path,
        user_factors=[(1, [1.0] * 10)],
        movie_factors=[(5, [0.25] * 10), (6, [0.5] * 10)],
        movies=[(6, "Six", "Drama")],
        rec_requests=[(9, None, 1, 1)],
    )


@pytest.mark.parametrize(
    ("columns", "n_bytes", "expected"),
    [
        ({"id": [1], "features": [[1.0] * 10]}, 100, (0, 0, None, None, False)),
        ({"userId": [1], "factors": [[1.0] * 10]}, None, (1, 0, 10, 10, True)),
        ({"id": [1, 2]}, None, (2, 2, None, None, False)),
        ({"id": [1], "features": ["text"]}, None, (1, 1, None, None, False)),
    ],
    ids=["truncated", "other names", "no vectors", "wrong type"],
)
def test_health_check_reports_corrupt_artifact(
    spark, export_dir, columns, n_bytes, expected
):
    # Simulate a truncated file or an unexpected schema.
    path = Path(export_dir, "user_factors.parquet")
    pq.write_table(pa.table(columns), path)
    path.write_bytes(path.read_bytes()[:n_bytes])
    assert collect_rows(serving.check_serving_artifacts(spark, export_dir)) == [
        ("user_factors", *expected),
        ("movie_factors", 2, 0, 10, 10, True),
        ("movies", 1, 0, None, None, True),
    ]
