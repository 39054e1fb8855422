"""Helpers for building small test tables and comparing results."""

import math
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_VECTOR = pa.list_(pa.float32())
_LINE_FIELDS = {
    "line_id": _LONG,
    "file_name": _TEXT,
    "received_at": _TIME,
    "raw_line": _TEXT,
}
_TRIAL_STRUCT = pa.struct(
    {
        "n_factors": pa.int32(),
        "reg_param": pa.float64(),
        "max_iter": pa.int32(),
        "rmse_val": pa.float64(),
        "mae_val": pa.float64(),
    }
)

SCHEMAS = {
    "ratings": {
        "user_id": _LONG,
        "movie_id": _LONG,
        "rating": pa.float64(),
        "ts": _LONG,
    },
    "movies": {"movie_id": _LONG, "title": _TEXT, "genres": _TEXT},
    "rating_lines": _LINE_FIELDS,
    "movie_lines": _LINE_FIELDS,
    "user_factors": {"id": _LONG, "features": _VECTOR},
    "movie_factors": {"id": _LONG, "features": _VECTOR},
    "rec_requests": {
        "request_id": _LONG,
        "requested_at": _TIME,
        "user_id": _LONG,
        "top_n": pa.int32(),
    },
    "training_runs": {
        "run_id": _TEXT,
        "started_at": _TIME,
        "grid_results": pa.list_(_TRIAL_STRUCT),
    },
    "stop_words": {"word": _TEXT},
    "embeddings": {"vec_id": _LONG, "embedding": _VECTOR, "label": pa.int32()},
}


def make_arrow_table(table_name, rows):
    columns = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def make_df(spark, table_name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir, **tables):
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir)


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(*plans):
    """Assert that no plan contains a cross join, a nested loop join or a row-at-a-time Python UDF."""
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", "".join(plans)
    )


def run_sql(data_dir, statement):
    """Run a DuckDB statement over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        relation = conn.sql(statement)
        return list(relation.columns), relation.fetchall()


def assert_matches_sql(df, data_dir, statement):
    columns, expected = run_sql(data_dir, statement)
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    assert_same_rows(collect_rows(df), expected)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, with a tolerance for floating-point values."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def brute_force_top_k(
    seed_ids, match_ids, scores, k, predicate=lambda seed, match, score: True
):
    """Return each seed's top ``k`` matches by sorting its row of the full score matrix."""
    results = []
    for seed, row in zip(seed_ids, scores.tolist()):
        matches = [
            (match, score)
            for match, score in zip(match_ids, row)
            if predicate(seed, match, score)
        ]
        matches.sort(key=lambda entry: (-round(entry[1], 6), entry[0]))
        results += [(seed, rank, *entry) for rank, entry in enumerate(matches[:k], 1)]
    return results


def normalize_rows(matrix):
    norms = np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 0)


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    return exact_values, [
        repr(round(value, 5) + 0.0) for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected
