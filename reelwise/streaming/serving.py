"""Streaming jobs that apply a fitted model to incoming requests and new catalogue lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelwise.operators.cleaning import drop_null_rows
from reelwise.operators.content import TfIdf, feature_rows
from reelwise.operators.factors import FactorModel
from reelwise.operators.serving import RESPONSE_SCHEMA, build_request_handler
from reelwise.sources.csv import parse_movie_lines
from reelwise.sources.scratch import materialize
from reelwise.streaming.job import (
    StreamJob,
    append_to_files,
    commit_batches,
    deduplicate_stream,
)


def serve_requests(
    requests_df: DataFrame, model: FactorModel, movies_df: DataFrame, output_dir: str
) -> StreamJob:
    """Append each request's response exactly once, even if it is late or duplicated. The model is prepared only once."""
    handle_requests = build_request_handler(
        model, materialize(movies_df.select("movie_id", "title"))
    )
    deduplicated_df = deduplicate_stream(
        requests_df.select("request_id", "user_id", "top_n")
    )
    return commit_batches(
        deduplicated_df,
        output_dir,
        step=lambda batch_df, _: handle_requests(batch_df),
        schema=RESPONSE_SCHEMA,
    )


def featurize_lines(
    lines_df: DataFrame, tfidf_model: TfIdf, output_dir: str
) -> StreamJob:
    """Append the TF-IDF features of each complete catalogue line. New lines never update the fitted model."""
    movies_df = drop_null_rows(
        parse_movie_lines(lines_df), "movie_id", "title", "genres"
    )
    features_df = feature_rows(tfidf_model.transform(movies_df), "line_id", "movie_id")
    return append_to_files(
        features_df.select("line_id", "bucket", "movie_id", "weight"), output_dir
    )
