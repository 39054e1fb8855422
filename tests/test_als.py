"""ALS tests. Fitted values can vary, so these check holdout accuracy and invariants that hold for any fit."""

import numpy as np
import pytest
from reelwise.operators.metrics import compute_error_metrics
from reelwise.plans import inputs, serving, sql
from reelwise.sources.models import load_model
from tests.support import assert_matches_sql

# A non-negative matrix of rank 3. The ids differ only above their low 32 bits.
LOW_RANK_RATINGS = [
    (
        user << 32,
        -(movie << 40),
        0.5 + 0.25 * (user % 4) * (movie % 3) + 0.25 * (user % 3) * (movie % 7),
        0,
    )
    for user in range(60)
    for movie in range(40)
]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return inputs.load_valid_ratings(spark, data_dir).collect()


@pytest.fixture(scope="module")
def spread(history):
    return np.std([row.rating for row in history])


def rmse(rows):
    return np.sqrt(np.mean([(row.prediction - row.rating) ** 2 for row in rows]))


def test_retrained_model_serves_requests_from_saved_artifacts(spark, odd_dir, tmp_path):
    responses_df = serving.retrain_and_serve_requests(spark, odd_dir, str(tmp_path))
    (tmp_path / "rec_requests.parquet").symlink_to(f"{odd_dir}/rec_requests.parquet")
    assert_matches_sql(
        responses_df, tmp_path, serving.SERVE_RECOMMENDATION_REQUESTS_SQL
    )
    assert all(
        row.ok
        for row in serving.check_serving_artifacts(spark, str(tmp_path)).collect()
    )
    users_df = inputs.load_valid_ratings(spark, odd_dir).select("user_id").distinct()
    assert load_model(spark, str(tmp_path)).users.count() == users_df.count()
