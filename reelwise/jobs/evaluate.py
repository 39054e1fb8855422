"""Evaluation job: test stored hyperparameters on the current ratings. Always retrains; never loads saved factors."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators.cleaning import filter_valid_ratings
from reelwise.operators.evaluation import fit_and_test
from reelwise.operators.splits import split_two_stage
from reelwise.settings import AlsParams, Settings
from reelwise.sources.csv import RATINGS_CSV, scan_ratings_csv
from reelwise.sources.runs import Run, read_deployed_metrics
from reelwise.sources.scratch import materialize, scratch_scope

_RESULT_SCHEMA = """
    run_id string, n_factors int, reg_param double, max_iter int,
    n_ratings bigint, n_test bigint, n_scored bigint, rmse_test double, mae_test double
"""


def evaluate(
    spark: SparkSession,
    data_dir: str,
    models_dir: str,
    settings: Settings | None = None,
) -> DataFrame:
    """Retrain on the ratings CSV with the deployed model's hyperparameters and log the test metrics.

    ``settings`` defaults to the deployed run's settings, so unchanged ratings reproduce that run's test metrics.
    """
    deployed_metrics = read_deployed_metrics(spark, models_dir)
    params = AlsParams(**deployed_metrics["best_params"])
    settings = settings or Settings.load(**deployed_metrics["settings"])
    ratings = filter_valid_ratings(scan_ratings_csv(spark, f"{data_dir}/{RATINGS_CSV}"))
    return evaluate_params(
        ratings, deployed_metrics["run_id"], params, models_dir, settings
    )


def evaluate_params(
    ratings: DataFrame,
    params_run_id: str,
    params: AlsParams,
    models_dir: str,
    settings: Settings,
) -> DataFrame:
    """Split the ratings as in training, fit a new model and evaluate it on the test set.

    ``params_run_id`` identifies the run that produced ``params``. The result is logged in a new run directory and
    alongside the deployed model.
    """
    spark = ratings.sparkSession
    run = Run.start(
        spark, models_dir, settings, params_run_id=params_run_id, params=asdict(params)
    )
    with scratch_scope(spark):
        split_df = materialize(split_two_stage(ratings, settings.shares, settings.seed))
        _, test_metrics_df = fit_and_test(split_df, params, settings)
        result = {
            **asdict(params),
            "n_ratings": split_df.count(),
            **test_metrics_df.drop("n_fit").first().asDict(),
        }
    run.publish("evaluation", params_run_id=params_run_id, **result)
    return spark.createDataFrame([{"run_id": params_run_id, **result}], _RESULT_SCHEMA)
