"""Run tracking in the models directory: one subdirectory per run, plus a record pointing to the deployed model.

::

    <models_dir>/runs/<run_id>/          settings, logs and, for a training run, model/
    <models_dir>/deployed/metrics.json   the deployed model's parameters, error metrics and files

Deployment replaces that record with a single rename, so readers see either the old model or the new one, never a mix
of their files. Previous runs are left intact for rollback.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reelwise.limits import get_compute_partition_count
from reelwise.settings import Settings
from reelwise.sources import files

_DEPLOYED_METRICS = "deployed/metrics.json"
_ARCHIVE_SCHEMA = """
    run_id string, trial int, n_factors int, reg_param double, max_iter int, rmse_val double, mae_val double
"""


@dataclass(frozen=True)
class Run:
    """A training or evaluation run and its output directory."""

    spark: SparkSession
    models_dir: str
    run_id: str
    started_at: str

    @classmethod
    def start(
        cls, spark: SparkSession, models_dir: str, settings: Settings, **inputs
    ) -> Run:
        """Create a new run directory and log the settings and inputs to it."""
        now = datetime.now(UTC)
        run = cls(
            spark,
            models_dir,
            f"{now:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:6]}",
            now.isoformat(),
        )
        run.log(
            "settings",
            settings=asdict(settings),
            models_dir=models_dir,
            spark_version=spark.version,
            **inputs,
        )
        return run

    @property
    def folder(self) -> str:
        return f"{self.models_dir}/runs/{self.run_id}"

    @property
    def model_folder(self) -> str:
        return f"{self.folder}/model"

    def log(self, name: str, **content) -> dict:
        """Write ``<name>.json`` to the run directory, and return the record including its run metadata."""
        metadata = {
            "run_id": self.run_id,
            "started_at": self.started_at,
            "written_at": datetime.now(UTC).isoformat(),
        }
        files.write_json(self.spark, f"{self.folder}/{name}.json", metadata | content)
        return metadata | content

    def publish(self, name: str, **content) -> None:
        """Log a record and deploy it. The previously deployed record remains in its own run directory."""
        files.write_json(
            self.spark,
            f"{self.models_dir}/deployed/{name}.json",
            self.log(name, **content),
            replace=True,
        )


def read_deployed_metrics(spark: SparkSession, models_dir: str) -> dict:
    """Read the deployed model's metrics record. Raises ``FileNotFoundError`` if no model has been trained."""
    path = files.require_path(
        spark,
        f"{models_dir}/{_DEPLOYED_METRICS}",
        "stored parameters (train a model first)",
    )
    return files.read_json(spark, path)


def locate_deployed_model(
    spark: SparkSession, models_dir: str
) -> tuple[str, int] | None:
    """Return the deployed model's directory and number of factors, or None if no model is deployed."""
    if not files.exists(spark, f"{models_dir}/{_DEPLOYED_METRICS}"):
        return None
    metrics = read_deployed_metrics(spark, models_dir)
    run = Run(spark, models_dir, metrics["run_id"], metrics["started_at"])
    return run.model_folder, metrics["best_params"]["n_factors"]


def archive_trials(trials: DataFrame, folder: str) -> None:
    """Append trials as JSON, partitioned by run. Already archived trials are skipped, so no file is rewritten."""
    archived_df = read_archive(trials.sparkSession, folder)
    new_df = trials.select(archived_df.columns).join(
        archived_df, ["run_id", "trial"], "left_anti"
    )
    # Partition by a copy of run_id, because not every string round-trips through a partition directory name.
    partitioned_df = new_df.withColumn("run", new_df.run_id).repartition(
        get_compute_partition_count(trials.sparkSession), "run"
    )
    partitioned_df.write.partitionBy("run").json(folder, mode="append")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archived trials. Null, NaN and infinite error metrics are preserved."""
    if not files.exists(spark, folder):
        return spark.createDataFrame([], _ARCHIVE_SCHEMA).limit(0)
    return spark.read.schema(_ARCHIVE_SCHEMA).json(folder, recursiveFileLookup=True)
