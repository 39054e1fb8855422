"""Tests for the end-to-end jobs and the CLI."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from reelwise import cli
from reelwise.jobs.evaluate import evaluate
from reelwise.plans import exploration, features, sql
from reelwise.settings import Settings
from reelwise.sources.tables import read_table
from tests.support import assert_matches_sql

FAST_SETTINGS = Settings(n_factors=(1, 8), reg_params=(0.1,), max_iters=(5,))


def read_json(path):
    return json.loads(Path(path).read_text(encoding="utf-8"))


def test_cli_prints_or_saves_query_result(spark, small_dir, tmp_path, capsys):
    cli.main(["profile_catalogue", small_dir])
    assert "n_complete" in capsys.readouterr().out
    cli.main(["rating_histogram", small_dir, "--save-result", f"{tmp_path}/result"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        small_dir,
        exploration.RATING_HISTOGRAM_SQL,
    )


def test_unknown_setting_raises():
    with pytest.raises(ValueError, match="Unknown settings: rank"):
        Settings.load(rank=3)
