"""Registry of jobs and queries: the public functions with signature ``(spark, data_dir, ...)`` in the modules below."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from reelwise.jobs import evaluate, explore, load, train
from reelwise.plans import (
    exploration,
    features,
    neighbors,
    preparation,
    quality,
    recommendations,
    serving,
    streams,
    study,
    training,
)

Command = Callable[..., DataFrame]


def discover_commands(*modules: ModuleType) -> dict[str, Command]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_commands(load, explore, train, evaluate)
QUERIES = discover_commands(
    preparation,
    exploration,
    features,
    neighbors,
    recommendations,
    training,
    quality,
    serving,
    study,
    streams,
)
