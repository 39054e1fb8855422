import math
from dataclasses import astuple, replace

import pytest
from reelwise.settings import Settings
from reelwise.sources.tables import read_table

SMALL_GRID = Settings(
    n_factors=(1, 6), reg_params=(0.1,), max_iters=(1, 4), parallel_trials=1
)


def test_default_grid_order():
    grid = [astuple(params) for params in Settings().grid]
    assert len(grid) == 18
    assert grid[:3] + grid[-1:] == [
        (10, 0.01, 10),
        (10, 0.01, 15),
        (10, 0.05, 10),
        (50, 0.1, 15),
    ]
