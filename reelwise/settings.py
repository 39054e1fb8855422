"""Settings for training and evaluation runs."""

from __future__ import annotations

import itertools
import tomllib
from dataclasses import dataclass, fields
from pathlib import Path

SEED = 42
N_BUCKETS = 4096
MLLIB, SPLIT = SOLVERS = ("mllib", "split")


@dataclass(frozen=True)
class SplitRatios:
    """Fractions of the ratings used for training and validation. The remainder is the test set."""

    train: float = 0.8
    val: float = 0.1

    def __post_init__(self) -> None:
        if not (self.train > 0 and self.val >= 0):
            raise ValueError(
                f"The training share must be positive and the validation share not negative: {self}"
            )
        if round(self.train + self.val, 9) >= 1:
            raise ValueError(f"The shares leave nothing for test: {self}")


@dataclass(frozen=True)
class AlsParams:
    """ALS hyperparameters. Regularisation is applied per rating."""

    n_factors: int = 20
    reg_param: float = 0.1
    max_iter: int = 10

    def __post_init__(self) -> None:
        if not (self.n_factors > 0 and self.reg_param > 0 and self.max_iter > 0):
            raise ValueError(f"All parameters must be positive: {self}")


@dataclass(frozen=True)
class Settings:
    """Configuration of a training or evaluation run.

    Attributes:
        seed: random seed for both the data split and factor initialisation.
        train_share, val_share: see :class:`SplitRatios`.
        n_factors, reg_params, max_iters: hyperparameter values for the grid search.
        refit: whether to refit on the training and validation sets with the best hyperparameters.
        nonnegative: whether to constrain the factors to be non-negative.
        solver: ``"mllib"``, or ``"split"`` to handle skew by spreading a hot user's or movie's ratings across tasks.
        n_blocks: number of MLlib user and item blocks. Like the solver and the seed, it affects factor initialisation.
        n_buckets: number of hash buckets for the text features.
        stop_words: ``"english"`` for MLlib's list, ``"none"``, or the path of a Parquet table with a ``word`` column.
        multiline_titles: whether quoted catalogue fields may contain line breaks. Such files are not splittable.
        parallel_trials: number of grid search trials to fit concurrently.
    """

    seed: int = SEED
    train_share: float = SplitRatios.train
    val_share: float = SplitRatios.val
    n_factors: tuple[int, ...] = (10, 20, 50)
    reg_params: tuple[float, ...] = (0.01, 0.05, 0.1)
    max_iters: tuple[int, ...] = (10, 15)
    refit: bool = True
    nonnegative: bool = True
    solver: str = MLLIB
    n_blocks: int = 8
    n_buckets: int = N_BUCKETS
    stop_words: str = "english"
    multiline_titles: bool = False
    parallel_trials: int = 4

    def __post_init__(self) -> None:
        SplitRatios(self.train_share, self.val_share)
        if not self.grid:
            raise ValueError("The parameter grid is empty")
        if min(self.n_blocks, self.n_buckets, self.parallel_trials) < 1:
            raise ValueError(
                "n_blocks, n_buckets and parallel_trials must be at least 1"
            )
        if self.solver not in SOLVERS:
            raise ValueError(f"The solver must be one of {', '.join(SOLVERS)}")

    @property
    def shares(self) -> SplitRatios:
        return SplitRatios(self.train_share, self.val_share)

    @property
    def grid(self) -> list[AlsParams]:
        """All hyperparameter combinations, with ``n_factors`` varying slowest and ``max_iter`` fastest."""
        return [
            AlsParams(*values)
            for values in itertools.product(
                self.n_factors, self.reg_params, self.max_iters
            )
        ]

    @classmethod
    def load(cls, path: str | None = None, **overrides) -> Settings:
        """Load the default settings, overridden by the TOML file at ``path`` and then by the keyword arguments."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
        config.update(overrides)
        unknown_keys = sorted(config.keys() - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(f"Unknown settings: {', '.join(unknown_keys)}")
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in config.items()
            }
        )
