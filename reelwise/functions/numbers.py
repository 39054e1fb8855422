"""Numeric column helpers: finiteness checks, score rounding, hashing and null-safe sums."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    rint,
    shiftrightunsigned,
    xxhash64,
)

# Scores are compared at six decimal places. Scaling by the next double above 1e6 makes exact halves round away
# from zero, whereas rint alone rounds half to even.
SCORE_SCALE = math.nextafter(1e6, math.inf)
# Large enough to effectively disable rounding, so only equal scores tie.
UNROUNDED_SCALE = 2.0**400


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinity, and null for null."""
    return F.abs(value) < math.inf


def score_sort_key(score: Column | str, scale: float = SCORE_SCALE) -> Column:
    """Scale and round a score (to six decimal places by default) so floating-point noise does not affect ranking."""
    return rint((col(score) if isinstance(score, str) else score) * scale)


def hash_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1). Deterministic, so task retries produce the same value."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def hash_bucket(n_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash the columns to a bucket index in ``[0, n_buckets)``."""
    return pmod(xxhash64(*cols), lit(n_buckets))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))
