"""Vector arithmetic on array columns. Sums are accumulated in double precision."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    coalesce,
    expr,
    forall,
    lit,
    sqrt,
    when,
    zip_with,
)

from reelwise.functions.numbers import is_finite


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors of equal length."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def unrolled_dot(left: str, right: str, n_factors: int) -> Column:
    """Compute :func:`dot` for named columns of known length, unrolled so Spark can use code generation."""
    return expr(
        " + ".join(f"double(`{left}`[{i}]) * `{right}`[{i}]" for i in range(n_factors))
    )


def l2_norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return sqrt(dot(vector, vector))


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two vectors, or 0 if either is a zero vector."""
    return dot(l2_normalize(left), l2_normalize(right))


def l2_normalize(vector: Column | str) -> Column:
    """Scale a vector to unit length. A zero vector is returned unchanged."""
    norms = array_repeat(l2_norm(vector), array_size(vector))
    return zip_with(
        vector, norms, lambda value, norm: when(norm > 0, value / norm).otherwise(0.0)
    )


def is_finite_vector(vector: Column | str) -> Column:
    """Return true if the vector is non-empty and all its elements are finite. Never returns null."""
    return coalesce((array_size(vector) > 0) & forall(vector, is_finite), lit(False))
