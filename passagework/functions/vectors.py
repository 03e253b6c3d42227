"""Column expressions for vectors (arrays of floats or doubles), computed in double precision."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Check that the vector is non-empty and has no null, NaN or infinite values. Never null."""
    # array_contains returns null, not false, if there is no match and the array contains a null.
    no_missing = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce(no_missing & bounded, F.lit(False))


def is_valid_vector(vector: Column | str, dimension: int) -> Column:
    """Check that the vector has exactly ``dimension`` values, all finite. Never null."""
    return F.array_size(vector).eqNullSafe(dimension) & is_finite(vector)


def is_nonzero(vector: Column | str) -> Column:
    """Check that the vector has at least one non-zero value."""
    return (F.array_min(vector) != 0) | (F.array_max(vector) != 0)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product, or null if the vectors differ in size."""
    return _array_sum(F.zip_with(left, right, lambda a, b: a.cast("double") * b))


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(dot(vector, vector))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance, or null if the vectors differ in size."""
    return _array_sum(
        F.zip_with(left, right, lambda a, b: F.pow(a.cast("double") - b, 2))
    )


def vector_sum(vector: str, dimension: int) -> Column:
    """Aggregate a vector column into its element-wise sum, with map-side partial aggregation."""
    sums = ", ".join(f"sum(`{vector}`[{index}])" for index in range(dimension))
    return F.expr(f"array({sums})")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
