"""Dense-vector expressions over ``array<float>`` / ``array<double>`` columns.

Sums are taken in double.  A zero vector has cosine 0 with anything, and vectors of
different length compare as 0 (cosine) or null (raw dot product).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def zero() -> Column:
    return F.lit(0.0).cast("double")


def dot(a: Column, b: Column) -> Column:
    """Sum of element products in double; null when the lengths differ or either is null."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.when(F.size(a) == F.size(b),
                  F.aggregate(products, zero(), lambda acc, p: acc + p))


def norm(a: Column) -> Column:
    """Euclidean length in double; null for a null vector."""
    return F.sqrt(F.aggregate(a, zero(), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine_with_norms(a: Column, b: Column, norm_a: Column, norm_b: Column) -> Column:
    """Cosine given precomputed norms; 0 for zero, missing or unequal-length vectors."""
    d = dot(a, b)
    return F.coalesce(
        F.when((norm_a > 0) & (norm_b > 0), d / (norm_a * norm_b)),
        zero(),
    )


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors; 0 for zero, missing or unequal-length vectors."""
    return cosine_with_norms(a, b, norm(a), norm(b))


def max_cross_cosine(left: Column, left_norms: Column, right: Column, right_norms: Column) -> Column:
    """Largest cosine over all (left vector, right vector) combinations; null if a list is empty."""
    def per_left(x, i):
        return F.transform(right, lambda y, j: cosine_with_norms(x, y, left_norms[i], right_norms[j]))
    return F.array_max(F.flatten(F.transform(left, per_left)))


def norms(vectors: Column) -> Column:
    """Norm of every vector of a vector list."""
    return F.transform(vectors, norm)


def as_double(a: Column) -> Column:
    return F.transform(a, lambda x: x.cast("double"))


def zeros(width: Column | int) -> Column:
    """A vector of ``width`` zeros."""
    w = F.lit(width) if isinstance(width, int) else width
    return F.array_repeat(zero(), w)


def sum_normalize(a: Column) -> Column:
    """Each element divided by the signed sum of all elements; null when that sum is 0."""
    total = F.aggregate(a, zero(), lambda acc, x: acc + x.cast("double"))
    return F.when(total != 0, F.transform(a, lambda x: x.cast("double") / total))
