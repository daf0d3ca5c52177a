"""Vector expressions over ``array<float>`` / ``array<double>`` factor columns.

All arithmetic is in double. Sums are left folds in element order starting from 0.0, so a
score computed here is bit-for-bit the score the tiled top-k operator computes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length numeric arrays, computed in double."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def dot_of_length(a: Column, b: Column, length: int) -> Column:
    """:func:`dot` for arrays of a known length, written out so that Spark compiles it; for joins that score very many pairs."""
    total = F.lit(0.0).cast("double")
    for i in range(length):
        total = total + F.get(a, F.lit(i)).cast("double") * F.get(b, F.lit(i)).cast("double")
    return total


def l2_norm(v: Column) -> Column:
    """Euclidean length of a numeric array, in double."""
    squares = F.transform(v, lambda x: x.cast("double") * x.cast("double"))
    return F.sqrt(F.aggregate(squares, F.lit(0.0).cast("double"), lambda acc, x: acc + x))


def unit_vector(v: Column, norm: Column) -> Column:
    """``v / norm`` element-wise as doubles; a zero vector stays all zeros."""
    safe = F.when(norm == 0.0, F.lit(1.0)).otherwise(norm)
    return F.transform(v, lambda x: x.cast("double") / safe)
