"""Vector expressions over array<double> columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit(c: Column) -> Column:
    """The vector scaled to length one (null for an all-zero vector)."""
    norm = F.sqrt(F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm > 0, F.transform(c, lambda x: x / norm))


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared differences of two equally long vectors."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)


def unit_distance(a: Column, b: Column) -> Column:
    """Squared distance of the two vectors scaled to unit length, ``2 - 2 cos``."""
    return squared_distance(unit(a), unit(b))
