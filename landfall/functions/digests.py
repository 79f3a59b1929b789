"""Short digests of whole rows, to tell rows apart without moving their values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: list[str]) -> Column:
    """A 64-bit hash of the values of ``columns``; a null counts by its place."""
    return F.xxhash64(F.array(*(F.isnull(c) for c in columns)), *columns)
