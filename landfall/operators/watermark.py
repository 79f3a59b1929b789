"""High-water marks: the cursor value a destination already holds.

The mark is always turned into a literal before it filters the source, so
the comparison is pushed into the source scan (Parquet row-group statistics,
or a ``WHERE`` clause over JDBC) instead of joining the source to the
destination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def high_water_mark(df: DataFrame, cursor: str) -> DataFrame:
    """One row, ``mark``: the greatest non-null ``cursor`` in ``df`` (null if none)."""
    return df.agg(F.max(cursor).alias("mark"))


def mark_literal(mark: str | None, data_type: DataType) -> Column:
    """The mark as a typed literal, for a predicate Spark can push down."""
    return F.lit(mark).cast(data_type)


def newer_than(df: DataFrame, cursor: str, mark: str | None) -> DataFrame:
    """Rows whose cursor is strictly above ``mark`` (none when the mark is null)."""
    if mark is None:
        return df.where(F.lit(False))
    return df.where(F.col(cursor) > mark_literal(mark, df.schema[cursor].dataType))


def at_or_after_without_stored(
    df: DataFrame, stored: DataFrame, cursor: str, mark: str, keys: list[str], boundary_join=None
) -> DataFrame:
    """Rows above ``mark``, plus rows at ``mark`` whose keys the destination lacks.

    ``stored`` is the destination. Only its rows at the mark are compared, and
    only by key, so ties at the mark are neither lost nor copied twice.
    ``boundary_join`` may choose the join strategy for the boundary keys.
    """
    lit_mark = mark_literal(mark, df.schema[cursor].dataType)
    above = df.where(F.col(cursor) > lit_mark)
    at_mark = df.where(F.col(cursor) == lit_mark)
    stored_keys = stored.where(F.col(cursor) == lit_mark).select(*keys).distinct()
    if boundary_join is not None:
        stored_keys = boundary_join(stored_keys)
    stored_keys = stored_keys.toDF(*(f"stored_{i}" for i in range(len(keys))))
    same = [at_mark[k].eqNullSafe(stored_keys[f"stored_{i}"]) for i, k in enumerate(keys)]
    return above.unionByName(at_mark.join(stored_keys, same, "left_anti"))
