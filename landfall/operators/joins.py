"""Join helpers with a checked size bound for broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import ensure_checkpoint_dir

# Rows and estimated bytes a derived key set may have and still be shipped to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def row_size_estimate(df: DataFrame) -> int:
    """Spark's estimate of one row's size in bytes, from the schema's type sizes."""
    return int(df._jdf.schema().defaultSize())


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    The frame is materialized once in the session's checkpoint folder, so
    counting it does not repeat the work that built it. The byte size is the
    row count times the schema's estimated row size. Above either bound the
    frame is returned unmarked and the join shuffles as usual.
    """
    ensure_checkpoint_dir(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    limit = min(max_rows, max(1, max_bytes // max(1, row_size_estimate(fixed))))
    n = fixed.limit(limit + 1).count()
    return F.broadcast(fixed) if n <= limit else fixed
