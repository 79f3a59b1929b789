"""Table sinks: create, replace, append by name, and date-partitioned loads.

Destinations are Parquet folders, the columnar format later runs read back
with pushdown and pruning. Appends match columns by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Create or replace (``mode="overwrite"``) or extend (``"append"``) a table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def align_by_name(df: DataFrame, target_schema) -> DataFrame:
    """Reorder and cast ``df``'s columns to ``target_schema``, matching names.

    Names are matched ignoring case. A column the target has and ``df`` lacks,
    or the other way round, is an error: an append must not drop or invent data.
    """
    by_lower = {c.lower(): c for c in df.columns}
    target_names = [f.name for f in target_schema.fields]
    missing = [n for n in target_names if n.lower() not in by_lower]
    extra = sorted(set(by_lower) - {n.lower() for n in target_names})
    if missing or extra:
        raise ValueError(f"columns do not match the table: missing {missing}, unexpected {extra}")
    return df.select(
        *[F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in target_schema.fields]
    )


def append_by_name(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Append ``df`` to the existing table at ``path``, matching columns by name."""
    target = spark.read.parquet(path)
    align_by_name(df, target.schema).write.mode("append").parquet(path)


def write_date_partition(
    df: DataFrame, path: str, ingestion_date: str, column: str = "ingestion_date"
) -> None:
    """Write ``df`` as the ``ingestion_date`` partition of the table at ``path``.

    Dynamic partition overwrite replaces that date's partition only; the other
    dates stay untouched, so a rerun of a date is idempotent.
    """
    (
        df.withColumn(column, F.lit(ingestion_date).cast("date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
