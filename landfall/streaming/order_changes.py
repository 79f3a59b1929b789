"""The order table as a stream of appended rows, landed exactly once.

The destination is a Parquet file sink: its commit log (``_spark_metadata``)
together with the query's checkpoint makes every micro-batch land exactly
once, across stops and restarts; readers of the folder see committed files
only. Rows are appended unchanged, repeats and null cursors included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall import fs
from landfall.session import work_dir
from landfall.streaming.sources import start, table_stream


def append_stream(rows: DataFrame, dest: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Append the stream to ``dest``, resuming from ``checkpoint`` (continuously with ``every``)."""
    writer = (
        rows.writeStream.format("parquet")
        .option("path", dest)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start(writer, every)


def order_changes_stream_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ``coffee_orders`` into an append-only destination; the destination afterwards."""
    work = work_dir(spark, "order_changes_stream_append")
    dest = fs.join(work, "orders")
    append_stream(table_stream(spark, source_dir, "coffee_orders"), dest, fs.join(work, "_checkpoint"))
    return spark.read.parquet(dest)


ORDER_CHANGES_STREAM_APPEND_SQL = "SELECT * FROM coffee_orders"
