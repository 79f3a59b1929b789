"""Land a bucket's put events as they stream in, one folder per event date.

Each put under the prefix lands its body at ``<dest>/<event date>/<key
without prefix>``; a later put of the same key on the same date replaces the
file, a delete changes nothing. Events may arrive out of time order, so the
loader keeps a state table, ``<dest>/_state/batch=<id>/event_month=<m>``, of
the event time behind every landed file; a put lands only when it is newer
than what is there. Each batch reads only the state of the months it touches
(partition pruning), so its cost follows the batch rather than the whole
history. Files are written before the batch's state rows, and a replayed
batch recomputes the same winners, so a restart neither loses nor doubles a
landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from landfall import fs
from landfall.operators.joins import bounded_broadcast
from landfall.session import work_dir
from landfall.sinks.objects import copy_into
from landfall.sources import objects
from landfall.streaming.sources import start, table_stream

STATE = "_state"
STATE_SCHEMA = "target string, event_time timestamp_ntz, event_date string, batch long, event_month string"


def _landed_state(spark: SparkSession, dest: str, dates: list[str], batch_id: int) -> DataFrame | None:
    """Event time behind each file of the given dates that batches before ``batch_id`` landed.

    A batch that runs again must not see its own rows, or it would take its files for landed.
    """
    state = fs.join(dest, STATE)
    if not fs.exists(state) or not dates:
        return None
    months = sorted({d[:7] for d in dates})
    return (
        spark.read.schema(STATE_SCHEMA).parquet(state)
        .where((F.col("batch") < batch_id) & F.col("event_month").cast("string").isin(months) & F.col("event_date").isin(dates))
        .groupBy("target")
        .agg(F.max("event_time").alias("landed_time"))
    )


def land_events(
    events: DataFrame, dest: str, checkpoint: str, prefix: str, every: str | None = None
) -> StreamingQuery | None:
    """Run the landing stream over everything available now, or continuously with ``every``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        puts = batch.where((F.col("op") == "put") & F.col("object_key").startswith(prefix)).select(
            F.date_format("event_time", "yyyy-MM-dd").alias("event_date"),
            F.substring("object_key", len(prefix) + 1, 1 << 30).alias("key_path"),
            "event_time",
            "body",
        )
        puts = puts.where(F.length("key_path") > 0).withColumn(
            "target", F.concat_ws("/", "event_date", "key_path")
        )
        # The last put per file, found on metadata (reduced map-side), then its body.
        last = puts.groupBy("target").agg(F.max("event_time").alias("event_time"))
        winners = puts.join(bounded_broadcast(last), ["target", "event_time"])
        # The days this micro-batch touches: bounded by the days in one batch.
        dates = [r[0] for r in puts.select("event_date").distinct().collect()]
        state = _landed_state(spark, dest, dates, batch_id)
        if state is not None:
            winners = winners.join(state, "target", "left").where(
                F.col("landed_time").isNull() | (F.col("event_time") > F.col("landed_time"))
            )
        written = copy_into(winners.select(F.col("target").alias("rel_path"), "body"), dest)
        times = winners.select("target", "event_time", "event_date", F.substring("event_date", 1, 7).alias("event_month"))
        times.join(written.select(F.col("rel_path").alias("target")), "target").write.mode("overwrite").partitionBy(
            "event_month"
        ).parquet(fs.join(dest, STATE, f"batch={batch_id}"))

    writer = (
        events.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, every)


def landed_files(spark: SparkSession, dest: str) -> DataFrame:
    """``event_date, rel_path, length, md5`` of every landed file."""
    files = objects.file_digests(spark, dest).where(~F.col("rel_path").startswith(STATE + "/"))
    parts = F.split(F.col("rel_path"), "/", 2)
    return files.select(
        F.to_date(parts.getItem(0)).alias("event_date"), parts.getItem(1).alias("rel_path"), "length", "md5"
    )


PREFIX = "organization/sales/"


def object_events_stream_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ``bucket_objects`` and land each put by event date; the landed files afterwards."""
    work = work_dir(spark, "object_events_stream_landing")
    dest = fs.join(work, "landing")
    land_events(table_stream(spark, source_dir, "bucket_objects"), dest, fs.join(work, "_checkpoint"), PREFIX)
    return landed_files(spark, dest)


OBJECT_EVENTS_STREAM_LANDING_SQL = f"""
SELECT DISTINCT CAST(event_time AS DATE) AS event_date, substr(object_key, {len(PREFIX) + 1}) AS rel_path,
       CAST(octet_length(body) AS BIGINT) AS length, md5(body) AS md5
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY CAST(event_time AS DATE), object_key ORDER BY event_time DESC) AS rn
    FROM bucket_objects WHERE op = 'put' AND starts_with(object_key, '{PREFIX}'))
WHERE rn = 1
"""
