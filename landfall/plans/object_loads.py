"""Object-store full loads from a bucket's event log.

The bucket is the log ``bucket_objects``; the state of the prefix at a time is
derived from it (:mod:`landfall.sources.objects`). A snapshot load makes
``<dest>/sales/snapshot`` mirror the prefix; a dated load fills
``<dest>/sales/<yyyy-mm-dd>`` for its ingestion date only.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import fs
from landfall.plans.common import table_path
from landfall.session import ensure_checkpoint_dir, work_dir
from landfall.sinks import snapshots
from landfall.sinks.objects import copy_files, copy_into, load_folder, stage_files, staging_folder, swap_in
from landfall.sources import objects

PREFIX = "organization/sales/"
# Listing time of the single-time jobs, and the two times of the snapshot runs.
LISTING_TIME = "2024-10-01 00:00:00"
T1 = "2024-06-01 00:00:00"
T2 = "2024-12-01 00:00:00"


def bucket_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "bucket_objects"))


def object_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Objects under the prefix at 2024-10-01, with size, last-modified time and etag."""
    return objects.bucket_state(bucket_events(spark, source_dir), LISTING_TIME, PREFIX)


def _state_sql(at: str) -> str:
    return f"""
SELECT object_key, size, event_time AS last_modified, etag FROM (
    SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY event_time DESC) AS rn
    FROM bucket_objects
    WHERE starts_with(object_key, '{PREFIX}') AND event_time <= TIMESTAMP '{at}')
WHERE rn = 1 AND op = 'put'
"""


OBJECT_LISTING_SQL = _state_sql(LISTING_TIME)


def object_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of each object listed at 2024-10-01: their length and MD5."""
    events = bucket_events(spark, source_dir)
    state = objects.bucket_state(events, LISTING_TIME, PREFIX)
    return objects.bucket_bodies(events, state, PREFIX).select(
        "object_key", F.length("body").cast("bigint").alias("length"), F.md5("body").alias("md5")
    )


def _bodies_sql(at: str) -> str:
    return f"""
SELECT s.object_key, substr(s.object_key, {len(PREFIX) + 1}) AS rel_path, b.body
FROM ({_state_sql(at)}) s
JOIN bucket_objects b
  ON b.object_key = s.object_key AND b.event_time = s.last_modified AND b.op = 'put'
"""


OBJECT_READ_SQL = f"""
SELECT DISTINCT object_key, CAST(octet_length(body) AS BIGINT) AS length, md5(body) AS md5
FROM ({_bodies_sql(LISTING_TIME)})
"""


def load_snapshot(events: DataFrame, dest: str, at: str, prefix: str = PREFIX) -> DataFrame:
    """Make ``<dest>/sales/snapshot`` hold exactly the objects that exist at ``at``."""
    state = objects.bucket_state(events, at, prefix)
    return load_folder(objects.bucket_bodies(events, state, prefix), fs.join(dest, "sales", "snapshot"))


def snapshot_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two snapshot runs (2024-06-01, then 2024-12-01); the snapshot's files afterwards."""
    dest = work_dir(spark, "snapshot_full_load")
    events = bucket_events(spark, source_dir)
    for at in (T1, T2):
        load_snapshot(events, dest, at)
    return objects.file_digests(spark, fs.join(dest, "sales", "snapshot"))


SNAPSHOT_FULL_LOAD_SQL = f"""
SELECT DISTINCT rel_path, CAST(octet_length(body) AS BIGINT) AS length, md5(body) AS md5
FROM ({_bodies_sql(T2)})
"""


def snapshot_prefix(spark: SparkSession, prefix: str, folder: str) -> DataFrame:
    """Make ``folder`` mirror every file under a real ``prefix`` (any file system).

    The prefix is listed by the executors (empty files and names starting
    with ``_`` or ``.`` included), every file is copied in chunks into a
    staging folder, and the staging folder then replaces ``folder`` whole.
    Returns the manifest of the copy.
    """
    staged, manifest = stage_files(objects.list_objects(spark, prefix), folder)
    swap_in(staged, folder)
    return manifest


def dated_prefix(spark: SparkSession, prefix: str, dest: str, ingestion_date: str) -> DataFrame:
    """Copy every file under a real ``prefix`` into ``<dest>/<ingestion_date>``, replacing that date only."""
    return snapshot_prefix(spark, prefix, fs.join(dest, ingestion_date))


def load_dated(events: DataFrame, dest: str, ingestion_date: str, prefix: str = PREFIX) -> DataFrame:
    """Copy the objects existing at the end of ``ingestion_date`` into ``<dest>/sales/<date>``."""
    end = f"{ingestion_date} 23:59:59.999999"
    state = objects.bucket_state(events, end, prefix)
    return load_folder(objects.bucket_bodies(events, state, prefix), fs.join(dest, "sales", ingestion_date))


def load_dated_range(events: DataFrame, dest: str, dates: list[str], prefix: str = PREFIX) -> None:
    """Dated loads for several ingestion dates at once, each date's folder replaced whole.

    Every date's state comes from one aggregate over the log, all files are
    copied by one job into per-date staging folders, and each date's folder is
    then swapped in. The result equals running :func:`load_dated` per date.
    """
    states = objects.bucket_states(events, {d: f"{d} 23:59:59.999999" for d in dates}, prefix)
    bodies = objects.bucket_bodies(events, states, prefix)
    root = fs.join(dest, "sales")
    staged = {d: staging_folder(fs.join(root, d)) for d in dates}
    for folder in staged.values():
        fs.delete_dir(folder)
    copy_into(bodies.select(F.concat_ws("/", "label", "rel_path").alias("rel_path"), "body"), fs.join(root, "_staging"))
    for d in dates:
        swap_in(staged[d], fs.join(root, d))


def _month_starts(year: int) -> list[str]:
    return [_dt.date(year, m, 1).isoformat() for m in range(1, 13)]


def dated_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """A dated load on the first of each month of 2024, then 2024-07-01 again."""
    dest = work_dir(spark, "dated_full_load")
    events = bucket_events(spark, source_dir)
    load_dated_range(events, dest, _month_starts(2024))
    load_dated(events, dest, "2024-07-01")
    files = objects.file_digests(spark, fs.join(dest, "sales"))
    parts = F.split(F.col("rel_path"), "/", 2)
    return files.where(~F.col("rel_path").startswith("_staging/")).select(
        F.to_date(parts.getItem(0)).alias("ingestion_date"),
        parts.getItem(1).alias("rel_path"),
        "length",
        "md5",
    )


DATED_FULL_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT DATE '{d}' AS ingestion_date, rel_path, CAST(octet_length(body) AS BIGINT) AS length,
       md5(body) AS md5 FROM ({_bodies_sql(d + ' 23:59:59.999999')})"""
    for d in _month_starts(2024)
)


def publish_bucket(events: DataFrame, root: str, at: str, label: str, prefix: str = PREFIX) -> bool:
    """Publish the objects that exist at ``at`` as snapshot ``label``, copying only what the one before lacks."""
    state = objects.bucket_state(events, at, prefix)
    version = F.concat_ws(":", "etag", "size")
    state = state.withColumn("rel_path", F.substring("object_key", len(prefix) + 1, 1 << 30)).withColumn("version", version)

    def copy(new: DataFrame, folder: str) -> DataFrame:
        return copy_into(objects.bucket_bodies(events, new.drop("rel_path", "version"), prefix), folder)

    return snapshots.publish(state, copy, root, label)


def publish_prefix(spark: SparkSession, prefix: str, root: str, label: str) -> bool:
    """Publish every file under a real ``prefix`` as snapshot ``label``; a file with the same size and time is not copied again."""
    ensure_checkpoint_dir(spark)
    files = objects.list_objects(spark, prefix).withColumn("version", F.concat_ws(":", "length", "modified"))
    return snapshots.publish(files, lambda new, folder: copy_files(new, folder).checkpoint(), root, label)


def snapshot_version_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """A snapshot for the first of each month from 2024-02 to 2025-01: every file, and whether it was copied for it."""
    root = work_dir(spark, "snapshot_version_publish")
    events = bucket_events(spark, source_dir)
    for day in SNAPSHOT_DAYS:
        publish_bucket(events, root, f"{day} 00:00:00", day)
    return snapshots.read_snapshots(spark, root).withColumn("label", F.to_date("label")).withColumnRenamed("label", "snapshot_date")


SNAPSHOT_DAYS = [*_month_starts(2024)[1:], "2025-01-01"]

SNAPSHOT_VERSION_PUBLISH_SQL = "WITH files AS (" + " UNION ALL ".join(
    f"SELECT DISTINCT DATE '{d}' AS snapshot_date, rel_path, octet_length(body) AS length, md5(body) AS md5 FROM ({_bodies_sql(d + ' 00:00:00')})"
    for d in SNAPSHOT_DAYS
) + """)
SELECT f.snapshot_date, f.rel_path, CAST(f.length AS BIGINT) AS length, f.md5, b.md5 IS NULL AS copied
FROM files f LEFT JOIN files b
  ON b.snapshot_date = f.snapshot_date - INTERVAL 1 MONTH AND b.rel_path = f.rel_path AND b.md5 = f.md5
"""


def object_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Objects added, changed or removed between 2024-06-01 and 2024-12-01."""
    return objects.bucket_changes(bucket_events(spark, source_dir), T1, T2, PREFIX)


OBJECT_CHANGE_REPORT_SQL = f"""
SELECT coalesce(a.object_key, b.object_key) AS object_key,
       CASE WHEN a.object_key IS NULL THEN 'added' WHEN b.object_key IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       a.etag AS old_etag, b.etag AS new_etag
FROM ({_state_sql(T1)}) a FULL OUTER JOIN ({_state_sql(T2)}) b ON a.object_key = b.object_key
WHERE a.object_key IS NULL OR b.object_key IS NULL OR a.etag IS DISTINCT FROM b.etag
"""
