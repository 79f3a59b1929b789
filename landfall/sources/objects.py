"""Object stores: listings, object state at a time, and object bytes.

Two kinds of source:

* a bucket's event log (``bucket, object_key, event_time, op, size, etag,
  body``), where an object exists at ``T`` when its latest event at or
  before ``T`` is a put. The state at one or two times is a single aggregate
  over the metadata columns; bodies are fetched afterwards only for the
  objects that exist, through a broadcast of their keys when bounded.
* a real prefix on any file system ``pyarrow.fs`` reaches (local, HDFS, S3,
  GCS). Executors list it level by level; unlike Spark's
  ``binaryFile`` source it keeps empty files and names starting with ``_``
  or ``.``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from landfall import fs
from landfall.operators.joins import bounded_broadcast
from landfall.session import ensure_checkpoint_dir, ship_package

_STATE_FIELDS = ["event_time", "op", "size", "etag"]


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _under(prefix: str) -> Column:
    return F.col("object_key").startswith(prefix)


def _latest_as_of(at: str) -> Column:
    return F.max(F.when(F.col("event_time") <= _ts(at), F.struct(*_STATE_FIELDS)))


def bucket_state(events: DataFrame, at: str, prefix: str = "") -> DataFrame:
    """Objects that exist at ``at``: ``object_key, size, last_modified, etag``.

    Keys are compared byte for byte (case and spaces matter).
    """
    latest = (
        events.where(_under(prefix) & (F.col("event_time") <= _ts(at)))
        .select("object_key", *_STATE_FIELDS)
        .groupBy("object_key")
        .agg(F.max(F.struct(*_STATE_FIELDS)).alias("s"))
    )
    return latest.where(F.col("s.op") == "put").select(
        "object_key",
        F.col("s.size").alias("size"),
        F.col("s.event_time").alias("last_modified"),
        F.col("s.etag").alias("etag"),
    )


def bucket_changes(events: DataFrame, before: str, after: str, prefix: str = "") -> DataFrame:
    """Objects ``added``, ``removed`` or ``changed`` (different etag) between two times.

    Both states come from one aggregate over the log, so there is no join.
    """
    states = (
        events.where(_under(prefix) & (F.col("event_time") <= _ts(after)))
        .select("object_key", *_STATE_FIELDS)
        .groupBy("object_key")
        .agg(_latest_as_of(before).alias("s1"), _latest_as_of(after).alias("s2"))
    )
    e1 = F.col("s1.op") == "put"
    e2 = F.col("s2.op") == "put"
    old = F.when(e1, F.col("s1.etag"))
    new = F.when(e2, F.col("s2.etag"))
    change = (
        F.when(e1 & e2 & ~old.eqNullSafe(new), "changed")
        .when(e2 & ~F.coalesce(e1, F.lit(False)), "added")
        .when(e1 & ~F.coalesce(e2, F.lit(False)), "removed")
    )
    return (
        states.select("object_key", change.alias("change"), old.alias("old_etag"), new.alias("new_etag"))
        .where(F.col("change").isNotNull())
    )


def bucket_states(events: DataFrame, times: dict[str, str], prefix: str = "") -> DataFrame:
    """Objects existing at each of several times: ``label, object_key, size, last_modified, etag``.

    ``times`` maps a label to a time. One aggregate computes every time's state
    (a conditional ``max`` per time, reduced map-side before the shuffle), so
    the log is read and shuffled once whatever the number of times.
    """
    labels = list(times)
    latest_end = max(times.values())
    states = (
        events.where(_under(prefix) & (F.col("event_time") <= _ts(latest_end)))
        .select("object_key", *_STATE_FIELDS)
        .groupBy("object_key")
        .agg(*[_latest_as_of(times[lab]).alias(f"s{i}") for i, lab in enumerate(labels)])
    )
    per_time = F.array(*[F.struct(F.lit(lab).alias("label"), F.col(f"s{i}").alias("s")) for i, lab in enumerate(labels)])
    return (
        states.select("object_key", F.inline(per_time))
        .where(F.col("s.op") == "put")
        .select(
            "label",
            "object_key",
            F.col("s.size").alias("size"),
            F.col("s.event_time").alias("last_modified"),
            F.col("s.etag").alias("etag"),
        )
    )


def bucket_bodies(events: DataFrame, state: DataFrame, prefix: str = "") -> DataFrame:
    """``object_key, rel_path, body`` for each object of ``state`` (from its latest put).

    ``rel_path`` is the key without ``prefix``. Extra columns of ``state``
    (such as the ``label`` of :func:`bucket_states`) are kept. The wanted
    ``(key, time)`` rows are broadcast when their number is bounded, so the
    log's bodies are read once and never shuffled.
    """
    extra = [c for c in state.columns if c not in ("object_key", "size", "last_modified", "etag")]
    wanted = bounded_broadcast(state.select(*extra, "object_key", F.col("last_modified").alias("event_time")))
    puts = events.where(_under(prefix) & (F.col("op") == "put")).select("object_key", "event_time", "body")
    return puts.join(wanted, ["object_key", "event_time"]).select(
        *extra, "object_key", F.substring(F.col("object_key"), len(prefix) + 1, 1 << 30).alias("rel_path"), "body"
    )


# --- real prefixes ---------------------------------------------------------------------------

MANIFEST_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("rel_path", StringType()),
        StructField("length", LongType()),
        StructField("modified", TimestampNTZType()),
    ]
)


FOUND_SCHEMA = StructType([*MANIFEST_SCHEMA.fields, StructField("is_folder", BooleanType())])


def _children(prefix: str, folders: DataFrame) -> DataFrame:
    """What lies directly in each of ``folders`` (``rel_path`` under ``prefix``): files and sub-folders."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder in batch["rel_path"]:
                for part in fs.list_entries(fs.join(prefix, folder) if folder else prefix):
                    rows = []
                    for name, is_folder, size, mtime in part:
                        rel = f"{folder}/{name}" if folder else name
                        when = _dt.datetime.fromtimestamp(mtime, _dt.timezone.utc).replace(tzinfo=None) if mtime else None
                        rows.append((fs.join(prefix, rel), rel, None if is_folder else size, when, is_folder))
                    yield pd.DataFrame(rows, columns=[f.name for f in FOUND_SCHEMA]).astype({"length": "Int64"})

    return folders.select("rel_path").mapInPandas(run, FOUND_SCHEMA)


def list_objects(spark: SparkSession, prefix: str) -> DataFrame:
    """Every file under ``prefix``: ``path, rel_path, length, modified`` (UTC); no rows if it doesn't exist.

    Folders are listed level by level on the executors. The folders found on one
    level are dealt out to list the next, so no name passes through the driver,
    however many files or folders there are.
    """
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    found = _children(prefix, spark.createDataFrame([("",)], "rel_path string")).checkpoint()
    levels = [found]
    while not (folders := found.where("is_folder")).isEmpty():
        found = _children(prefix, folders.repartition(spark.sparkContext.defaultParallelism)).checkpoint()
        levels.append(found)
    return reduce(DataFrame.unionByName, levels).where("NOT is_folder").drop("is_folder")


def read_objects(manifest: DataFrame) -> DataFrame:
    """Adds ``content``: the bytes of the file at ``path`` (never decoded)."""
    schema = StructType(list(manifest.schema.fields)).add("content", BinaryType())

    def run(batches):
        for pdf in batches:
            for at, path in enumerate(pdf["path"]):  # one file at a time is held in memory
                yield pdf.iloc[[at]].assign(content=[fs.read_bytes(path)])

    ship_package(manifest.sparkSession)
    return manifest.repartition(manifest.sparkSession.sparkContext.defaultParallelism).mapInPandas(run, schema)


def digests(files: DataFrame) -> DataFrame:
    """Adds ``length`` and ``md5`` of the file at ``path``, hashed by the executors in chunks."""
    schema = StructType([*files.schema.fields, StructField("length", LongType()), StructField("md5", StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(map(fs.digest, batch["path"]), columns=["length", "md5"], index=batch.index)
            yield pd.concat([batch, found], axis=1)

    ship_package(files.sparkSession)
    # Spread the listed files (metadata only) so reading and hashing run in parallel.
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism).mapInPandas(run, schema)


def file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``rel_path, length, md5`` of every file under ``folder``."""
    return digests(list_objects(spark, folder).select("path", "rel_path")).drop("path")
