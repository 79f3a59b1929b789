"""Landing zone for feed versions: ``<root>/<feed_code>/<version>/``.

A version is landed when its archive is written unchanged and a completion
marker is written after it; the marker records the archive's length, MD5 and
response status. A folder without the marker is a half-written version and
counts as not landed, so a rerun lands it again and overwrites it.
"""

from __future__ import annotations

import datetime as _dt
import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from landfall import fs
from landfall.session import ship_package
from landfall.sources.archives import open_zip

MARKER = "_LANDED.json"
ARCHIVE_NAME = "transit.zip"

REPORT_SCHEMA = StructType(
    [
        StructField("feed_code", StringType()),
        StructField("version", LongType()),
        StructField("status", StringType()),
        StructField("http_status", IntegerType()),
        StructField("length", LongType()),
        StructField("md5", StringType()),
    ]
)

LANDED_SCHEMA = StructType(
    [
        StructField("feed_code", StringType()),
        StructField("version", LongType()),
        StructField("http_status", IntegerType()),
        StructField("length", LongType()),
        StructField("md5", StringType()),
    ]
)


def version_folder(root: str, feed_code: str, version: int) -> str:
    return fs.join(root, feed_code, str(int(version)))


def land_one(root: str, feed_code: str, version: int, http_status, content, name: str = ARCHIVE_NAME):
    """Land one response; returns ``(status, length, md5)``."""
    if http_status != 200:
        return "http_error", None, None
    z = open_zip(content)
    if z is None:
        return "bad_archive", None, None
    z.close()
    folder = version_folder(root, feed_code, version)
    length, md5 = fs.write_bytes(fs.join(folder, name), bytes(content))
    marker = {
        "feed_code": feed_code,
        "version": int(version),
        "file": name,
        "length": length,
        "md5": md5,
        "http_status": int(http_status),
        "landed_at": _dt.datetime.now(_dt.timezone.utc).isoformat(),
    }
    fs.write_text_atomic(fs.join(folder, MARKER), json.dumps(marker))
    return "landed", length, md5


def land_archives(fetched: DataFrame, root: str) -> DataFrame:
    """Land every usable response of ``feed_code, version, http_status, content``.

    Returns the report ``feed_code, version, status, http_status, length, md5``
    with status ``landed``, ``http_error`` or ``bad_archive``. The frame
    writes files when evaluated: materialize it once (the loads below
    checkpoint it) so that the writes happen a single time.
    """

    def run(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                status = None if pd.isna(r["http_status"]) else int(r["http_status"])
                st, length, md5 = land_one(root, r["feed_code"], int(r["version"]), status, r["content"])
                rows.append((r["feed_code"], int(r["version"]), st, status, length, md5))
            out = pd.DataFrame(rows, columns=[f.name for f in REPORT_SCHEMA.fields])
            if len(out):
                yield out

    ship_package(fetched.sparkSession)
    return fetched.select("feed_code", "version", "http_status", "content").mapInPandas(run, REPORT_SCHEMA)


def landed_among(versions: DataFrame, root: str) -> DataFrame:
    """``feed_code, version, http_status, length, md5`` of those of ``versions`` that have a marker.

    Only the markers of these versions are looked up, on the executors, however
    much else has been landed.
    """

    def run(batches):
        for pdf in batches:
            rows = []
            for feed, version in zip(pdf["feed_code"], pdf["version"]):
                marker = fs.join(version_folder(root, feed, version), MARKER)
                if fs.exists(marker):
                    m = fs.read_json(marker)
                    rows.append((feed, version, m.get("http_status"), m.get("length"), m.get("md5")))
            if rows:
                yield pd.DataFrame(rows, columns=[f.name for f in LANDED_SCHEMA.fields])

    spark = versions.sparkSession
    ship_package(spark)
    wanted = versions.select("feed_code", "version").distinct().repartition(spark.sparkContext.defaultParallelism)
    return wanted.mapInPandas(run, LANDED_SCHEMA)


def landed(spark: SparkSession, root: str) -> DataFrame:
    """``feed_code, version, http_status, length, md5`` of every version with a marker.

    The feed folders are listed on the driver (one entry per feed); each
    feed's version folders are listed and their markers read by the executors.
    """
    feeds = [name for name, is_folder in fs.list_children(root) if is_folder and not name.startswith(("_", "."))]
    if not feeds:
        return spark.createDataFrame([], LANDED_SCHEMA)

    def run(batches):
        for pdf in batches:
            rows = []
            for feed in pdf["feed_code"]:
                for name, is_folder in fs.list_children(fs.join(root, feed)):
                    if not (is_folder and name.isdigit()):
                        continue
                    marker = fs.join(root, feed, name, MARKER)
                    if not fs.exists(marker):
                        continue
                    m = fs.read_json(marker)
                    rows.append((feed, int(name), m.get("http_status"), m.get("length"), m.get("md5")))
            out = pd.DataFrame(rows, columns=[f.name for f in LANDED_SCHEMA.fields])
            if len(out):
                yield out

    ship_package(spark)
    n = max(1, min(len(feeds), spark.sparkContext.defaultParallelism))
    listing = spark.createDataFrame([(f,) for f in feeds], "feed_code string").repartition(n)
    return listing.mapInPandas(run, LANDED_SCHEMA)


def landed_summary(landed_df: DataFrame) -> DataFrame:
    """``feed_code, landed_count, newest_version`` (versions compared as integers)."""
    return landed_df.groupBy("feed_code").agg(
        F.count(F.lit(1)).alias("landed_count"), F.max("version").alias("newest_version")
    )
