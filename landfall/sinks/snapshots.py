"""Snapshots published through manifests: whole for readers on any store, with unchanged files copied once.

A snapshot is a manifest, a table that lists its files and where each is
stored, and a small pointer that names the manifest. Files and manifest get
fresh paths, and the pointer is written last as one object, so no folder is
ever moved, replaced or deleted: readers see a snapshot whole or not at all,
earlier ones stay readable, and what a stopped run left behind is never listed.

    <root>/files/<run>/<rel_path>     copied files
    <root>/manifests/<run>/           rel_path, version, length, md5, path, copied
    <root>/snapshots/<label>.json     the pointer
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import fs
from landfall.sources.objects import digests

MANIFEST = "rel_path string, version string, length bigint, md5 string, path string, copied boolean"


def published(root: str) -> list[str]:
    """Labels of the snapshots that readers can see, in order."""
    return sorted(name[: -len(".json")] for name, _ in fs.list_children(fs.join(root, "snapshots")) if not name.startswith("."))


def read_manifest(spark: SparkSession, root: str, label: str) -> DataFrame:
    """The files of one snapshot; ``path`` is where each is stored."""
    run = fs.read_json(fs.join(root, "snapshots", f"{label}.json"))["run"]
    return spark.read.schema(MANIFEST).parquet(fs.join(root, "manifests", run))


def publish(state: DataFrame, copy: Callable[[DataFrame, str], DataFrame], root: str, label: str) -> bool:
    """Publish the objects of ``state`` as snapshot ``label``; false if that label is published already.

    ``state`` holds ``rel_path`` and ``version``, a text that changes whenever
    the object's bytes do. ``copy`` takes the rows that the snapshot before
    lacks and a folder, writes their files there and returns ``rel_path,
    length, md5`` of each. Labels sort in order of time.
    """
    spark = state.sparkSession
    before = [x for x in published(root) if x < label]
    if label in published(root):
        return False
    run = f"{label}-{uuid.uuid4().hex[:12]}"
    stored = read_manifest(spark, root, before[-1]) if before else spark.createDataFrame([], MANIFEST)
    stored = stored.drop("copied")
    same = ["rel_path", "version"]
    kept = stored.join(state.select(same), same, "left_semi").withColumn("copied", F.lit(False))
    new = state.join(stored.select(same), same, "left_anti")
    folder = fs.join(root, "files", run)
    written = copy(new, folder).join(new.select(same), "rel_path")
    path = F.concat(F.lit(folder + "/"), "rel_path")
    added = written.select(*same, "length", "md5", path.alias("path"), F.lit(True).alias("copied"))
    kept.select(added.columns).unionByName(added).write.parquet(fs.join(root, "manifests", run))
    fs.write_text_atomic(fs.join(root, "snapshots", f"{label}.json"), f'{{"run": "{run}"}}')
    return True


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """``label, rel_path, length, md5, copied`` of every file in every snapshot, as its bytes are now.

    A file that several snapshots share is read once.
    """
    labels = published(root)
    whole = spark.createDataFrame([], MANIFEST).withColumn("label", F.lit(""))
    for label in labels:
        whole = whole.unionByName(read_manifest(spark, root, label).withColumn("label", F.lit(label)))
    found = digests(whole.select("path").distinct())
    return whole.drop("length", "md5").join(found, "path").select("label", "rel_path", "length", "md5", "copied")
