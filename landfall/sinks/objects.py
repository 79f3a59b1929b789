"""Object sinks: write bytes unchanged, and publish whole folders.

``write_objects`` writes each row's bytes to ``<folder>/<rel_path>`` from
the executors and returns a manifest with the length and MD5 of what was
written. ``load_folder`` stages a complete copy next to the destination
folder and then swaps it in, so readers see either the previous folder or
the new one, never a half-copied mix. The staging area belongs to the loader
(``<parent>/_staging/<name>``): a rerun after a stop clears it first.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from landfall import fs
from landfall.session import ensure_checkpoint_dir, ship_package

WRITTEN_SCHEMA = StructType(
    [StructField("rel_path", StringType()), StructField("length", LongType()), StructField("md5", StringType())]
)


def write_objects(df: DataFrame, folder: str, rel_path: str = "rel_path", content: str = "body") -> DataFrame:
    """Write ``content`` bytes to ``<folder>/<rel_path>`` for every row (lazy; see :func:`copy_into`).

    A folder can't hold a path that is empty or ends in ``/``: it is reported with a null length and not written.
    """

    def run(batches):
        for pdf in batches:
            rows = []
            for rel, data in zip(pdf[rel_path], pdf[content]):
                if rel is None or rel == "" or rel.endswith("/"):
                    rows.append((rel, None, None))
                    continue
                length, md5 = fs.write_bytes(fs.join(folder, rel), bytes(data) if data is not None else b"")
                rows.append((rel, length, md5))
            out = pd.DataFrame(rows, columns=["rel_path", "length", "md5"]).astype({"length": "Int64"})
            if len(out):
                yield out

    ship_package(df.sparkSession)
    return df.select(rel_path, content).mapInPandas(run, WRITTEN_SCHEMA)


def copy_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Copy each file at ``path`` to ``<folder>/<rel_path>`` in chunks, on the executors.

    The bytes go from source to destination inside one task without passing
    through the JVM, so files of any size are copied unchanged. Returns
    ``rel_path, length, md5`` of what was written (lazy; see :func:`stage_files`).
    """

    def run(batches):
        import hashlib

        for pdf in batches:
            rows = []
            for src, rel in zip(pdf["path"], pdf["rel_path"]):
                src_fs, src_path = fs.resolve(src)
                dst_fs, dst_path = fs.resolve(fs.join(folder, rel))
                dst_fs.create_dir(dst_path.rsplit("/", 1)[0], recursive=True)
                h, n = hashlib.md5(), 0
                with src_fs.open_input_stream(src_path) as fin, dst_fs.open_output_stream(dst_path) as fout:
                    while True:
                        block = fin.read(1 << 22)
                        if not block:
                            break
                        fout.write(block)
                        h.update(block)
                        n += len(block)
                rows.append((rel, n, h.hexdigest()))
            out = pd.DataFrame(rows, columns=["rel_path", "length", "md5"])
            if len(out):
                yield out

    ship_package(manifest.sparkSession)
    # Spread the listed files (metadata only) so copies run in parallel.
    spread = manifest.select("path", "rel_path").repartition(manifest.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(run, WRITTEN_SCHEMA)


def stage_files(manifest: DataFrame, folder: str) -> tuple[str, DataFrame]:
    """Copy the listed files into the loader's staging folder for ``folder``."""
    staged = staging_folder(folder)
    fs.delete_dir(staged)
    ensure_checkpoint_dir(manifest.sparkSession)
    return staged, copy_files(manifest, staged).checkpoint(eager=True)


def copy_into(df: DataFrame, folder: str, rel_path: str = "rel_path", content: str = "body") -> DataFrame:
    """Write the objects now and return the fixed manifest of what was written."""
    ensure_checkpoint_dir(df.sparkSession)
    return write_objects(df, folder, rel_path, content).checkpoint(eager=True)


def staging_folder(folder: str) -> str:
    parent, _, name = folder.rstrip("/").rpartition("/")
    return fs.join(parent, "_staging", name)


def stage_folder(df: DataFrame, folder: str, rel_path: str = "rel_path", content: str = "body") -> tuple[str, DataFrame]:
    """Copy the objects into the loader's staging folder for ``folder``."""
    finish_swap(folder)
    staged = staging_folder(folder)
    fs.delete_dir(staged)
    return staged, copy_into(df, staged, rel_path, content)


def swap_in(staged: str, folder: str) -> None:
    """Replace ``folder`` as a whole with the staged copy.

    The old folder is set aside and goes only when the new one is in its place,
    so a stop in between leaves one of the two whole (see :func:`finish_swap`).
    """
    finish_swap(folder)
    if fs.exists(folder):
        fs.move(folder, aside(folder))
    if fs.exists(staged):
        fs.move(staged, folder)
    else:
        fs.make_dirs(folder)
    fs.delete_dir(aside(folder))


def aside(folder: str) -> str:
    return staging_folder(folder) + ".previous"


def finish_swap(folder: str) -> None:
    """Settle a swap that was stopped: put the old folder back if the new one had not come in."""
    if not fs.exists(aside(folder)):
        return
    if fs.exists(folder):
        fs.delete_dir(aside(folder))
    else:
        fs.move(aside(folder), folder)


def load_folder(df: DataFrame, folder: str, rel_path: str = "rel_path", content: str = "body") -> DataFrame:
    """Make ``folder`` hold exactly the given objects: stage a full copy, then swap it in."""
    staged, manifest = stage_folder(df, folder, rel_path, content)
    swap_in(staged, folder)
    return manifest
