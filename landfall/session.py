"""Session-level helpers: where a job may keep its working files.

Jobs that stage data, land files or cut lineage do so under the shared folder
the cluster names in ``spark.checkpoint.dir`` (or the one set with
``SparkContext.setCheckpointDir``). The library never picks a machine-local
temporary folder by itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared working folder of this session.

    It is ``spark.checkpoint.dir`` (or the folder set with
    ``SparkContext.setCheckpointDir``). When the session names neither, a
    folder under the session's table warehouse (``spark.sql.warehouse.dir``)
    is used and set as the checkpoint folder, since the warehouse is the
    storage the cluster already shares for tables. A warehouse on a local disk
    is shared only in local mode; elsewhere it is refused.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_landfall_work"
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``df.checkpoint()`` use the same folder as :func:`checkpoint_root`."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, under the shared working folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application).

    Operators that run Python on executors (archives, objects, sheets of bytes)
    call this first. The package is zipped into the shared working folder and
    added with ``addPyFile``, which also serves clusters where it is not
    installed on the executors.
    """
    import io
    import os
    import zipfile

    import landfall

    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    root = os.path.dirname(os.path.abspath(landfall.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    from landfall import fs

    target = f"{checkpoint_root(spark)}/_pyfiles/landfall-{uuid.uuid4().hex[:8]}.zip"
    fs.write_bytes(target, buf.getvalue())
    spark.sparkContext.addPyFile(target)
    _shipped.add(app)
