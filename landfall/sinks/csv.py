"""CSV sink: flat tables written so every value survives a read back.

Dialect: a header row, UTF-8, ``"`` as both quote and escape, no trimming of
leading or trailing spaces, timestamps with microseconds. A null is written
as an unquoted empty field and an empty string as ``""``; the reader keeps
them apart by giving ``nullValue`` a sentinel (the NUL character) that text
never holds, so an unquoted empty field is the only null. Quoted fields may
hold commas and line breaks, so files are read back with ``multiLine``.

Publishing: a file is written under a staging folder next to the destination
folder, then moved in place. The destination folder therefore only ever holds
complete files, and a rerun after a stop overwrites its own staging copy.
A CSV "file" is a folder of part files by default, written in parallel; with
``single_file`` the parts are coalesced and the one part is moved to the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from landfall import fs

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT + "XXX",
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = dict(WRITE_OPTIONS, multiLine="true", nullValue="\u0000", mode="FAILFAST")

STAGING_FOLDER = "_staging"

# Quoted line breaks keep readers from splitting a part file, so one task reads it whole. Parts hold no more rows than this.
PART_ROWS = 250_000


def check_flat(df: DataFrame) -> None:
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (StructType, ArrayType, MapType))]
    if nested:
        raise ValueError(f"CSV needs flat columns; flatten these first: {nested}")


def write_options(df: DataFrame) -> dict[str, str]:
    """The dialect for ``df``: in a single column a null is written as the sentinel, as readers skip empty lines."""
    return dict(WRITE_OPTIONS, nullValue=READ_OPTIONS["nullValue"]) if len(df.columns) == 1 else WRITE_OPTIONS


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV (a folder of part files) at ``path``."""
    check_flat(df)
    df.write.mode(mode).options(**write_options(df), maxRecordsPerFile=PART_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back under ``schema``.

    The header must name the schema's columns in order; a file whose header
    differs fails instead of being read into the wrong columns.
    """
    return spark.read.schema(schema).options(**READ_OPTIONS).option("enforceSchema", "false").csv(path)


def dated_name(run_date: str, table: str) -> str:
    """``<run_date>__<table>.csv``, the name of a dated export."""
    return f"{run_date}__{table}.csv"


def staging_path(folder: str, name: str) -> str:
    """Where ``name`` is staged before it is published into ``folder``."""
    parent, _, area = folder.rstrip("/").rpartition("/")
    return fs.join(parent, STAGING_FOLDER, area, name)


def stage_csv(df: DataFrame, folder: str, name: str, single_file: bool = False) -> tuple[str, int]:
    """Write ``df`` to its staging path; returns that path and the rows written."""
    check_flat(df)
    obs = Observation(f"csv_{name}")
    out = df.coalesce(1) if single_file else df
    staged = staging_path(folder, name)
    part_rows = 0 if single_file else PART_ROWS
    counted = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite").options(**write_options(df), maxRecordsPerFile=part_rows).csv(staged)
    return staged, int(obs.get["rows"])


def publish(staged: str, folder: str, name: str, single_file: bool = False) -> str:
    """Move a staged CSV into ``folder`` as ``name``, replacing an earlier one.

    The earlier export, a file or a folder of parts, is set aside and goes only
    when the new one is in its place.
    """
    fs.make_dirs(folder)
    final = fs.join(folder, name)
    previous = staged + ".previous"
    if fs.exists(final):
        # What a stopped run had set aside is older than the export in place.
        fs.delete_file(previous)
        fs.delete_dir(previous)
        fs.move(final, previous)
    if single_file:
        parts = [p for p, _, _ in fs.list_files(staged) if p.startswith("part-")]
        fs.move(fs.join(staged, parts[0]), final)
        fs.delete_dir(staged)
    else:
        fs.move(staged, final)
    fs.delete_file(previous)
    fs.delete_dir(previous)
    return final


def write_dated_csv(
    df: DataFrame, folder: str, table: str, run_date: str, single_file: bool = False
) -> tuple[str, int]:
    """Export ``df`` as ``<folder>/<run_date>__<table>.csv``; returns the path and row count.

    The folder is created when missing, and a rerun with the same date
    replaces the earlier file.
    """
    name = dated_name(run_date, table)
    staged, rows = stage_csv(df, folder, name, single_file)
    return publish(staged, folder, name, single_file), rows
