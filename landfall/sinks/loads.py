"""Load destinations: tables written load by load, each load committed whole.

A destination is a Parquet folder partitioned by ``load_id`` plus a commit
log, ``_loads/<load_id>.json``, written after the load's data. Readers see
only committed loads, so a load that stopped midway is invisible: its
partition is replaced when the load is run again, and the high-water mark is
taken from committed loads only. Spark skips folders starting with ``_`` when
it reads the table, so the log never shows up as data.
"""

from __future__ import annotations

import datetime as _dt
import json
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from landfall import fs
from landfall.operators import watermark
from landfall.operators.joins import bounded_broadcast
from landfall.sinks.tables import align_by_name

LOAD_COLUMN = "load_id"
LOG_FOLDER = "_loads"


def _as_text(value, zoned: bool = False) -> str | None:
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        # A timestamp with zone arrives in the machine's zone; UTC reads the same in every session.
        return (value.astimezone(_dt.timezone.utc) if zoned else value).isoformat(sep=" ")
    return str(value)


def committed_loads(dest: str) -> list[dict]:
    """The commit entries of ``dest``, oldest load first."""
    log = fs.join(dest, LOG_FOLDER)
    entries = [
        fs.read_json(fs.join(log, name))
        for name, is_folder in fs.list_children(log)
        if not is_folder and name.endswith(".json") and not name.startswith(".")
    ]
    return sorted(entries, key=lambda e: e[LOAD_COLUMN])


def commit(dest: str, load_id: int, rows: int, mark, cursor: str, schema: StructType) -> dict:
    """Record load ``load_id`` of ``dest`` as complete, with its row count, greatest cursor and columns."""
    zoned = isinstance(schema[cursor].dataType, TimestampType)
    entry = {LOAD_COLUMN: load_id, "rows": rows, "cursor": cursor, "mark": _as_text(mark, zoned), "schema": schema.jsonValue()}
    fs.write_text_atomic(fs.join(dest, LOG_FOLDER, f"{load_id}.json"), json.dumps(entry))
    return entry


def table_schema(source_schema: StructType) -> StructType:
    return StructType(list(source_schema.fields) + [StructField(LOAD_COLUMN, IntegerType())])


def read_loaded(spark: SparkSession, dest: str, source_schema: StructType) -> DataFrame:
    """The committed rows of ``dest``: the source columns plus ``load_id``."""
    ids = [e[LOAD_COLUMN] for e in committed_loads(dest)]
    schema = table_schema(source_schema)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(dest).where(F.col(LOAD_COLUMN).isin(ids))


def stored_mark(dest: str) -> tuple[bool, str | None]:
    """Whether ``dest`` holds committed rows, and their greatest cursor value."""
    return _mark(committed_loads(dest))


def _mark(loads: list[dict]) -> tuple[bool, str | None]:
    entries = [e for e in loads if e["rows"] > 0]
    marks = [e["mark"] for e in entries if e["mark"] is not None]
    return bool(entries), (max(marks, key=_sort_key) if marks else None)


def _sort_key(text: str):
    try:
        number = Decimal(text)
    except InvalidOperation:
        return (1, text)
    return (0, Decimal("Infinity") if number.is_nan() else number)


def _write_load(df: DataFrame, dest: str, load_id: int, cursor: str, replace_table: bool) -> dict:
    obs = Observation(f"load_{load_id}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"), F.max(cursor).alias("mark"))
    if replace_table:
        counted.withColumn(LOAD_COLUMN, F.lit(load_id).cast("int")).write.partitionBy(LOAD_COLUMN).mode("overwrite").parquet(dest)
    else:
        # Replaces only this load's partition, so leftovers of a stopped run go.
        counted.write.mode("overwrite").parquet(fs.join(dest, f"{LOAD_COLUMN}={load_id}"))
    metrics = obs.get
    if metrics["rows"] == 0:
        return {LOAD_COLUMN: load_id, "rows": 0, "cursor": cursor, "mark": None}
    return commit(dest, load_id, metrics["rows"], metrics["mark"], cursor, df.schema)


def load_full(df: DataFrame, dest: str, cursor: str, load_id: int = 1) -> dict:
    """Create or replace ``dest`` with every row of ``df``, as load ``load_id``."""
    return _write_load(df, dest, load_id, cursor, replace_table=True)


def load_incremental(
    spark: SparkSession,
    source: DataFrame,
    dest: str,
    cursor: str,
    load_id: int,
    keys: list[str] | None = None,
) -> dict:
    """Append to ``dest`` the source rows it does not hold yet, as one load.

    Without ``keys`` the rows appended are those whose cursor is strictly above
    the destination's mark. With ``keys``, rows exactly at the mark are added
    too, unless a stored row at the mark has the same key, so ties at the
    mark are not lost. A missing or empty destination gets a full load, null
    cursors included. Nothing stored is updated or deleted.
    """
    stored_loads = committed_loads(dest)
    has_rows, mark = _mark(stored_loads)
    if not has_rows:
        return dict(load_full_or_append(source, dest, cursor, load_id), action="full")
    if keys:
        stored = read_loaded(spark, dest, source.schema) if mark is not None else None
        if mark is None:
            delta = source.where(F.lit(False))
        else:
            delta = watermark.at_or_after_without_stored(
                source, stored, cursor, mark, keys, boundary_join=bounded_broadcast
            )
    else:
        delta = watermark.newer_than(source, cursor, mark)
    # Columns go in by name, in the destination's order and types.
    delta = align_by_name(delta, StructType.fromJson(stored_loads[0]["schema"]))
    entry = _write_load(delta, dest, load_id, cursor, replace_table=False)
    return dict(entry, action="incremental", previous_mark=mark)


def load_full_or_append(df: DataFrame, dest: str, cursor: str, load_id: int) -> dict:
    """A full load into a destination that may already hold uncommitted leftovers."""
    if committed_loads(dest):
        return _write_load(df, dest, load_id, cursor, replace_table=False)
    return _write_load(df, dest, load_id, cursor, replace_table=True)


def report(spark: SparkSession, entries: list[dict]) -> DataFrame:
    """A small frame describing the loads run (one row per load)."""
    rows = [(e[LOAD_COLUMN], e.get("action"), e["rows"], e.get("mark")) for e in entries]
    return spark.createDataFrame(rows, "load_id int, action string, rows bigint, mark string")
