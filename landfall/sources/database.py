"""Relational sources: tables, queries and the catalog of a source database.

Two kinds of source are supported:

* ``parquet``: a folder holding one ``<table>.parquet`` per table, as a lake
  export of an operational database; the catalog, if any, is a table of the
  same folder laid out like SQLite's ``sqlite_master`` (``entry_type, name,
  tbl_name, rootpage, sql``). Tables in a sub-folder belong to the schema of
  that name and are read as ``<schema>.<table>``. Spark splits the files
  itself; a table read with ``split_by`` is read range by range instead, each
  range a filter that prunes the row groups outside it.
* ``jdbc``: any database with a JDBC driver on the classpath. A table read
  with ``split_by`` is cut into ranges of that numeric, date or timestamp
  column, bounded by a
  ``MIN``/``MAX`` query run at the source; Spark's JDBC reader puts nulls and
  values outside the bounds in the edge ranges, so no row is lost or doubled.

Column lists and filters reach the source in both cases: Parquet prunes
columns and row groups, JDBC sends them in the generated ``SELECT``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import fs

CATALOG_COLUMNS = ["entry_type", "name", "tbl_name", "rootpage", "sql"]


@dataclass(frozen=True)
class SourceDatabase:
    """Where a source database lives and how to reach it.

    ``tables`` restricts the tables the database exposes (``None`` means every
    table found). ``catalog`` names the catalog table of a ``parquet`` source.
    ``options`` are JDBC options (``user``, ``password``, ``driver`` ...).
    """

    kind: str
    location: str
    tables: tuple[str, ...] | None = None
    catalog: str | None = None
    options: dict = field(default_factory=dict)

    def __post_init__(self):
        if self.kind not in ("parquet", "jdbc"):
            raise ValueError(f"unknown source kind {self.kind!r}")


def list_tables(db: SourceDatabase, spark: SparkSession | None = None) -> list[str]:
    """Names of the tables the database exposes (a JDBC source asks its catalog)."""
    if db.tables is not None:
        return list(db.tables)
    if db.kind == "parquet":
        return sorted(
            name[: -len(".parquet")]
            for name, _ in fs.list_children(db.location)
            if name.endswith(".parquet") and name[: -len(".parquet")] != db.catalog
        )
    if spark is None:
        raise ValueError("listing the tables of a JDBC source needs the Spark session")
    return sorted({r["table_name"] for r in user_tables(read_catalog(spark, db)).collect()})


def list_schema_tables(db: SourceDatabase, spark: SparkSession) -> list[tuple[str, str]]:
    """Schema and name of every table outside the default schema, from the catalog."""
    if db.kind == "jdbc":
        found = read_query(
            spark, db, "SELECT table_schema, table_name FROM information_schema.tables WHERE table_type = 'BASE TABLE' "
            "AND table_schema NOT IN ('information_schema', 'pg_catalog')",
        )
        return sorted((r[0], r[1]) for r in found.collect())  # a row for each table
    schemas = [name for name, is_folder in fs.list_children(db.location) if is_folder and not name.endswith(".parquet")]
    return sorted(
        (schema, name[: -len(".parquet")])
        for schema in schemas
        for name, _ in fs.list_children(fs.join(db.location, schema))
        if name.endswith(".parquet")
    )


def resolve_table(db: SourceDatabase, name: str) -> str | None:
    """The stored name matching ``name`` trimmed and ignoring case, if any."""
    wanted = name.strip().lower()
    for t in list_tables(db):
        if t.lower() == wanted:
            return t
    return None


def _jdbc_reader(spark: SparkSession, db: SourceDatabase):
    r = spark.read.format("jdbc").option("url", db.location)
    for k, v in db.options.items():
        r = r.option(k, v)
    return r


def read_table(
    spark: SparkSession,
    db: SourceDatabase,
    table: str,
    columns: list[str] | None = None,
    split_by: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Every stored row of ``table``, optionally only ``columns``, in parallel splits.

    ``table`` may name its schema: ``<schema>.<table>``.
    """
    if db.kind == "parquet":
        df = spark.read.parquet(_stored_path(db, table))
        if split_by:
            ranges = plan_ranges(df, split_by, partitions or spark.sparkContext.defaultParallelism)
            df = read_ranges(df, split_by, ranges).drop(RANGE_COLUMN)
    else:
        reader = _jdbc_reader(spark, db)
        if split_by:
            n = partitions or spark.sparkContext.defaultParallelism
            bounds = (
                _jdbc_reader(spark, db)
                .option("query", f'SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {table}')
                .load()
                .first()
            )
            if bounds is not None and bounds["lo"] is not None:
                lo, hi = _bound(bounds["lo"]), _bound(bounds["hi"])
                reader = (
                    reader.option("partitionColumn", split_by)
                    .option("lowerBound", lo)
                    .option("upperBound", hi)
                    .option("numPartitions", n)
                )
        df = reader.option("dbtable", table).load()
    return df.select(*columns) if columns else df


def _stored_path(db: SourceDatabase, table: str) -> str:
    """Where a Parquet source keeps a table, named with or without its schema."""
    schema, dot, name = table.partition(".")
    if dot and db.tables is None and fs.exists(fs.join(db.location, schema, f"{name}.parquet")):
        return fs.join(db.location, schema, f"{name}.parquet")
    stored = resolve_table(db, table)
    if stored is None:
        raise ValueError(f"no table {table!r} in {db.location}")
    return fs.join(db.location, f"{stored}.parquet")


RANGE_COLUMN = "range_no"


@dataclass(frozen=True)
class ScanRange:
    """One range of a split read: ``low <= value < high``. The first range also takes the rows without a value."""

    number: int
    low: int
    high: int


def plan_ranges(table: DataFrame, split_by: str, parts: int) -> list[ScanRange]:
    """``parts`` ranges of equal width that cover the whole-number column ``split_by``; none for an empty table.

    A table without any value in the column is one range.
    """
    if parts < 1:
        raise ValueError("a read needs at least one range")
    rows, low, high = table.agg(F.count("*"), F.min(split_by), F.max(split_by)).first()
    if not rows:
        return []
    if low is None:
        return [ScanRange(1, 0, 1)]
    width = -(-(high - low + 1) // parts)
    return [ScanRange(i + 1, low + i * width, low + (i + 1) * width) for i in range(parts)]


def read_ranges(table: DataFrame, split_by: str, ranges: list[ScanRange]) -> DataFrame:
    """The rows of ``table`` read range by range, with the number of the range that each came from.

    Every range is a scan of its own with its bounds pushed down, so sorted files are read once in all.
    """
    value = F.col(split_by)
    whole = table.where("false").withColumn(RANGE_COLUMN, F.lit(0))
    for r in ranges:
        inside = (value >= r.low) & (value < r.high)
        part = table.where(inside | value.isNull() if r.number == 1 else inside).withColumn(RANGE_COLUMN, F.lit(r.number))
        whole = part if r is ranges[0] else whole.unionByName(part)
    return whole


def range_report(table: DataFrame, split_by: str, parts: int) -> DataFrame:
    """``range_no, lower_bound, upper_bound, rows_read, rows_stored`` for each range of a split read.

    ``rows_read`` counts what the split read returned for the range, and
    ``rows_stored`` the rows of a plain scan that belong there, so a row lost or
    doubled at an edge shows as a difference.
    """
    spark, ranges = table.sparkSession, plan_ranges(table, split_by, parts)
    bounds = spark.createDataFrame(
        [(r.number, r.low, r.high) for r in ranges], f"{RANGE_COLUMN} int, lower_bound bigint, upper_bound bigint"
    )
    read = read_ranges(table, split_by, ranges).groupBy(RANGE_COLUMN).agg(F.count("*").alias("rows_read"))
    place = F.lit(1)
    for r in ranges[1:]:
        place = F.when(F.col(split_by) >= r.low, r.number).otherwise(place)
    stored = table.groupBy(place.alias(RANGE_COLUMN)).agg(F.count("*").alias("rows_stored"))
    counted = bounds.join(F.broadcast(read), RANGE_COLUMN, "left").join(F.broadcast(stored), RANGE_COLUMN, "left")
    return counted.fillna(0, ["rows_read", "rows_stored"])


def _bound(value) -> str:
    """A range-split bound as Spark's JDBC reader takes it (numbers, dates or timestamps).

    The bounds only set the stride: rows below the first or above the last
    bound land in the edge splits, so no row is lost.
    """
    if isinstance(value, (int, float)) or hasattr(value, "to_integral_value"):
        return str(int(value))
    return str(value)


def read_query(spark: SparkSession, db: SourceDatabase, sql: str) -> DataFrame:
    """The result of ``sql`` run by the source.

    A JDBC source runs the SQL itself. For a Parquet source Spark SQL runs it
    in a session of its own, whose views are the source's tables, so the
    caller's views stay as they are and Catalyst prunes unread columns.
    """
    if db.kind == "jdbc":
        return _jdbc_reader(spark, db).option("query", sql).load()
    source = spark.newSession()
    for t in list_tables(db):
        read_table(source, db, t).createOrReplaceTempView(t)
    return source.sql(sql)


def read_catalog(spark: SparkSession, db: SourceDatabase) -> DataFrame:
    """The catalog: one row per table, index, view or trigger of the database."""
    if db.kind == "parquet":
        if not db.catalog:
            raise ValueError("this source has no catalog table")
        return spark.read.parquet(fs.join(db.location, f"{db.catalog}.parquet")).select(*CATALOG_COLUMNS)
    if db.location.startswith("jdbc:sqlite:"):
        return read_query(spark, db, "SELECT type AS entry_type, name, tbl_name, rootpage, sql FROM sqlite_master")
    # Other databases: the standard information schema, in the same layout.
    return read_query(
        spark,
        db,
        "SELECT CASE WHEN table_type = 'VIEW' THEN 'view' ELSE 'table' END AS entry_type, "
        "table_name AS name, table_name AS tbl_name, CAST(0 AS BIGINT) AS rootpage, "
        "CAST(NULL AS VARCHAR(1)) AS sql FROM information_schema.tables "
        "WHERE table_schema NOT IN ('information_schema', 'pg_catalog')",
    )


def user_tables(catalog: DataFrame) -> DataFrame:
    """Catalog entries that are user tables: no views, indexes, triggers or ``sqlite_`` tables."""
    return catalog.where(
        (F.lower(F.col("entry_type")) == "table") & ~F.lower(F.col("name")).startswith("sqlite_")
    ).select(F.col("name").alias("table_name"))


def table_columns(spark: SparkSession, db: SourceDatabase, tables: list[str]) -> DataFrame:
    """One row per column of each table: position, stored name and type name.

    Only table metadata is read (Parquet footers or the JDBC result metadata).
    """
    rows = []
    for t in tables:
        schema = read_table(spark, db, t).schema
        for i, f in enumerate(schema.fields, start=1):
            rows.append((t, i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, column_position int, column_name string, data_type string"
    )
