"""Database exports: configured or discovered tables to dated CSV, plus scans.

An ingestion config names a source (``db_type``, ``host``) and a list of
tables. Names are matched trimmed and ignoring case; each distinct table is
read and written once per run even when several configs name it, and every
table is its own distributed Spark job. The jobs are submitted from a few
driver threads at once so that small tables do not wait on each other.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import fs
from landfall.plans.common import RUN_DATE, SOURCE_TABLES, source_database, table_path
from landfall.session import work_dir
from landfall.sinks import csv
from landfall.sources.database import (
    SourceDatabase,
    list_tables,
    range_report,
    read_catalog,
    read_query,
    read_table,
    resolve_table,
    table_columns,
    user_tables,
)

log = logging.getLogger(__name__)

CONFIG_SCHEMA = "config_name string, db_type string, host string, table_names array<string>"


def read_config_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Ingestion configs from YAML files: ``source.database.{host, db_type}`` and ``source.table``.

    The config name is the file name without its extension.
    """
    rows = []
    for p in paths:
        doc = yaml.safe_load(fs.read_bytes(p).decode("utf-8")) or {}
        src = doc.get("source", {}) or {}
        database = src.get("database", {}) or {}
        tables = src.get("table", []) or []
        name = p.rstrip("/").rsplit("/", 1)[-1].rsplit(".", 1)[0]
        rows.append((name, database.get("db_type"), database.get("host"), [str(t) for t in tables]))
    return spark.createDataFrame(rows, CONFIG_SCHEMA)


def _known_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    # One row per table of the source database: bounded by its catalog.
    return F.broadcast(
        spark.createDataFrame([(n.lower(), n) for n in names], "table_name string, stored_name string")
    )


def configured_names(configs: DataFrame) -> DataFrame:
    """``config_name, table_name``: each distinct configured name, trimmed and lower case."""
    return (
        configs.select("config_name", F.explode("table_names").alias("raw"))
        .where(F.col("raw").isNotNull())
        .select("config_name", F.lower(F.trim("raw")).alias("table_name"))
        .distinct()
    )


def validate_configs(configs: DataFrame, known_tables: list[str]) -> DataFrame:
    """Problems of each config: ``empty_list``, ``repeated_name`` and ``unknown_table``."""
    spark = configs.sparkSession
    names = (
        configs.select("config_name", F.explode("table_names").alias("raw"))
        .where(F.col("raw").isNotNull())
        .select("config_name", F.lower(F.trim("raw")).alias("name"))
    )
    empty = configs.where(F.size("table_names") == 0).select(
        "config_name", F.lit("empty_list").alias("problem"), F.lit(None).cast("string").alias("detail")
    )
    repeated = (
        names.groupBy("config_name", "name")
        .count()
        .where(F.col("count") > 1)
        .select("config_name", F.lit("repeated_name").alias("problem"), F.col("name").alias("detail"))
    )
    known = _known_tables(spark, known_tables).select(F.col("table_name").alias("name"))
    unknown = (
        names.distinct()
        .join(known, "name", "left_anti")
        .select("config_name", F.lit("unknown_table").alias("problem"), F.col("name").alias("detail"))
    )
    return empty.unionByName(repeated).unionByName(unknown)


def export_tables(
    spark: SparkSession,
    db: SourceDatabase,
    tables: list[str],
    folder: str,
    run_date: str,
    concurrency: int = 4,
    names: dict[str, str] | None = None,
) -> dict[str, int]:
    """Export each table as ``<folder>/<run_date>__<name>.csv``; rows written per table.

    ``names`` maps a table to the name its file takes (default: the table's).
    """
    names = names or {}

    def one(table: str) -> tuple[str, int]:
        _, rows = csv.write_dated_csv(read_table(spark, db, table), folder, names.get(table, table), run_date)
        return table, rows

    with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(tables) or 1))) as pool:
        return dict(pool.map(one, tables))


def export_configured(
    spark: SparkSession, configs: DataFrame, db: SourceDatabase, dest: str, run_date: str
) -> DataFrame:
    """Export every table the configs name under ``<dest>/config_driven/``.

    Returns one row per config and distinct name: ``config_name, table_name,
    status ('exported' or 'unknown_table'), row_count, file_name``.
    """
    names = configured_names(configs)
    matched = names.join(_known_tables(spark, list_tables(db, spark)), "table_name", "left")
    # One row per config and configured name: bounded by the configs, not the data.
    plan = matched.select("config_name", "table_name", "stored_name").collect()
    file_names = {r["stored_name"]: r["table_name"] for r in plan if r["stored_name"] is not None}
    rows = export_tables(spark, db, sorted(file_names), fs.join(dest, "config_driven"), run_date, names=file_names)
    report = [
        (
            r["config_name"],
            r["table_name"],
            "exported" if r["stored_name"] else "unknown_table",
            rows.get(r["stored_name"]),
            csv.dated_name(run_date, r["table_name"]) if r["stored_name"] else None,
        )
        for r in plan
    ]
    return spark.createDataFrame(
        report, "config_name string, table_name string, status string, row_count bigint, file_name string"
    )


def export_discovered(spark: SparkSession, db: SourceDatabase, dest: str, run_date: str) -> DataFrame:
    """Export every user table the catalog lists under ``<dest>/metadata_driven/``."""
    # One name per user table of the catalog.
    names = [r["table_name"] for r in user_tables(read_catalog(spark, db)).distinct().collect()]
    rows = export_tables(spark, db, names, fs.join(dest, "metadata_driven"), run_date)
    return spark.createDataFrame(
        [(t, rows[t], csv.dated_name(run_date, t)) for t in names],
        "table_name string, row_count bigint, file_name string",
    )


Registry = dict[tuple[str, str], SourceDatabase]


def export_from_sources(configs: DataFrame, sources: Registry, dest: str, run_date: str) -> DataFrame:
    """Run every config against the database that its type and host name; ``sources`` holds them by that pair.

    A database's tables go to a folder of its own under ``<dest>/config_driven/``,
    so same-named tables of two databases don't replace each other. Returns
    ``config_name, table_name, status, row_count`` for each config and distinct
    name. The status is ``exported``, ``unknown_source``, ``unknown_table``, or
    ``failed`` when the table can't be read or written; the other exports go on.
    """
    spark = configs.sparkSession
    where = configs.select("config_name", "db_type", "host").distinct()
    # One row per config and configured name.
    wanted = configured_names(configs).join(where, "config_name").collect()

    def export(task: tuple[tuple[str, str], str]) -> tuple[str, int | None]:
        source, table = task
        db = sources.get(source)
        if db is None:
            return "unknown_source", None
        try:
            stored = resolve_table(db, table)
            if stored is None:
                return "unknown_table", None
            folder = fs.join(dest, "config_driven", "__".join(quote(part, safe="") for part in source))
            return "exported", csv.write_dated_csv(read_table(spark, db, stored), folder, table, run_date)[1]
        except Exception as error:
            log.warning("export of %s from %s failed: %s", table, source, error)
            return "failed", None

    tasks = sorted({((r["db_type"], r["host"]), r["table_name"]) for r in wanted})
    with ThreadPoolExecutor(max_workers=4) as pool:
        done = dict(zip(tasks, pool.map(export, tasks)))
    report = [(r["config_name"], r["table_name"], *done[(r["db_type"], r["host"]), r["table_name"]]) for r in wanted]
    return spark.createDataFrame(report, "config_name string, table_name string, status string, row_count bigint")


# --- registered jobs over a source folder -------------------------------------------------


def _configs(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "export_config"))


def config_driven_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every ingestion config and export its tables as dated CSV."""
    dest = work_dir(spark, "config_driven_export")
    return export_configured(spark, _configs(spark, source_dir), source_database(source_dir), dest, RUN_DATE)


_TABLE_COUNTS = "\nUNION ALL ".join(f"SELECT '{t}' AS t, count(*) AS c FROM {t}" for t in SOURCE_TABLES)

CONFIG_DRIVEN_EXPORT_SQL = f"""
WITH names AS (
    SELECT DISTINCT config_name, lower(trim(n)) AS table_name
    FROM (SELECT config_name, unnest(table_names) AS n FROM export_config)
    WHERE n IS NOT NULL),
counts AS ({_TABLE_COUNTS})
SELECT config_name, table_name,
       CASE WHEN counts.t IS NULL THEN 'unknown_table' ELSE 'exported' END AS status,
       counts.c AS row_count,
       CASE WHEN counts.t IS NULL THEN NULL ELSE '2024-06-30__' || table_name || '.csv' END AS file_name
FROM names LEFT JOIN counts ON counts.t = names.table_name
"""


def metadata_driven_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discover the user tables in the catalog and export each as dated CSV."""
    dest = work_dir(spark, "metadata_driven_export")
    return export_discovered(spark, source_database(source_dir), dest, RUN_DATE)


CATALOG_FILTER_SQL = """
SELECT DISTINCT name AS table_name FROM db_catalog
WHERE lower(entry_type) = 'table' AND NOT starts_with(lower(name), 'sqlite_')
"""

METADATA_DRIVEN_EXPORT_SQL = f"""
WITH counts AS ({_TABLE_COUNTS})
SELECT u.table_name, counts.c AS row_count, '2024-06-30__' || u.table_name || '.csv' AS file_name
FROM ({CATALOG_FILTER_SQL}) u JOIN counts ON counts.t = u.table_name
"""


def export_config_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every ingestion config against the source's tables before a run."""
    return validate_configs(_configs(spark, source_dir), list_tables(source_database(source_dir)))


EXPORT_CONFIG_VALIDATION_SQL = """
WITH names AS (
    SELECT config_name, lower(trim(n)) AS t
    FROM (SELECT config_name, unnest(table_names) AS n FROM export_config)
    WHERE n IS NOT NULL)
SELECT config_name, 'empty_list' AS problem, CAST(NULL AS VARCHAR) AS detail
FROM export_config WHERE len(table_names) = 0
UNION ALL
SELECT config_name, 'repeated_name', t FROM names GROUP BY config_name, t HAVING count(*) > 1
UNION ALL
SELECT DISTINCT config_name, 'unknown_table', t FROM names
WHERE t NOT IN ('music_customers', 'music_invoices', 'coffee_stores', 'coffee_orders')
"""


def sqlite_table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row and column of ``music_customers``, read in parallel splits."""
    return read_table(spark, source_database(source_dir), "music_customers")


SQLITE_TABLE_SCAN_SQL = "SELECT * FROM music_customers"


def jdbc_table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ``coffee_orders`` table, split by ranges of ``order_id``."""
    return read_table(spark, source_database(source_dir), "coffee_orders", split_by="order_id")


JDBC_TABLE_SCAN_SQL = "SELECT * FROM coffee_orders"


def jdbc_range_split_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounds and rows of the 16 ranges in which ``coffee_orders`` is read by ``order_id``, counted twice."""
    return range_report(read_table(spark, source_database(source_dir), "coffee_orders"), "order_id", 16)


JDBC_RANGE_SPLIT_REPORT_SQL = """
WITH bounds AS (SELECT min(order_id) AS l, (max(order_id) - min(order_id) + 16) // 16 AS w FROM coffee_orders),
ranges AS (SELECT CAST(i AS INTEGER) AS range_no, l + (i - 1) * w AS lower_bound, l + i * w AS upper_bound
           FROM bounds, range(1, 17) AS r(i) WHERE l IS NOT NULL)
SELECT range_no, lower_bound, upper_bound, count(order_id) AS rows_read, count(order_id) AS rows_stored
FROM ranges LEFT JOIN coffee_orders ON order_id >= lower_bound AND order_id < upper_bound
GROUP BY ALL
"""

CONTACT_COLUMNS = ["customer_id", "first_name", "last_name", "phone", "email", "support_rep_id"]


def customer_contact_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six contact columns of the customers, selected by a query run at the source."""
    sql = f"SELECT {', '.join(CONTACT_COLUMNS)} FROM music_customers"
    return read_query(spark, source_database(source_dir), sql)


CUSTOMER_CONTACT_PROJECTION_SQL = (
    "SELECT customer_id, first_name, last_name, phone, email, support_rep_id FROM music_customers"
)


def catalog_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog entries that are user tables."""
    return user_tables(read_catalog(spark, source_database(source_dir))).distinct()


def catalog_table_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of every user table: position, name and Spark type name."""
    db = source_database(source_dir)
    names = [r["table_name"] for r in user_tables(read_catalog(spark, db)).distinct().collect()]
    return table_columns(spark, db, [n for n in names if resolve_table(db, n) is not None])


CATALOG_TABLE_COLUMNS_SQL = f"""
SELECT c.table_name, CAST(c.ordinal_position AS INTEGER) AS column_position, c.column_name,
       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DATE' THEN 'date'
            WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(c.data_type) END AS data_type
FROM information_schema.columns c
JOIN ({CATALOG_FILTER_SQL}) u ON u.table_name = c.table_name
"""


def dated_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export ``music_invoices`` as a dated CSV twice, then read the file back."""
    dest = work_dir(spark, "dated_csv_export")
    src = read_table(spark, source_database(source_dir), "music_invoices")
    for _ in range(2):
        path, _ = csv.write_dated_csv(src, dest, "music_invoices", RUN_DATE)
    return csv.read_csv(spark, path, src.schema)


DATED_CSV_EXPORT_SQL = "SELECT * FROM music_invoices"


def csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``coffee_orders`` as CSV and read it back; values must survive unchanged."""
    dest = work_dir(spark, "csv_export")
    src = read_table(spark, source_database(source_dir), "coffee_orders")
    csv.write_csv(src, fs.join(dest, "coffee_orders.csv"))
    return csv.read_csv(spark, fs.join(dest, "coffee_orders.csv"), src.schema)


CSV_EXPORT_SQL = "SELECT * FROM coffee_orders"
