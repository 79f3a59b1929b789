"""Table loads of the coffee-order source: initial, incremental and replayed.

The source is ``coffee_orders``; its cursor is ``updated_at`` and its key
``order_id``. The source "as it stood" at a time is the rows synced before
it. Each job writes to a fresh folder under the session's working folder and
returns the destination (or a report) as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from landfall import fs
from landfall.functions.digests import row_digest
from landfall.operators import watermark
from landfall.operators.joins import bounded_broadcast
from landfall.plans.common import source_database
from landfall.session import work_dir
from landfall.sinks import loads
from landfall.sinks.tables import append_by_name, write_date_partition, write_table
from landfall.sources.database import read_table

ORDERS = "coffee_orders"
CURSOR = "updated_at"
KEYS = ["order_id"]
# The first run sees the source as it stood at this time.
CUT = "2024-07-01 00:00:00"
# The replayed run that is the first to see a row.
RUN = "replay_run"


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_database(source_dir), ORDERS)


def _before(ts: str):
    return F.col("synced_at") < F.lit(ts).cast("timestamp_ntz")


def _initial(spark: SparkSession, source_dir: str, dest: str) -> DataFrame:
    src = _orders(spark, source_dir)
    loads.load_full(src.where(_before(CUT)), dest, CURSOR, load_id=1)
    return src


def table_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the destination from the source as it stood at the cut (load 1)."""
    dest = work_dir(spark, "table_initial_load")
    src = _initial(spark, source_dir, dest)
    return loads.read_loaded(spark, dest, src.schema)


TABLE_INITIAL_LOAD_SQL = """
SELECT *, CAST(1 AS INTEGER) AS load_id
FROM coffee_orders
WHERE synced_at < TIMESTAMP '2024-07-01 00:00:00'
"""


def high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The greatest ``updated_at`` stored by the initial load."""
    dest = work_dir(spark, "high_water_mark")
    src = _initial(spark, source_dir, dest)
    return watermark.high_water_mark(loads.read_loaded(spark, dest, src.schema), CURSOR)


HIGH_WATER_MARK_SQL = """
SELECT max(updated_at) AS mark
FROM coffee_orders
WHERE synced_at < TIMESTAMP '2024-07-01 00:00:00'
"""


def high_water_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows strictly newer than the destination's mark after the initial load."""
    dest = work_dir(spark, "high_water_filter")
    src = _initial(spark, source_dir, dest)
    _, mark = loads.stored_mark(dest)
    return watermark.newer_than(src, CURSOR, mark)


HIGH_WATER_FILTER_SQL = """
SELECT *
FROM coffee_orders
WHERE updated_at > (
    SELECT max(updated_at) FROM coffee_orders
    WHERE synced_at < TIMESTAMP '2024-07-01 00:00:00')
"""


def table_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initial load, then a strict incremental load of the whole source (load 2)."""
    dest = work_dir(spark, "table_incremental_load")
    src = _initial(spark, source_dir, dest)
    loads.load_incremental(spark, src, dest, CURSOR, load_id=2)
    return loads.read_loaded(spark, dest, src.schema)


TABLE_INCREMENTAL_LOAD_SQL = """
WITH m AS (
    SELECT max(updated_at) AS mark FROM coffee_orders
    WHERE synced_at < TIMESTAMP '2024-07-01 00:00:00')
SELECT *, CAST(1 AS INTEGER) AS load_id FROM coffee_orders
WHERE synced_at < TIMESTAMP '2024-07-01 00:00:00'
UNION ALL
SELECT *, CAST(2 AS INTEGER) AS load_id FROM coffee_orders
WHERE updated_at > (SELECT mark FROM m)
"""


def table_incremental_load_keyed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initial load, then a keyed incremental load that keeps ties at the mark."""
    dest = work_dir(spark, "table_incremental_load_keyed")
    src = _initial(spark, source_dir, dest)
    loads.load_incremental(spark, src, dest, CURSOR, load_id=2, keys=KEYS)
    return loads.read_loaded(spark, dest, src.schema)


TABLE_INCREMENTAL_LOAD_KEYED_SQL = """
WITH first_load AS (
    SELECT * FROM coffee_orders WHERE synced_at < TIMESTAMP '2024-07-01 00:00:00'),
m AS (SELECT max(updated_at) AS mark FROM first_load)
SELECT *, CAST(1 AS INTEGER) AS load_id FROM first_load
UNION ALL
SELECT *, CAST(2 AS INTEGER) AS load_id FROM coffee_orders
WHERE updated_at > (SELECT mark FROM m)
UNION ALL
SELECT *, CAST(2 AS INTEGER) AS load_id FROM coffee_orders
WHERE updated_at = (SELECT mark FROM m)
  AND order_id NOT IN (
      SELECT order_id FROM first_load WHERE updated_at = (SELECT mark FROM m))
"""


def incremental_load_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initial load, incremental load, then a rerun; rows each load added."""
    dest = work_dir(spark, "incremental_load_entry")
    src = _initial(spark, source_dir, dest)
    loads.load_incremental(spark, src, dest, CURSOR, load_id=2)
    loads.load_incremental(spark, src, dest, CURSOR, load_id=3)
    return (
        loads.read_loaded(spark, dest, src.schema)
        .groupBy(loads.LOAD_COLUMN)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


INCREMENTAL_LOAD_ENTRY_SQL = """
SELECT CAST(1 AS INTEGER) AS load_id, count(*) AS row_count FROM coffee_orders
WHERE synced_at < TIMESTAMP '2024-07-01 00:00:00'
UNION ALL
SELECT CAST(2 AS INTEGER), count(*) FROM coffee_orders
WHERE updated_at > (SELECT max(updated_at) FROM coffee_orders
                    WHERE synced_at < TIMESTAMP '2024-07-01 00:00:00')
"""


def gap_report(source: DataFrame, stored: DataFrame, cursor: str, mark: str | None) -> DataFrame:
    """Source rows the destination lacks, counting repeats, with the reason.

    The comparison is a multiset difference on every source column. Rows are
    first counted by two digests on both sides, so that only rows whose counts
    differ are compared by their values.
    """
    stored = stored.select(*source.columns)
    digest = row_digest(source.columns)
    counts = [
        df.select(digest.alias("digest"), F.hash(*source.columns).alias("check"), F.lit(n).alias("n"))
        for df, n in ((source, 1), (stored, -1))
    ]
    uneven = counts[0].unionByName(counts[1]).groupBy("digest").agg(
        F.sum("n").alias("n"), F.sum(F.col("check").cast("long") * F.col("n")).alias("check")
    )
    uneven = bounded_broadcast(uneven.where("n <> 0 OR check <> 0").select(F.col("digest").alias("uneven_digest")))
    source_rows, stored_rows = (df.join(uneven, digest == F.col("uneven_digest"), "left_semi") for df in (source, stored))
    missing = source_rows.exceptAll(stored_rows)
    m = watermark.mark_literal(mark, source.schema[cursor].dataType)
    reason = (
        F.when(F.col(cursor).isNull(), "null_cursor")
        .when(F.col(cursor) == m, "tie")
        .when(F.col(cursor) < m, "late")
        .otherwise("not_loaded")
    )
    return missing.select(*KEYS, cursor, "synced_at", reason.alias("reason"))


def incremental_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a strict incremental load never copies: null cursors, ties and late rows."""
    dest = work_dir(spark, "incremental_gap_report")
    src = _initial(spark, source_dir, dest)
    entry = loads.load_incremental(spark, src, dest, CURSOR, load_id=2)
    stored = loads.read_loaded(spark, dest, src.schema)
    return gap_report(src, stored, CURSOR, entry.get("previous_mark"))


INCREMENTAL_GAP_REPORT_SQL = """
WITH m AS (
    SELECT max(updated_at) AS mark FROM coffee_orders
    WHERE synced_at < TIMESTAMP '2024-07-01 00:00:00'),
dest AS (
    SELECT * FROM coffee_orders WHERE synced_at < TIMESTAMP '2024-07-01 00:00:00'
    UNION ALL
    SELECT * FROM coffee_orders WHERE updated_at > (SELECT mark FROM m)),
missing AS (
    SELECT * FROM coffee_orders EXCEPT ALL SELECT * FROM dest)
SELECT order_id, updated_at, synced_at,
       CASE WHEN updated_at IS NULL THEN 'null_cursor'
            WHEN updated_at = (SELECT mark FROM m) THEN 'tie'
            WHEN updated_at < (SELECT mark FROM m) THEN 'late'
            ELSE 'not_loaded' END AS reason
FROM missing
"""


def replay_daily(
    spark: SparkSession, source: DataFrame, cursor: str, first_run: dt.date, last_run: dt.date, dest: str
) -> DataFrame:
    """Strict incremental loads into ``dest``, one at each midnight from ``first_run`` to ``last_run``.

    A run sees the rows synced before it and takes its mark from the destination,
    as it would have on its day. Returns ``run_at, rows_appended`` for every run,
    zero included.

    Each run leaves no visible row above the mark, so only rows synced since the
    run before can be new to it. The source is therefore read once and kept by
    the first run that sees each row, and a run reads its own part.
    """
    runs = (last_run - first_run).days + 1
    first_seen = F.greatest(F.lit(1), F.date_diff(F.to_date("synced_at"), F.lit(first_run)) + 2)
    parts = work_dir(spark, "replay_source")
    visible = source.where("synced_at IS NOT NULL").withColumn(RUN, first_seen).where(F.col(RUN) <= runs)
    # Small files, so that a run with many rows is read and loaded by many tasks.
    visible.hint("rebalance", RUN).write.partitionBy(RUN).option("maxRecordsPerFile", 50_000).parquet(parts)
    by_run = spark.read.schema(StructType([*source.schema.fields]).add(RUN, IntegerType())).parquet(parts)
    report = []
    for number in range(1, runs + 1):
        load = loads.load_incremental(spark, by_run.where(F.col(RUN) == number).drop(RUN), dest, cursor, load_id=number)
        report.append((dt.datetime.combine(first_run + dt.timedelta(number - 1), dt.time()), load["rows"]))
    fs.delete_dir(parts)
    return spark.createDataFrame(report, "run_at timestamp_ntz, rows_appended bigint")


def daily_incremental_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """A strict incremental load each midnight from 2024-01-02 to 2025-01-01."""
    dest = work_dir(spark, "daily_incremental_replay")
    return replay_daily(spark, _orders(spark, source_dir), CURSOR, dt.date(2024, 1, 2), dt.date(2025, 1, 1), dest)


DAILY_INCREMENTAL_REPLAY_SQL = """
WITH RECURSIVE runs AS (
    SELECT row_number() OVER (ORDER BY d) AS k, CAST(d AS TIMESTAMP) AS run_at
    FROM generate_series(TIMESTAMP '2024-01-02', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) t(d)),
state(k, run_at, rows_appended, loaded, mark) AS (
    SELECT r.k, r.run_at,
           (SELECT count(*) FROM coffee_orders WHERE synced_at < r.run_at),
           (SELECT count(*) FROM coffee_orders WHERE synced_at < r.run_at) > 0,
           (SELECT max(updated_at) FROM coffee_orders WHERE synced_at < r.run_at)
    FROM runs r WHERE r.k = 1
    UNION ALL
    SELECT r.k, r.run_at,
           CASE WHEN s.loaded
                THEN (SELECT count(*) FROM coffee_orders
                      WHERE synced_at < r.run_at AND updated_at > s.mark)
                ELSE (SELECT count(*) FROM coffee_orders WHERE synced_at < r.run_at) END,
           s.loaded OR (SELECT count(*) FROM coffee_orders WHERE synced_at < r.run_at) > 0,
           CASE WHEN s.loaded
                THEN greatest(s.mark, (SELECT max(updated_at) FROM coffee_orders
                                       WHERE synced_at < r.run_at AND updated_at > s.mark))
                ELSE (SELECT max(updated_at) FROM coffee_orders WHERE synced_at < r.run_at) END
    FROM state s JOIN runs r ON r.k = s.k + 1)
SELECT run_at, CAST(rows_appended AS BIGINT) AS rows_appended FROM state
"""


def table_dated_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full loads of ``music_customers`` by ingestion date: 06-01, 06-02, then 06-01 again."""
    dest = work_dir(spark, "table_dated_full_load")
    src = read_table(spark, source_database(source_dir), "music_customers")
    for day in ("2024-06-01", "2024-06-02", "2024-06-01"):
        write_date_partition(src, dest, day)
    return spark.read.parquet(dest).select(*src.columns, "ingestion_date")


TABLE_DATED_FULL_LOAD_SQL = """
SELECT *, DATE '2024-06-01' AS ingestion_date FROM music_customers
UNION ALL
SELECT *, DATE '2024-06-02' AS ingestion_date FROM music_customers
"""


def append_invoices_by_name(spark: SparkSession, source_dir: str, arriving: DataFrame) -> DataFrame:
    """Seed the invoice table with invoices before 2024-07-01, then append ``arriving``.

    ``arriving`` may list its columns in any order; they are matched by name.
    Returns the table afterwards.
    """
    dest = work_dir(spark, "table_append_by_name")
    src = read_table(spark, source_database(source_dir), "music_invoices")
    write_table(src.where(F.col("invoice_date") < F.lit(CUT).cast("timestamp_ntz")), dest)
    append_by_name(spark, arriving, dest)
    return spark.read.parquet(dest)


def invoices_after_cut(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices on or after 2024-07-01, or without a date: the rows still to append."""
    src = read_table(spark, source_database(source_dir), "music_invoices")
    d = F.col("invoice_date")
    return src.where(d.isNull() | (d >= F.lit(CUT).cast("timestamp_ntz")))


TABLE_APPEND_BY_NAME_SQL = "SELECT * FROM music_invoices"
