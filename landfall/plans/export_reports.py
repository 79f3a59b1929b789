"""Reports on past export runs, from the log that the configured exports write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.joins import bounded_broadcast
from landfall.plans.common import table_path
from landfall.plans.exports import configured_names

_NAMES = "array<struct<config_name:string,table_name:string>>"


def run_report(log: DataFrame, configs: DataFrame) -> DataFrame:
    """``run_date, config_name, table_name, status, row_count, runs`` for each date of ``log`` and configured table.

    All runs for a date count together: a table is ``exported`` if any run
    finished it, else ``failed`` if any run started or failed it, else
    ``skipped``. ``row_count`` is that of the latest finish.
    """
    # One row per config and table: bounded by the configs, not the log.
    names = configured_names(configs).collect()
    every = F.array(*[F.struct(F.lit(config), F.lit(table)) for config, table in names]).cast(_NAMES)
    wanted = log.select("run_date").distinct().select("run_date", F.inline(every))

    event = F.col("event")
    by_run = log.withColumn("table_name", F.lower(F.trim("table_name"))).groupBy("run_date", "config_name", "table_name", "run_id").agg(
        F.max(F.when(event == "finished", F.struct("logged_at", "row_count"))).alias("finish"),
        F.max(event.isin("started", "failed")).alias("tried"),
    )
    by_table = by_run.groupBy("run_date", "config_name", "table_name").agg(
        F.max("finish").alias("finish"), F.max("tried").alias("tried"), F.count("run_id").alias("runs")
    )
    status = F.when(F.col("finish").isNotNull(), "exported").when(F.col("tried"), "failed").otherwise("skipped")
    return wanted.join(bounded_broadcast(by_table), ["run_date", "config_name", "table_name"], "left").select(
        "run_date", "config_name", "table_name", status.alias("status"),
        F.col("finish.row_count").alias("row_count"), F.coalesce("runs", F.lit(0)).alias("runs"),
    )


def export_run_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which configured tables were exported, skipped or failed on each run date."""
    log, configs = (spark.read.parquet(table_path(source_dir, name)) for name in ("export_log", "export_config"))
    return run_report(log, configs)


EXPORT_RUN_REPORT_SQL = """
WITH names AS (
    SELECT DISTINCT config_name, lower(trim(n)) AS table_name
    FROM (SELECT config_name, unnest(table_names) AS n FROM export_config) WHERE n IS NOT NULL),
lines AS (SELECT * REPLACE (lower(trim(table_name)) AS table_name) FROM export_log),
seen AS (
    SELECT run_date, config_name, table_name, bool_or(event = 'finished') AS done,
           bool_or(event IN ('started', 'failed')) AS tried, count(DISTINCT run_id) AS runs
    FROM lines GROUP BY ALL),
finish AS (
    SELECT run_date, config_name, table_name, row_count FROM lines WHERE event = 'finished'
    QUALIFY row_number() OVER (PARTITION BY run_date, config_name, table_name
                               ORDER BY logged_at DESC, row_count DESC NULLS LAST) = 1)
SELECT d.run_date, n.config_name, n.table_name,
       CASE WHEN s.done THEN 'exported' WHEN s.tried THEN 'failed' ELSE 'skipped' END AS status,
       f.row_count, coalesce(s.runs, 0) AS runs
FROM (SELECT DISTINCT run_date FROM export_log) d CROSS JOIN names n
LEFT JOIN seen s USING (run_date, config_name, table_name)
LEFT JOIN finish f USING (run_date, config_name, table_name)
"""
