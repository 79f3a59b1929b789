"""Loads of whole source databases whose tables lie in several schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landfall import fs
from landfall.sources.database import SourceDatabase, list_schema_tables, read_table

REPORT = "table_schema string, table_name string, destination_table string, row_count bigint, column_count int"


def load_schemas(spark: SparkSession, db: SourceDatabase, dest: str, concurrency: int = 4) -> DataFrame:
    """Load every table that the catalog lists in a schema into ``<dest>/<schema>_<table>``, replacing an earlier load.

    Returns a row for each table with the rows and columns written. Two tables
    whose schema and name join to the same destination raise a ``ValueError``
    before anything is written.
    """
    tables = {}
    for schema, name in list_schema_tables(db, spark):
        other = tables.setdefault(f"{schema}_{name}", (schema, name))
        if other != (schema, name):
            raise ValueError(f"{'.'.join(other)} and {schema}.{name} would both load into {schema}_{name}")

    def load(target: str) -> tuple[str, str, str, int, int]:
        schema, name = tables[target]
        rows, counted = read_table(spark, db, f"{schema}.{name}"), Observation(f"load_{target}")
        rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(fs.join(dest, target))
        return schema, name, target, int(counted.get["rows"]), len(rows.columns)

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        return spark.createDataFrame(list(pool.map(load, sorted(tables))), REPORT)
