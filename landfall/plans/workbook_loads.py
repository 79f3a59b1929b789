"""Registers of auditors and liquidators straight from workbook files to typed CSV.

Every workbook is decoded once into whole rows (:func:`register_rows`). Typing
them, reporting cells that do not convert and counting what each sheet held are
Spark expressions on those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import fs
from landfall.functions.dates import sheet_cell_date
from landfall.plans.common import table_path
from landfall.plans.sheet_loads import LIQUIDATOR_SCHEMA
from landfall.session import ensure_checkpoint_dir, work_dir
from landfall.sinks import csv
from landfall.sources.sheets import register_rows

REGISTERS = {"auditor": r"REG_AUDITOR_[0-9]{6}", "liquidator": r"LIQUIDATOR_[0-9]{6}"}

# The declared schema of the auditor sheet, in sheet order.
AUDITOR_SCHEMA = [
    ("register_name", "string"),
    ("aud_num", "string"),
    ("aud_name", "string"),
    ("aud_start_dt", "timestamp_ntz"),
    ("aud_status", "string"),
    ("aud_susp_dt", "timestamp_ntz"),
    ("aud_add_local", "string"),
    ("aud_add_state", "string"),
    ("aud_add_pcode", "string"),
    ("aud_add_country", "string"),
    ("aud_firm", "string"),
]
SCHEMAS = {"auditor": AUDITOR_SCHEMA, "liquidator": LIQUIDATOR_SCHEMA}
PLACE = ["file_name", "sheet_name", "row_no"]


def typed_register(rows: DataFrame, register: str) -> DataFrame:
    """The rows of one register under its declared schema; a missing column or a date that doesn't convert is null."""
    def typed(name: str, kind: str) -> Column:
        cell = F.col("cells")[name]
        return (sheet_cell_date(cell, F.col("date1904")) if kind == "timestamp_ntz" else cell["text"]).alias(name)

    wanted = rows.where((F.col("register") == register) & F.col("row_no").isNotNull())
    return wanted.select(*PLACE, *(typed(*column) for column in SCHEMAS[register]))


def _bad_dates() -> Column:
    """The cells of a row, by column, that stand in a date column and hold no date."""
    return F.map_filter("cells", lambda name, cell: name.endswith("_dt") & sheet_cell_date(cell, F.col("date1904")).isNull())


def convert_registers(workbooks: DataFrame, dest: str, registers: tuple[str, ...] = tuple(REGISTERS)) -> DataFrame:
    """Write each register as ``<dest>/excel/<register>.csv`` and return the decoded rows.

    Date cells that don't convert are listed with their place and text in ``<dest>/excel/_rejects.csv``.
    """
    ensure_checkpoint_dir(workbooks.sparkSession)
    rows = register_rows(workbooks, {r: REGISTERS[r] for r in registers}).checkpoint()
    for register in registers:
        csv.write_csv(typed_register(rows, register), fs.join(dest, "excel", f"{register}.csv"))
    bad = rows.where("row_no IS NOT NULL").select("register", *PLACE, F.explode(_bad_dates()).alias("column_name", "cell"))
    csv.write_csv(bad.select("register", *PLACE, "column_name", F.col("cell.text").alias("raw_value")), fs.join(dest, "excel", "_rejects.csv"))
    return rows


def sheet_report(rows: DataFrame) -> DataFrame:
    """``file_name, register, status, sheet_name, row_count, bad_dates`` for each workbook and register."""
    converted = F.col("status") == "converted"
    return rows.groupBy("file_name", "register").agg(
        F.max("status").alias("status"), F.max("sheet_name").alias("sheet_name"),
        F.count("row_no").alias("row_count"), F.coalesce(F.sum(F.size(_bad_dates())), F.lit(0)).alias("bad_dates"),
    ).select(
        "file_name", "register", "status", "sheet_name", F.when(converted, F.col("row_count")).alias("row_count"),
        F.when(converted, F.col("bad_dates")).alias("bad_dates"),
    )


def _workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "workbooks"))


def workbook_sheets_to_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both registers of every workbook as typed CSV under ``excel/``; what became of each sheet."""
    return sheet_report(convert_registers(_workbooks(spark, source_dir), work_dir(spark, "workbook_sheets_to_csv")))


def auditor_sheet_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The auditors of every workbook, written as typed CSV under ``excel/`` and read back."""
    dest = work_dir(spark, "auditor_sheet_load")
    rows = convert_registers(_workbooks(spark, source_dir), dest, ("auditor",))
    return csv.read_csv(spark, fs.join(dest, "excel", "auditor.csv"), typed_register(rows, "auditor").schema)
