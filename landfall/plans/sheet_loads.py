"""Workbook sheets to typed CSV: declared schema, date conversion, inference.

The cells of one named sheet across many workbooks arrive as text rows
(``workbook, sheet_name, row_no`` and one column per header name). The
typed conversion matches columns by header name, converts the date columns
with :func:`landfall.functions.dates.sheet_date` and keeps identifiers as text
(leading zeros matter). The untyped scan infers each column's type from all
its cells with one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import fs
from landfall.functions.dates import is_blank, is_rejected, sheet_date
from landfall.plans.common import table_path
from landfall.session import work_dir
from landfall.sinks import csv
from landfall.sources.sheets import read_sheet

KEYS = ["workbook", "sheet_name", "row_no"]

# The declared schema of the liquidator sheet, in sheet order.
LIQUIDATOR_SCHEMA = [
    ("register_name", "string"),
    ("liq_num", "string"),
    ("off_liq_num", "string"),
    ("liq_name", "string"),
    ("liq_start_dt", "timestamp_ntz"),
    ("off_liq_start_dt", "timestamp_ntz"),
    ("liq_status", "string"),
    ("liq_susp_dt", "timestamp_ntz"),
    ("liq_add_local", "string"),
    ("liq_add_state", "string"),
    ("liq_add_pcode", "string"),
    ("liq_add_country", "string"),
    ("liq_firm", "string"),
]
# Identifier columns a spreadsheet may have stored as numbers ("123.0").
NUMBER_AS_TEXT = ["liq_num", "off_liq_num", "liq_add_pcode"]


def sheet_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "liquidator_sheet"))


def _by_header(cells: DataFrame, name: str) -> Column:
    lookup = {c.lower(): c for c in cells.columns}
    if name.lower() not in lookup:
        return F.lit(None).cast("string")
    return F.col(f"`{lookup[name.lower()]}`")


def _number_text(cell: Column) -> Column:
    return F.regexp_replace(cell, r"^([0-9]+)\.0\z", "$1")


def apply_schema(cells: DataFrame, schema: list[tuple[str, str]], number_as_text: list[str]) -> DataFrame:
    """One row per input row under the declared ``schema``, columns matched by header name.

    Text stays as given, except that a whole number stored as ``123.0`` in a
    ``number_as_text`` column loses its ``.0``. Timestamp columns are read by
    :func:`sheet_date`; unconvertible cells become null (see :func:`rejects`).
    """
    cols = []
    for name, kind in schema:
        cell = _by_header(cells, name)
        if kind == "timestamp_ntz":
            cols.append(sheet_date(cell).alias(name))
        elif name in number_as_text:
            cols.append(_number_text(cell).alias(name))
        else:
            cols.append(cell.cast(kind).alias(name))
    return cells.select(*KEYS, *cols)


def rejects(cells: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Every date cell that is not blank and cannot be converted, with its raw text."""
    date_cols = [n for n, k in schema if k == "timestamp_ntz"]
    stacked = cells.select(
        *KEYS,
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), _by_header(cells, n).alias("raw_value")) for n in date_cols])
        ).alias("c"),
    ).select(*KEYS, "c.column_name", "c.raw_value")
    return stacked.where(is_rejected(F.col("raw_value")))


def convert_workbooks(
    spark: SparkSession,
    paths: str | list[str],
    sheet: str,
    schema: list[tuple[str, str]],
    dest: str,
    number_as_text: list[str] | None = None,
) -> DataFrame:
    """Read ``sheet`` from every workbook under ``paths``, type it, write ``<dest>/excel/<sheet>.csv``.

    Columns are matched by header name in each workbook; rejected date cells
    go to ``<dest>/excel/_rejects/<sheet>.csv``. Returns the typed CSV read back.
    """
    cells = read_sheet(spark, paths, sheet)
    typed = apply_schema(cells, schema, number_as_text or [])
    path = fs.join(dest, "excel", f"{sheet}.csv")
    csv.write_csv(typed, path)
    csv.write_csv(rejects(cells, schema), fs.join(dest, "excel", "_rejects", f"{sheet}.csv"))
    return csv.read_csv(spark, path, typed.schema)


def sheet_to_csv_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The liquidator sheet under its declared schema, as typed CSV under ``excel/``."""
    cells = sheet_cells(spark, source_dir)
    dest = work_dir(spark, "sheet_to_csv_typed")
    typed = apply_schema(cells, LIQUIDATOR_SCHEMA, NUMBER_AS_TEXT)
    path = fs.join(dest, "excel", "liquidator.csv")
    csv.write_csv(typed, path)
    csv.write_csv(rejects(cells, LIQUIDATOR_SCHEMA), fs.join(dest, "excel", "_rejects", "liquidator.csv"))
    return csv.read_csv(spark, path, typed.schema)


_SQL_DATE = """CASE
    WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime({c}, '%Y-%m-%d')
    WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} 00:00:00$') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN try_strptime({c}, '%d/%m/%Y')
    WHEN regexp_matches({c}, '^[0-9]{{1,7}}$') THEN CAST(DATE '1899-12-30' + CAST({c} AS INTEGER) AS TIMESTAMP)
    END"""


def _num_text_sql(c: str) -> str:
    return f"regexp_replace({c}, '^([0-9]+)\\.0$', '\\1') AS {c}"


SHEET_TO_CSV_TYPED_SQL = f"""
SELECT workbook, sheet_name, row_no, register_name, {_num_text_sql('liq_num')}, {_num_text_sql('off_liq_num')},
       liq_name, {_SQL_DATE.format(c='liq_start_dt')} AS liq_start_dt,
       {_SQL_DATE.format(c='off_liq_start_dt')} AS off_liq_start_dt, liq_status,
       {_SQL_DATE.format(c='liq_susp_dt')} AS liq_susp_dt, liq_add_local, liq_add_state,
       {_num_text_sql('liq_add_pcode')}, liq_add_country, liq_firm
FROM liquidator_sheet
"""


def sheet_conversion_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date cells of the liquidator sheet that the typed conversion cannot read."""
    return rejects(sheet_cells(spark, source_dir), LIQUIDATOR_SCHEMA)


SHEET_CONVERSION_REJECTS_SQL = " UNION ALL ".join(
    f"""SELECT workbook, sheet_name, row_no, '{c}' AS column_name, {c} AS raw_value FROM liquidator_sheet
WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, '^\\s*$') AND ({_SQL_DATE.format(c=c)}) IS NULL"""
    for c in ("liq_start_dt", "off_liq_start_dt", "liq_susp_dt")
)


# --- untyped scan with inference -------------------------------------------------------------

# Numbers as they would be written back: a zero before another digit marks an identifier, which is text.
_INTEGER = r"^-?(0|[1-9][0-9]{0,17})\z"
_DECIMAL = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def infer_types(cells: DataFrame, columns: list[str]) -> dict[str, str]:
    """A Spark type per column: the narrowest of bigint, double, timestamp_ntz, string.

    A type fits when every non-blank cell converts to it; blank cells do not
    count. A column with leading zeros stays text. Decided from one aggregate row of counts, over all cells.
    """
    aggs = []
    for c in columns:
        cell = F.col(f"`{c}`")
        filled = ~is_blank(cell)
        aggs += [
            F.count(F.when(filled, 1)).alias(f"{c}__n"),
            F.count(F.when(filled & cell.rlike(_INTEGER), 1)).alias(f"{c}__int"),
            F.count(F.when(filled & cell.rlike(_DECIMAL), 1)).alias(f"{c}__dbl"),
            F.count(F.when(filled & sheet_date(cell).isNotNull() & ~cell.rlike(r"^[0-9]+$"), 1)).alias(f"{c}__ts"),
        ]
    counts = cells.agg(*aggs).first()
    types = {}
    for c in columns:
        n = counts[f"{c}__n"]
        if n == 0:
            types[c] = "string"
        elif counts[f"{c}__int"] == n:
            types[c] = "bigint"
        elif counts[f"{c}__dbl"] == n:
            types[c] = "double"
        elif counts[f"{c}__ts"] == n:
            types[c] = "timestamp_ntz"
        else:
            types[c] = "string"
    return types


def read_sheet_inferred(cells: DataFrame) -> DataFrame:
    """The sheet's cells typed by :func:`infer_types`; blank cells become null."""
    columns = [c for c in cells.columns if c not in KEYS]
    types = infer_types(cells, columns)
    out = []
    for c in columns:
        cell = F.when(~is_blank(F.col(f"`{c}`")), F.col(f"`{c}`"))
        t = types[c]
        out.append((sheet_date(cell) if t == "timestamp_ntz" else cell.cast(t)).alias(c))
    return cells.select(*KEYS, *out)


def sheet_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The liquidator sheet read without a schema, types inferred, as CSV under ``excel/``."""
    dest = work_dir(spark, "sheet_scan")
    typed = read_sheet_inferred(sheet_cells(spark, source_dir))
    path = fs.join(dest, "excel", "liquidator_inferred.csv")
    csv.write_csv(typed, path)
    return csv.read_csv(spark, path, typed.schema)


# --- register over all workbooks -------------------------------------------------------------


def merge_register(typed: DataFrame) -> DataFrame:
    """One row per liquidator from typed sheet rows: its latest entry and the months it was listed.

    Numbers are compared without surrounding spaces and leading zeros; rows
    without one are left out. A workbook's month is the six digits before
    ``.xlsx``; one without them counts as the oldest.
    """
    month = F.nullif(F.regexp_extract("workbook", r"([0-9]{6})\.xlsx\z", 1), F.lit(""))
    number = F.regexp_replace(F.trim("liq_num"), r"^0+(?=[0-9])", "")
    rows = typed.where(~is_blank(F.col("liq_num"))).select(
        number.alias("liq_num"), month.alias("month"), *KEYS,
        F.trim("liq_name").alias("liq_name"), F.lower(F.trim("liq_status")).alias("liq_status"),
        "liq_start_dt", "liq_susp_dt", "liq_firm",
    )
    fields = ["liq_name", "liq_status", "liq_start_dt", "liq_susp_dt", "liq_firm"]
    # A first step per month keeps the count of months free of a set per liquidator.
    by_month = rows.groupBy("liq_num", "month").agg(F.max(F.struct("month", *KEYS, *fields)).alias("latest"))
    return by_month.groupBy("liq_num").agg(
        F.max("latest").alias("latest"), F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count("month").alias("months"),
    ).select("liq_num", *[f"latest.{c}" for c in fields], "first_month", "last_month", "months")


def liquidator_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """The register of liquidators merged from all monthly workbooks."""
    return merge_register(apply_schema(sheet_cells(spark, source_dir), LIQUIDATOR_SCHEMA, NUMBER_AS_TEXT))


LIQUIDATOR_REGISTER_SQL = f"""
WITH typed AS (
    SELECT * REPLACE (regexp_replace(trim(liq_num), '^0+([0-9])', '\\1') AS liq_num),
           nullif(regexp_extract(workbook, '([0-9]{{6}})\\.xlsx$', 1), '') AS month
    FROM ({SHEET_TO_CSV_TYPED_SQL}) WHERE liq_num IS NOT NULL AND trim(liq_num) <> ''),
months AS (
    SELECT liq_num, min(month) AS first_month, max(month) AS last_month, count(DISTINCT month) AS months
    FROM typed GROUP BY liq_num)
SELECT liq_num, trim(liq_name) AS liq_name, lower(trim(liq_status)) AS liq_status, liq_start_dt, liq_susp_dt, liq_firm,
       first_month, last_month, months
FROM typed JOIN months USING (liq_num)
QUALIFY row_number() OVER (
    PARTITION BY liq_num ORDER BY month DESC NULLS LAST, workbook DESC, sheet_name DESC, row_no DESC) = 1
"""
