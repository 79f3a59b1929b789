"""Workbooks (``.xlsx``): the cells of a named sheet, from many workbooks at once.

Each workbook is one task: its bytes come from Spark's ``binaryFile`` source
and a small decoder on the executor walks the sheet's XML with ``iterparse``
and emits one row per non-empty cell, in batches, so memory stays bounded
however large the sheet. Everything after that is Spark: the header row
names the columns of each workbook (so column order may differ between
workbooks), and one conditional aggregate turns cells into rows.

Cell text is returned as stored: shared, inline and rich-text strings as
their text; numbers and formula results as the text of their stored value.
A number whose cell style is a date or time format is a day serial; it is
returned as ISO text (``yyyy-mm-dd``, with `` HH:MM:SS`` when it has a time),
counting from the workbook's date system (1900 or 1904). Convert types
afterwards, for example with :func:`landfall.functions.dates.sheet_date`.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from typing import NamedTuple
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, MapType, StringType, StructField, StructType

from landfall.operators.joins import bounded_broadcast
from landfall.session import ship_package

CELL_SCHEMA = StructType(
    [
        StructField("workbook", StringType()),
        StructField("sheet_name", StringType()),
        StructField("row_no", LongType()),
        StructField("col_no", IntegerType()),
        StructField("value", StringType()),
    ]
)

BATCH_CELLS = 50_000


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def column_number(ref: str) -> int:
    """``A`` is 1, ``Z`` 26, ``AA`` 27: the column of a cell reference like ``AB12``."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n


def _phonetic_text(elem) -> set:
    return {id(t) for r in elem.iter() if _local(r.tag) == "rPh" for t in r.iter()}


def _string_item(elem) -> str:
    skip = _phonetic_text(elem)
    return "".join(n.text or "" for n in elem.iter() if _local(n.tag) == "t" and id(n) not in skip)


def _sheet_part(z: zipfile.ZipFile, sheet: str) -> str | None:
    """The archive path of the worksheet named ``sheet`` (resolved through the relationships)."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rel_id = None
    for node in wb.iter():
        if _local(node.tag) == "sheet" and node.get("name") == sheet:
            rel_id = next((v for k, v in node.attrib.items() if _local(k) == "id"), None)
    if rel_id is None:
        return None
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for node in rels.iter():
        if _local(node.tag) == "Relationship" and node.get("Id") == rel_id:
            target = node.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    return None


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    with z.open("xl/sharedStrings.xml") as f:
        for _, elem in ET.iterparse(f):
            if _local(elem.tag) == "si":
                out.append(_string_item(elem))
                elem.clear()
    return out


# Built-in number formats that show dates or times.
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}


def _is_date_format(code: str) -> bool:
    """A custom number format shows a date or time when, outside quoted text,
    escapes and bracketed sections, it uses day, month, year, hour or second."""
    plain = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", code)
    return re.search(r"[dDmMyYhHsS]", plain) is not None


def _date_styles(z: zipfile.ZipFile) -> list[bool]:
    """For each cell style index, whether it formats numbers as dates."""
    if "xl/styles.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for node in root.iter():
        if _local(node.tag) == "numFmt":
            custom[int(node.get("numFmtId"))] = node.get("formatCode", "")
    flags = []
    for node in root.iter():
        if _local(node.tag) == "cellXfs":
            for xf in node:
                if _local(xf.tag) != "xf":
                    continue
                fmt = int(xf.get("numFmtId", "0"))
                flags.append(fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])))
    return flags


def _uses_1904(z: zipfile.ZipFile) -> bool:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    return any(
        _local(n.tag) == "workbookPr" and n.get("date1904", "").lower() in ("1", "true") for n in wb.iter()
    )


def serial_text(raw: str, date1904: bool) -> str:
    """A day serial as ISO text: the date, plus the time of day when there is one; as stored when it is no date."""
    try:
        stamp = _dt.datetime(1899, 12, 30) + _dt.timedelta(days=float(raw) + (1462 if date1904 else 0))
    except (ValueError, OverflowError):
        return raw
    stamp = stamp.replace(microsecond=0) + _dt.timedelta(seconds=round(stamp.microsecond / 1e6))
    if stamp.time() == _dt.time(0):
        return stamp.date().isoformat()
    return stamp.isoformat(sep=" ")


class Cell(NamedTuple):
    """A cell that is not empty: its column, its stored text, whether that is a number, and its style."""

    column: int
    text: str
    is_number: bool
    style: str | None


def _cell_text(c: ET.Element, kind: str, strings: list[str]) -> str | None:
    if kind == "inlineStr":
        inline = next((x for x in c if _local(x.tag) == "is"), None)
        return _string_item(inline) if inline is not None else None
    raw = next((x.text for x in c if _local(x.tag) == "v"), None)
    if raw is None:
        return None
    if kind == "s":
        try:
            return strings[int(raw)]
        except (ValueError, IndexError):  # a string that the workbook does not hold
            return raw
    if kind == "b":
        return "TRUE" if raw.strip() in ("1", "true") else "FALSE"
    if kind == "d":
        return raw.removesuffix("T00:00:00")
    return raw


def _sheet_rows(z: zipfile.ZipFile, part: str, strings: list[str]) -> Iterator[tuple[int, list[Cell]]]:
    """Number and cells of each row of a worksheet, as it is read."""
    row_no = 0
    with z.open(part) as f:
        for _, elem in ET.iterparse(f):
            if _local(elem.tag) != "row":
                continue
            row_no = int(elem.get("r")) if (elem.get("r") or "").isdigit() else row_no + 1
            cells, column = [], 0
            for c in elem:
                if _local(c.tag) != "c":
                    continue
                column = column_number(c.get("r")) if c.get("r") else column + 1
                kind = c.get("t", "n")
                text = _cell_text(c, kind, strings)
                if text:
                    cells.append(Cell(column, text, kind == "n", c.get("s")))
            yield row_no, cells
            elem.clear()


def decode_cells(content: bytes, sheet: str, last_row: int | None = None):
    """Yield ``(row_no, col_no, text)`` for every non-empty cell of ``sheet``.

    With ``last_row``, reading stops after that row (a header costs one row).

    Yields nothing when the workbook has no such sheet; raises
    ``zipfile.BadZipFile`` or ``ET.ParseError`` when it is not a workbook.
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    part = _sheet_part(z, sheet)
    if part is None:
        return
    date_styles, date1904 = _date_styles(z), _uses_1904(z)
    for row_no, cells in _sheet_rows(z, part, _shared_strings(z)):
        if last_row is not None and row_no > last_row:
            return
        for cell in cells:
            dated = cell.is_number and _styled_as_date(cell.style, date_styles)
            yield row_no, cell.column, serial_text(cell.text, date1904) if dated else cell.text


def _styled_as_date(style: str | None, date_styles: list[bool]) -> bool:
    return style is not None and style.isdigit() and int(style) < len(date_styles) and date_styles[int(style)]


# What reading a damaged workbook raises.
DAMAGE = (zipfile.BadZipFile, zlib.error, RuntimeError, NotImplementedError, EOFError, OSError, ET.ParseError, KeyError, ValueError)


def open_workbook(content: bytes | None) -> zipfile.ZipFile | None:
    """The workbook in ``content`` if it is whole and all its XML is well-formed, else None."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content or b""))
        z.getinfo("xl/workbook.xml")
        for info in z.infolist():
            with z.open(info) as f:
                if info.filename.lower().endswith((".xml", ".rels")):
                    expat.ParserCreate().ParseFile(f)
                else:
                    while f.read(1 << 20):
                        pass
        return z
    except (*DAMAGE, expat.ExpatError):
        return None


def sheet_names(z: zipfile.ZipFile) -> list[str]:
    """The names of the workbook's sheets, in order."""
    return [n.get("name", "") for n in ET.fromstring(z.read("xl/workbook.xml")).iter() if _local(n.tag) == "sheet"]


def plain_number(raw: str) -> str:
    """A whole number without exponent or fraction; any other text as it is."""
    try:
        value = Decimal(raw.strip())
        return str(int(value)) if value == value.to_integral_value() and value.adjusted() < 40 else raw
    except (InvalidOperation, OverflowError, ValueError):
        return raw


ROW_FIELDS = [
    StructField("register", StringType()),
    StructField("status", StringType()),
    StructField("sheet_name", StringType()),
    StructField("date1904", BooleanType()),
    StructField("row_no", LongType()),
    StructField("cells", MapType(StringType(), StructType([StructField("text", StringType()), StructField("is_number", BooleanType())]))),
]
BATCH_ROWS = 5_000


def register_rows(workbooks: DataFrame, registers: dict[str, str], name: str = "file_name", content: str = "content") -> DataFrame:
    """Whole rows of each workbook's sheets, and what became of each sheet.

    ``registers`` gives the pattern of a sheet's name for each register; a
    workbook's first sheet with such a name is read. For every workbook and
    register there is one row without ``row_no``, whose ``status`` is
    ``damaged``, ``no_sheet`` or ``converted``. After a ``converted`` one come
    the sheet's rows below the first that have a cell with more than white
    space. ``cells`` maps the names in the first row, in lower case, to the
    stored text and whether it is a number. A workbook is decoded by one task
    and its rows leave whole, so no cell is shuffled.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [name, *(f.name for f in ROW_FIELDS)]
        for batch in batches:
            for file, data in zip(batch[name], batch[content]):
                z = open_workbook(data)
                found = {r: None if z is None else next((s for s in sheet_names(z) if re.fullmatch(p, s)), None) for r, p in registers.items()}
                strings = _shared_strings(z) if any(found.values()) else []
                for register, sheet in found.items():
                    if sheet is None:
                        yield pd.DataFrame([(file, register, "damaged" if z is None else "no_sheet", None, None, None, None)], columns=columns, dtype=object)
                        continue
                    date1904, header = _uses_1904(z), {}
                    rows = [(file, register, "converted", sheet, date1904, None, None)]
                    for row_no, cells in _sheet_rows(z, _sheet_part(z, sheet), strings):
                        cells = [c for c in cells if not c.text.isspace()]
                        if row_no == 1:
                            header = {c.column: re.sub(r"\s+", "_", c.text.strip().lower()) for c in reversed(cells)}
                        elif cells:
                            named = {header.get(c.column, f"column_{c.column}"): {"text": plain_number(c.text) if c.is_number else c.text, "is_number": c.is_number} for c in reversed(cells)}
                            rows.append((file, register, None, sheet, date1904, row_no, named))
                        if len(rows) >= BATCH_ROWS:
                            yield pd.DataFrame(rows, columns=columns, dtype=object)
                            rows = []
                    yield pd.DataFrame(rows, columns=columns, dtype=object)

    ship_package(workbooks.sparkSession)
    # Workbooks differ in size by far more than rows do, so they are dealt out one by one.
    dealt = workbooks.select(name, content).repartition(workbooks.sparkSession.sparkContext.defaultParallelism)
    return dealt.mapInPandas(run, StructType([workbooks.schema[name], *ROW_FIELDS]))


def workbook_cells(
    spark: SparkSession, paths: str | list[str], sheet: str, last_row: int | None = None
) -> DataFrame:
    """``workbook, sheet_name, row_no, col_no, value`` for every non-empty cell of ``sheet``.

    ``workbook`` is the file's path below the folder it was found in. A file that
    is not a whole workbook, or has no such sheet, gives no cells. With
    ``last_row``, only the rows up to it are read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(paths)

    roots = [re.sub(r"^[a-z0-9]+:/*", "/", p).rstrip("/") + "/" for p in ([paths] if isinstance(paths, str) else paths)]

    def run(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                plain = re.sub(r"^[a-z0-9]+:/*", "/", path)
                name = next((plain[len(r):] for r in roots if plain.startswith(r)), path.rsplit("/", 1)[-1])
                rows = []
                try:
                    for _ in decode_cells(bytes(content), sheet, last_row):
                        pass  # damage anywhere in the sheet shows before its first cell is passed on
                    for r, c, v in decode_cells(bytes(content), sheet, last_row):
                        rows.append((name, sheet, r, c, v))
                        if len(rows) >= BATCH_CELLS:
                            yield pd.DataFrame(rows, columns=[f.name for f in CELL_SCHEMA.fields])
                            rows = []
                except DAMAGE:
                    rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=[f.name for f in CELL_SCHEMA.fields])

    ship_package(spark)
    return files.select("path", "content").mapInPandas(run, CELL_SCHEMA)


def sheet_rows(cells: DataFrame, header_row: int = 1, header: DataFrame | None = None) -> DataFrame:
    """Rows of the sheet: ``workbook, sheet_name, row_no`` and one text column per header name.

    Header names are matched trimmed and ignoring case (spaces become ``_``),
    so the same column may sit at different positions in different workbooks.
    Rows without any non-empty cell do not exist in a workbook and give no row.
    ``header`` may hold the header cells when they were read apart.
    """
    if header is None:
        header = cells.where(F.col("row_no") == header_row)
    key = F.lower(F.regexp_replace(F.trim(F.col("value")), r"\s+", "_"))
    # One row per workbook column: bounded by workbooks times columns, checked.
    named = bounded_broadcast(header.select("workbook", "sheet_name", "col_no", key.alias("column")))
    # One name per distinct header: bounded by the sheet's columns.
    names = sorted(r["column"] for r in named.select("column").distinct().collect())
    data = cells.where(F.col("row_no") > header_row).join(named, ["workbook", "sheet_name", "col_no"])
    return data.groupBy("workbook", "sheet_name", "row_no").agg(
        *[F.max(F.when(F.col("column") == n, F.col("value"))).alias(n) for n in names]
    )


def read_sheet(spark: SparkSession, paths: str | list[str], sheet: str, header_row: int = 1) -> DataFrame:
    """The named sheet of every workbook under ``paths`` as text rows (see :func:`sheet_rows`).

    The header rows are read first (each workbook is read only up to its
    header), then every workbook is decoded once for its data.
    """
    header = workbook_cells(spark, paths, sheet, last_row=header_row).where(F.col("row_no") == header_row)
    return sheet_rows(workbook_cells(spark, paths, sheet), header_row, header)
