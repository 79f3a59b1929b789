"""Registers read as whole rows: odd cells, damaged workbooks, both date systems."""

import datetime as dt
import io
import os
import zipfile

from landfall import fs
from landfall.plans.workbook_loads import auditor_sheet_load, convert_registers, sheet_report, typed_register, workbook_sheets_to_csv

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook(sheets, strings=(), date1904=False):
    """A small workbook made up for the test; ``sheets`` maps names to the XML of their rows."""
    listed = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets, 1))
    parts = {
        "xl/workbook.xml": f'<workbook {NS} xmlns:r="r"><workbookPr date1904="{int(date1904)}"/><sheets>{listed}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>" + "".join(f'<Relationship Id="r{i}" Target="s{i}.xml"/>' for i in range(1, len(sheets) + 1)) + "</Relationships>",
        "xl/sharedStrings.xml": f"<sst {NS}>" + "".join(f"<si>{s}</si>" for s in strings) + "</sst>",
        **{f"xl/s{i}.xml": f"<worksheet {NS}><sheetData>{rows}</sheetData></worksheet>" for i, rows in enumerate(sheets.values(), 1)},
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


def text(ref, value):
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'


HEADER = '<row r="1">' + text("A1", "aud_start_dt") + text("B1", " AUD_NUM ") + text("C1", "Comments") + text("E1", "AUD_NAME") + "</row>"
ROWS = (
    '<row r="3"><c r="A3"><v>1</v></c><c r="B3" s="4"><v>1.20E3</v></c><c r="E3" t="s"><v>0</v></c></row>'
    '<row r="4">' + text("A4", "   ") + "</row>"
    '<row r="7"><c r="A7"><v>99999999999999999999</v></c>' + text("B7", "007") + '<c r="E7" t="s"><v>88</v></c></row>'
    '<row r="8">' + text("A8", "29/02/2023") + "</row><row r=\"9\">" + text("A9", "29/02/2024") + "</row>"
)


def test_rows_and_reports(spark, scratch):
    good = workbook({"Notes": "", "REG_AUDITOR_202401": HEADER + ROWS, "LIQUIDATOR_2024": HEADER}, ["<r><t>Ann </t></r><r><t>Lee</t></r>"])
    later = workbook({"REG_AUDITOR_202402": HEADER + ROWS, "LIQUIDATOR_202402": ""}, ["<t>x</t>"], date1904=True)
    broken = workbook({"REG_AUDITOR_202401": HEADER, "Notes": "<row>"})
    files = {"good": good, "later": later, "broken": broken, "cut": good[:-40], "empty": b"", "page": b"<html></html>", "none": None}
    table = spark.createDataFrame([(n, bytearray(c) if c is not None else None, 1) for n, c in files.items()], "file_name string, content binary, row_no int")
    rows = convert_registers(table, scratch)

    found = {(r["file_name"], r["register"]): tuple(r)[2:] for r in sheet_report(rows).collect()}
    assert found.pop(("good", "auditor")) == ("converted", "REG_AUDITOR_202401", 4, 2)
    assert found.pop(("good", "liquidator")) == ("no_sheet", None, None, None)
    assert found.pop(("later", "auditor")) == ("converted", "REG_AUDITOR_202402", 4, 2)
    assert found.pop(("later", "liquidator")) == ("converted", "LIQUIDATOR_202402", 0, 0)
    assert len(found) == 10 and set(found.values()) == {("damaged", None, None, None)}

    typed = {(r["file_name"], r["row_no"]): (r["aud_start_dt"], r["aud_num"], r["aud_name"], r["aud_firm"]) for r in typed_register(rows, "auditor").collect()}
    assert typed["good", 3] == (dt.datetime(1899, 12, 31), "1200", "Ann Lee", None)
    assert typed["later", 3] == (dt.datetime(1904, 1, 2), "1200", "x", None)
    assert typed["good", 7] == (None, "007", "88", None)
    assert typed["good", 8][0] is None and typed["good", 9][0] == dt.datetime(2024, 2, 29)
    rejects = spark.read.csv(fs.join(scratch, "excel", "_rejects.csv"), header=True)
    assert {r["raw_value"] for r in rejects.collect()} == {"99999999999999999999", "29/02/2023"}


def test_stored_workbooks(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    report = workbook_sheets_to_csv(spark, source).collect()
    assert len(report) == 2 * spark.read.parquet(f"{source}/workbooks.parquet").count()
    assert auditor_sheet_load(spark, source).count() == sum(r["row_count"] or 0 for r in report if r["register"] == "auditor")
