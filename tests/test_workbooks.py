import io
import zipfile

from landfall import fs
from landfall.sources import sheets

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _workbook(sheet_xml: str, shared: list[str], sheet_name: str = "Data") -> bytes:
    """A minimal workbook made up for the test."""
    sst = "".join(f"<si>{s}</si>" for s in shared)
    parts = {
        "xl/workbook.xml": f'<workbook {NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f'<sheets><sheet name="{sheet_name}" sheetId="1" r:id="rId7"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId7" Target="/xl/worksheets/data.xml"/></Relationships>',
        "xl/worksheets/data.xml": f"<worksheet {NS}><sheetData>{sheet_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {NS}>{sst}</sst>",
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for k, v in parts.items():
            z.writestr(k, v)
    return buf.getvalue()


def test_cells_of_every_kind(spark, scratch):
    shared = ["<t>Name</t>", "<r><t>Rich </t></r><r><t>text</t></r><rPh><t>ignored</t></rPh>", "<t>Code</t>"]
    sheet = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1" t="s"><v>2</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="AB3"><v>007</v></c><c r="C3" t="b"><v>1</v></c></row>'
        '<row r="4"><c r="A4" t="inlineStr"><is><t xml:space="preserve">  spaced  </t></is></c><c r="AB4"><v>45123</v></c></row>'
    )
    fs.write_bytes(f"{scratch}/a.xlsx", _workbook(sheet, shared))
    fs.write_bytes(f"{scratch}/b.xlsx", _workbook(sheet, shared, sheet_name="Other"))
    fs.write_bytes(f"{scratch}/broken.xlsx", b"not a zip")
    cells = {(r.workbook, r.row_no, r.col_no): r.value for r in sheets.workbook_cells(spark, scratch, "Data").collect()}
    assert cells[("a.xlsx", 3, 1)] == "Rich text"
    assert cells[("a.xlsx", 3, 28)] == "007"
    assert cells[("a.xlsx", 3, 3)] == "TRUE"
    assert cells[("a.xlsx", 4, 1)] == "  spaced  "
    assert {k[0] for k in cells} == {"a.xlsx"}
    rows = sheets.read_sheet(spark, scratch, "Data").orderBy("row_no").collect()
    assert [(r.row_no, r.name, r.code) for r in rows] == [(3, "Rich text", "007"), (4, "  spaced  ", "45123")]


def test_header_matched_by_name_across_workbooks(spark, scratch):
    first = '<row r="1"><c r="A1" t="inlineStr"><is><t>ID</t></is></c><c r="B1" t="inlineStr"><is><t>Post Code</t></is></c></row>' \
            '<row r="2"><c r="A2"><v>1</v></c><c r="B2" t="inlineStr"><is><t>0200</t></is></c></row>'
    second = '<row r="1"><c r="A1" t="inlineStr"><is><t> post code </t></is></c><c r="B1" t="inlineStr"><is><t>id</t></is></c></row>' \
             '<row r="2"><c r="A2" t="inlineStr"><is><t>0800</t></is></c><c r="B2"><v>2</v></c></row>'
    only_header = '<row r="1"><c r="A1" t="inlineStr"><is><t>id</t></is></c></row>'
    for name, xml in (("1.xlsx", first), ("2.xlsx", second), ("3.xlsx", only_header)):
        fs.write_bytes(f"{scratch}/{name}", _workbook(xml, []))
    rows = sheets.read_sheet(spark, scratch, "Data").orderBy("workbook").collect()
    assert [(r.workbook, r.id, r.post_code) for r in rows] == [("1.xlsx", "1", "0200"), ("2.xlsx", "2", "0800")]


def test_workbooks_to_typed_csv(spark, scratch):
    import datetime as dt

    from landfall.plans import sheet_loads

    # A liquidator sheet made up for the test, with dates in three forms and one bad date.
    xml = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>LIQ_NUM</t></is></c><c r="B1" t="inlineStr"><is><t>LIQ_START_DT</t></is></c></row>'
        '<row r="2"><c r="A2"><v>123.0</v></c><c r="B2"><v>43525</v></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><t>007</t></is></c><c r="B3" t="inlineStr"><is><t>1/3/2019</t></is></c></row>'
        '<row r="4"><c r="A4" t="inlineStr"><is><t>8</t></is></c><c r="B4" t="inlineStr"><is><t>31/02/2019</t></is></c></row>'
    )
    fs.write_bytes(f"{scratch}/in/w.xlsx", _workbook(xml, [], sheet_name="LIQ"))
    schema = [("liq_num", "string"), ("liq_start_dt", "timestamp_ntz")]
    got = sheet_loads.convert_workbooks(spark, f"{scratch}/in", "LIQ", schema, f"{scratch}/out", ["liq_num"])
    rows = sorted((r.row_no, r.liq_num, r.liq_start_dt) for r in got.collect())
    m = dt.datetime(2019, 3, 1)
    assert rows == [(2, "123", m), (3, "007", m), (4, "8", None)]


def _styled_workbook(sheet_xml: str, date1904: bool) -> bytes:
    """A workbook made up for the test with a styles part: plain, built-in date, custom date-time."""
    styles = (
        f'<styleSheet {NS}><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/></numFmts>'
        '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>'
    )
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    parts = {
        "xl/workbook.xml": f'<workbook {NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f'{pr}<sheets><sheet name="Data" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f"<worksheet {NS}><sheetData>{sheet_xml}</sheetData></worksheet>",
        "xl/styles.xml": styles,
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for k, v in parts.items():
            z.writestr(k, v)
    return buf.getvalue()


def test_date_styled_numbers_come_back_as_iso_text(spark, scratch):
    xml_1900 = '<row r="2"><c r="A2" s="1"><v>43525</v></c><c r="B2" s="2"><v>43525.25</v></c><c r="C2" s="0"><v>43525</v></c></row>'
    xml_1904 = '<row r="2"><c r="A2" s="1"><v>42063</v></c></row>'
    fs.write_bytes(f"{scratch}/a.xlsx", _styled_workbook(xml_1900, False))
    fs.write_bytes(f"{scratch}/b.xlsx", _styled_workbook(xml_1904, True))
    got = {(r.workbook, r.col_no): r.value for r in sheets.workbook_cells(spark, scratch, "Data").collect()}
    assert got == {
        ("a.xlsx", 1): "2019-03-01",
        ("a.xlsx", 2): "2019-03-01 06:00:00",
        ("a.xlsx", 3): "43525",
        ("b.xlsx", 1): "2019-03-01",
    }
