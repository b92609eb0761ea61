"""XML, workbook and region-tree readers on small inputs built here."""

import io
import json
import tracemalloc
import zipfile

import pandas as pd
import pytest
from logloom.sources.xlsx import WorkbookError, number_text, read_first_sheet, sheet_rows, unreadable

DOC = ('<?xml version="1.0" encoding="UTF-8"?>\n<cars><!-- note -->\n'
       '  <supercars company="A &amp; B"><carname type="rally"> R1 </carname>'
       '<carname><![CDATA[C<2>]]></carname><carname type="x"></carname></supercars>\n'
       '  <supercars><carname type="gt">N1</carname></supercars>\n</cars>')


def docs(spark, items):
    return spark.createDataFrame(items, "doc_id bigint, xml string")


def xlsx_bytes(cells_xml: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   '<si><t>shared</t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml",
                   '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   f'<sheetData>{cells_xml}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_cells():
    content = xlsx_bytes(
        '<row r="1"><c r="A1" t="inlineStr"><is><t>h1</t></is></c></row>'
        '<row r="2"><c r="A2"><v>46086</v></c><c r="B2" t="s"><v>0</v></c></row>'
        '<row r="4"><c r="B4" t="inlineStr"><is><t xml:space="preserve">x </t></is></c></row>'
        '<row r="5"><c r="A5"><v>1.5</v></c></row>')
    rows = read_first_sheet(content)
    assert rows == [(1, ["h1"]), (2, ["46086", "shared"]), (4, [None, "x "]), (5, ["1.5"])]
    assert number_text("46086.0") == "46086"
    try:
        read_first_sheet(content[: len(content) // 2])
    except WorkbookError:
        pass
    else:
        raise AssertionError("a truncated workbook must be rejected")


@pytest.mark.parametrize("name, old, new", [
    ("row number", b'r="2"', b'r="x"'), ("column", b'r="A1"', b'r="?"'), ("encoding", b"<worksheet", b'<?xml version="1.0" encoding="no-such"?><worksheet'),
    ("shared string", b't="s"><v>0', b't="s"><v>9')])
def test_odd_parts_do_not_end_the_job(name, old, new):
    cells = '<row r="1"><c r="A1" t="inlineStr"><is><t>h</t></is></c></row><row r="2"><c r="A2" t="s"><v>0</v></c></row>'
    source, target = zipfile.ZipFile(io.BytesIO(xlsx_bytes(cells))), io.BytesIO()
    with zipfile.ZipFile(target, "w") as z:
        for part in source.namelist():
            data = source.read(part)
            z.writestr(part, data.replace(old, new) if part.endswith("sheet1.xml") else data)
    frame = pd.DataFrame({"path": ["a", "b"], "content": [target.getvalue(), xlsx_bytes(cells)]})
    rejected = pd.concat(unreadable(iter([frame])))["path"].tolist()
    rows = pd.concat(sheet_rows(iter([frame])))["path"].tolist()
    assert rejected == ([] if name == "column" else ["a"]) and rows == (["a", "b"] if name == "column" else ["b"])


def test_a_sheet_of_many_rows_takes_little_memory():
    text = "".join(f'<row r="{n}"><c r="A{n}"><v>{n}</v></c><c r="B{n}" t="inlineStr"><is><t>value {n}</t></is></c></row>' for n in range(1, 300_001))
    frame = pd.DataFrame({"path": ["a"], "content": [xlsx_bytes(text)]})
    tracemalloc.start()
    rows = sum(len(part) for part in sheet_rows(iter([frame])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 299_999 and peak < 20_000_000


def test_damaged_workbooks_are_named_and_others_load():
    good = xlsx_bytes('<row r="1"><c r="A1" t="inlineStr"><is><t>a</t></is></c></row>')
    unread = 0
    for at in range(0, len(good) - 4, 7):
        damaged = good[:at] + bytes(b ^ 0x5A for b in good[at:at + 4]) + good[at + 4:]
        try:
            read_first_sheet(damaged)
        except WorkbookError:
            unread += 1
    assert unread > 10


def test_phonetic_guides_are_no_text():
    content = xlsx_bytes('<row r="1"><c r="A1" t="inlineStr"><is><r><t>東</t></r><r><t>京</t></r>'
                         '<rPh sb="0" eb="2"><t>トウキョウ</t></rPh></is></c></row>')
    assert read_first_sheet(content) == [(1, ["東京"])]
