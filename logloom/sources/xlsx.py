"""Reading the first worksheet of .xlsx workbooks on executors.

An .xlsx file is a zip archive of XML parts. Spark has no reader for it, so each workbook's bytes are
unpacked inside the task that holds them (``mapInPandas``): the workbook part names the first sheet,
its relationship gives the sheet's part, and cells are read from that part with shared or inline
strings resolved. Parts are read as events, so a sheet's rows are never held together; a workbook is
read through once before its rows are returned, as damage may only show at its end. Workbooks are
independent, so parallelism is per file and nothing passes through the driver.
"""

from __future__ import annotations

import io
import re
import struct
import zipfile
import zlib
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd

NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

ROW_SCHEMA = "path string, sheet_row int, date_field string, other_field string"
REJECT_SCHEMA = "path string, error string"


# What a damaged archive, an encrypted one (RuntimeError), one with an unknown compression or a part in an
# unknown encoding (LookupError) raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, RuntimeError, NotImplementedError, OSError, EOFError, LookupError,
              ET.ParseError, ValueError, struct.error)
FRAME_ROWS = 10_000


class WorkbookError(ValueError):
    """The bytes are not a readable .xlsx workbook with a worksheet."""


def _first_sheet_part(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = book.find(f"{NS_MAIN}sheets")
    first = sheets.find(f"{NS_MAIN}sheet") if sheets is not None else None
    if first is None:
        raise WorkbookError("workbook has no worksheet")
    rel_id = first.get(f"{NS_REL}id")
    target = None
    if "xl/_rels/workbook.xml.rels" in z.namelist():
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{NS_PKG_REL}Relationship"):
            if rel.get("Id") == rel_id:
                target = rel.get("Target")
    if target is None:
        target = "worksheets/sheet1.xml"
    target = target.lstrip("/")
    return target if target.startswith("xl/") else f"xl/{target}"


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    return [_rich_text(item) for item in _elements(z, "xl/sharedStrings.xml", f"{NS_MAIN}si")]


def _elements(z: zipfile.ZipFile, part: str, name: str) -> Iterator[ET.Element]:
    """The elements of one name in a part, each when it ends; it is emptied afterwards."""
    parents = []
    with z.open(part) as stream:
        for event, element in ET.iterparse(stream, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == name:
                yield element
                parents[-1].remove(element)


def _rich_text(item: ET.Element) -> str:
    """The text of a string item and its runs, without phonetic guides."""
    texts = [*item.findall(f"{NS_MAIN}t"), *item.findall(f"{NS_MAIN}r/{NS_MAIN}t")]
    return "".join(t.text or "" for t in texts)


def number_text(raw: str) -> str:
    """Shortest decimal text of a numeric cell: 46086 gives '46086', 1.5 gives '1.5'."""
    value = float(raw)
    if value.is_integer() and abs(value) < 1e21:
        return str(int(value))
    return repr(value)


def _column_index(ref: str | None, fallback: int) -> int:
    if not ref:
        return fallback
    letters = re.match(r"[A-Z]+", ref)
    if not letters:
        return fallback
    index = 0
    for ch in letters.group(0):
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        inline = cell.find(f"{NS_MAIN}is")
        return None if inline is None else _rich_text(inline)
    v = cell.find(f"{NS_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    return number_text(v.text)


def iter_first_sheet(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Rows of the first worksheet as ``(row_number, [cell text by column])``; raises WorkbookError."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        part = _first_sheet_part(z)
        shared = _shared_strings(z)
        for pos, row in enumerate(_elements(z, part, f"{NS_MAIN}row"), start=1):
            cells: list[str | None] = []
            for cpos, cell in enumerate(row.iter(f"{NS_MAIN}c")):
                col = _column_index(cell.get("r"), cpos)
                cells += [None] * (col + 1 - len(cells))
                cells[col] = _cell_text(cell, shared)
            if cells:
                yield int(row.get("r") or pos), cells
    except UNREADABLE as exc:
        raise WorkbookError(str(exc)) from exc


def read_first_sheet(content: bytes) -> list[tuple[int, list[str | None]]]:
    """All rows of ``iter_first_sheet``."""
    return list(iter_first_sheet(content))


def check_workbook(content: bytes) -> None:
    """Raises WorkbookError unless the whole first worksheet can be read."""
    for _ in iter_first_sheet(content):
        pass


def sheet_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: workbook rows below the header row, columns A and B."""
    columns = ["path", "sheet_row", "date_field", "other_field"]
    out = []
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                check_workbook(content)
            except WorkbookError:
                continue
            for number, cells in iter_first_sheet(content):
                if number > 1:
                    out.append((path, number, *(cells + [None])[:2]))
                if len(out) == FRAME_ROWS:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
    yield pd.DataFrame(out, columns=columns)


def unreadable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: workbooks that cannot be read, with the error."""
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                check_workbook(content)
            except WorkbookError as exc:
                out.append((path, str(exc)))
        yield pd.DataFrame(out, columns=["path", "error"])
