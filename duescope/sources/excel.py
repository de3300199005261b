"""Excel (.xlsx) workbooks: a small cell codec used inside Spark tasks.

An .xlsx file is a zip of XML parts. Reading takes the first sheet in
workbook order and returns its rows as lists of cell text: shared strings,
inline strings, numbers (their stored text), booleans and formulas' cached
values; sparse cells and skipped rows become empty cells. A workbook cannot be
split, so a job's parallelism is one task per file; the decode runs on the
executors through ``mapInPandas`` and never on the driver. Rows are read and
written one at a time, so a task holds none but the current one.
"""

from __future__ import annotations

import functools
import io
import itertools
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, time, timedelta
from typing import BinaryIO
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL, _INLINE, _TEXT, _VALUE = (f"{{{_NS['m']}}}{name}" for name in ("c", "is", "t", "v"))
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


class WorkbookError(ValueError):
    """The file is not a readable .xlsx workbook."""


@functools.cache
def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


@functools.cache
def _col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.find("m:sheets", _NS)
    if sheets is None or len(sheets) == 0:
        raise WorkbookError("workbook has no sheets")
    rid = sheets[0].get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise WorkbookError("first sheet not found")


def _each(part: BinaryIO, parent: str, child: str) -> Iterator[ET.Element]:
    """The ``child`` elements of ``parent``, each let go before the next is given."""
    parent, child = (f"{{{_NS['m']}}}{name}" for name in (parent, child))
    found = None
    for event, element in ET.iterparse(part, ("start", "end")):
        if event == "start":
            if element.tag == parent:
                found = element
        elif element.tag == child and found is not None:
            yield element
            found.clear()


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    with z.open("xl/sharedStrings.xml") as part:
        return ["".join(t.text or "" for t in si.iter(_TEXT)) for si in _each(part, "sst", "si")]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """The cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    shown = {int(f.get("numFmtId")): f.get("formatCode") or "" for f in root.iterfind("m:numFmts/m:numFmt", _NS)}
    plain = {i: re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", code).lower() for i, code in shown.items()}
    dates = {*range(14, 18), 22} | {i for i, code in plain.items() if "y" in code or "d" in code}
    return {i for i, x in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)) if int(x.get("numFmtId") or 0) in dates}


def _date_text(serial: str, first: datetime) -> str:
    """A day number as ``yyyy-MM-dd``, with the time of day if there is one. What
    is no day stays as it is."""
    try:
        when = first + timedelta(seconds=round(float(serial) * 86400))
    except (ValueError, OverflowError):
        return serial
    return when.strftime("%Y-%m-%d" if when.time() == time() else "%Y-%m-%d %H:%M:%S")


def read_rows(data: bytes) -> list[list[str | None]]:
    """All rows of the first sheet at once, as ``each_row`` gives them."""
    return list(each_row(data))


def each_row(workbook: bytes | BinaryIO) -> Iterator[list[str | None]]:
    """The rows of the first sheet as cell text (None for empty cells). An open file is
    read as its rows are taken. Any damage to the workbook is a ``WorkbookError``, raised
    where it is met."""
    try:
        with zipfile.ZipFile(io.BytesIO(workbook) if isinstance(workbook, bytes) else workbook) as z:
            if any(part.header_offset < 0 for part in z.infolist()):
                raise zipfile.BadZipFile("the beginning of the file is missing")
            yield from _each_row(z)
    except (zipfile.BadZipFile, zlib.error, EOFError, KeyError, ET.ParseError, IndexError, TypeError, ValueError,
            OverflowError, NotImplementedError, RuntimeError) as e:
        raise WorkbookError(str(e)) from e


def _each_row(z: zipfile.ZipFile) -> Iterator[list[str | None]]:
    shared = _shared_strings(z)
    dates = _date_styles(z)
    first = datetime(1904, 1, 1) if b'date1904="1"' in z.read("xl/workbook.xml") else datetime(1899, 12, 30)
    with z.open(_first_sheet_path(z)) as sheet:
        yield from _sheet_rows(sheet, shared, dates, first)


def _sheet_rows(sheet: BinaryIO, shared: list[str], dates: set[int], first: datetime) -> Iterator[list[str | None]]:
    given = 0
    for row in _each(sheet, "sheetData", "row"):
        r_attr = row.get("r")
        r_idx = int(r_attr) - 1 if r_attr else given
        while given < r_idx:
            yield []
            given += 1
        cells: list[str | None] = []
        for c in row.findall(_CELL):
            ref = _REF.match(c.get("r") or "")
            pos = _col_index(ref.group(1)) if ref else len(cells)
            while len(cells) < pos:
                cells.append(None)
            t = c.get("t")
            if t == "inlineStr":
                is_el = c.find(_INLINE)
                val = "".join([x.text or "" for x in is_el.iter(_TEXT)]) if is_el is not None else None
            else:
                v = c.find(_VALUE)
                raw = v.text if v is not None else None
                if raw is None:
                    val = None
                elif t == "s":
                    val = shared[int(raw)]
                elif t == "b":
                    val = "TRUE" if raw == "1" else "FALSE"
                elif t in (None, "n") and int(c.get("s") or 0) in dates:
                    val = _date_text(raw, first)
                else:
                    val = raw
            cells.append(val)
        yield cells
        given += 1


def write_workbook(header: list[str], rows: Iterable[list[str | None]], numeric_columns: set[int] = frozenset()) -> bytes:
    """The bytes of a workbook made by ``save_workbook``."""
    buf = io.BytesIO()
    save_workbook(buf, header, rows, numeric_columns)
    return buf.getvalue()


def save_workbook(file: BinaryIO, header: list[str], rows: Iterable[list[str | None]],
                  numeric_columns: set[int] = frozenset()) -> None:
    """Write a minimal one-sheet .xlsx: text as inline strings; columns listed in
    ``numeric_columns`` are stored as number cells when their text is a number."""
    def cell(ref: str, v: str | None, numeric: bool) -> str:
        if v is None:
            return ""
        if numeric and re.match(r"^-?[0-9]+(\.[0-9]+)?$", v):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'

    parts = {
        "[Content_Types].xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            '</Types>'),
        "_rels/.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="{_NS["rel"]}">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
            'officeDocument" Target="xl/workbook.xml"/></Relationships>'),
        "xl/workbook.xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<workbook xmlns="{_NS["m"]}" xmlns:r="{_NS["r"]}"><sheets>'
            '<sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'),
        "xl/_rels/workbook.xml.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="{_NS["rel"]}">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
            'worksheet" Target="worksheets/sheet1.xml"/></Relationships>'),
    }
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
        with io.TextIOWrapper(z.open("xl/worksheets/sheet1.xml", "w", force_zip64=True), encoding="utf-8") as sheet:
            sheet.write('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                        f'<worksheet xmlns="{_NS["m"]}"><sheetData>')
            for r, vals in enumerate(itertools.chain([header], rows), start=1):
                cells = "".join(cell(f"{_col_letters(i)}{r}", v, r > 1 and i in numeric_columns) for i, v in enumerate(vals))
                sheet.write(f'<row r="{r}">{cells}</row>')
            sheet.write("</sheetData></worksheet>")
