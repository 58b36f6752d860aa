"""Decoding one XLSX workbook's data sheet: sheet names, header row and cell texts.

Pure Python (standard library only), run inside Spark tasks one workbook at a time.
Only cell values are read: the sheet is found through the workbook relationships, and
cells may be shared strings (rich-text runs joined), inline strings, booleans, errors,
formula results (their cached value) or numbers. Styles and formats are ignored, so a
date shows its stored serial number.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree as ET
from xml.parsers import expat

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
DATA_SHEET = "Support"

_M = "{%s}" % MAIN_NS
_REF_RE = re.compile(r"([A-Z]+)([0-9]+)")


class Unreadable(Exception):
    pass


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _rich_text(node) -> str:
    """Text of a string item: its t elements, phonetic runs excluded."""
    parts = []
    for child in node:
        if child.tag == _M + "t":
            parts.append(child.text or "")
        elif child.tag == _M + "r":
            for t in child.iter(_M + "t"):
                parts.append(t.text or "")
    return "".join(parts)


def _number_text(v: str) -> str:
    try:
        f = float(v)
    except ValueError:
        return v
    if f.is_integer() and abs(f) < 1e16:
        return str(int(f))
    return repr(f)


def _resolve(base_dir: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(base_dir, target))


def _workbook_part(z: zipfile.ZipFile) -> str:
    try:
        rels = ET.fromstring(z.read("_rels/.rels"))
        for r in rels.iter("{%s}Relationship" % PKG_REL_NS):
            if r.get("Type", "").endswith("/officeDocument"):
                return _resolve("", r.get("Target"))
    except KeyError:
        pass
    return "xl/workbook.xml"


def _open(content: bytes):
    if not content:
        raise Unreadable("empty")
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        wb_part = _workbook_part(z)
        wb = ET.fromstring(z.read(wb_part))
        base = posixpath.dirname(wb_part)
        rels_part = posixpath.join(base, "_rels", posixpath.basename(wb_part) + ".rels")
        rels = {r.get("Id"): (r.get("Type", ""), _resolve(base, r.get("Target")))
                for r in ET.fromstring(z.read(rels_part)).iter("{%s}Relationship" % PKG_REL_NS)}
        sheets = [(s.get("name"), s.get("{%s}id" % REL_NS)) for s in wb.iter(_M + "sheet")]
    except Exception as e:  # damaged, encrypted or packed in an unknown way
        raise Unreadable(str(e)) from e
    return z, sheets, rels


def _shared_strings(z, rels):
    part = next((t for typ, t in rels.values() if typ.endswith("/sharedStrings")), None)
    if part is None or part not in z.namelist():
        return []
    root = ET.fromstring(z.read(part))
    return [_rich_text(si) for si in root.iter(_M + "si")]


def _cell_text(c, shared):
    t = c.get("t", "n")
    if t == "inlineStr":
        is_ = c.find(_M + "is")
        return _rich_text(is_) if is_ is not None else None
    v = c.find(_M + "v")
    if v is None or v.text is None:
        return None
    if t == "s":
        return shared[int(v.text)]
    if t == "b":
        return "True" if v.text.strip() in ("1", "true") else "False"
    if t in ("str", "e", "d"):
        return v.text
    return _number_text(v.text)


def _sheet_rows(elements, shared):
    """(row number, cell texts by column) of each row element."""
    next_row = 1
    for row in elements:
        r = int(row.get("r")) if row.get("r") else next_row
        next_row = r + 1
        cells = {}
        next_col = 0
        for c in row.iter(_M + "c"):
            ref = c.get("r")
            m = _REF_RE.fullmatch(ref) if ref else None
            col = _col_index(m.group(1)) if m else next_col
            next_col = col + 1
            cells[col] = _cell_text(c, shared)
        yield r, cells


def decode_workbook(content: bytes, sheet: str = DATA_SHEET, part: str = "rows"):
    """(error, sheet_names, header, rows) of one workbook.

    error is 'unreadable', 'no_sheet' or None. header is the first row's cell texts by
    column (None where a cell is omitted); rows are (row_idx, cells) for every later row
    holding a cell, row_idx being the sheet row number minus one. ``part`` 'names' reads no
    sheet; 'header' reads the first row and only checks that what follows is whole.
    """
    try:
        z, sheets, rels = _open(content)
        names = [n for n, _ in sheets]
        rid = next((r for n, r in sheets if n == sheet), None)
        if rid is None:
            return "no_sheet", names, None, []
        if part == "names":
            return None, names, None, []
        shared, data = _shared_strings(z, rels), rels[rid][1]
        if part == "header":
            with z.open(data) as f:
                first = next((e for _, e in ET.iterparse(f) if e.tag == _M + "row"), None)
            parsed = list(_sheet_rows([first] if first is not None else [], shared))
            with z.open(data) as f:
                expat.ParserCreate().ParseFile(f)
        else:
            parsed = list(_sheet_rows(ET.fromstring(z.read(data)).iter(_M + "row"), shared))
    except Exception:  # whatever is wrong with one workbook costs this workbook only
        return "unreadable", None, None, []
    width = max((max(c) + 1 for _, c in parsed if c), default=0)
    header_cells = next((c for r, c in parsed if r == 1), {})
    header = [header_cells.get(i) for i in range(width)]
    rows = [(r - 1, [c.get(i) for i in range(width)]) for r, c in parsed if r > 1 and c]
    return None, names, header, rows
