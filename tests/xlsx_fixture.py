"""Builds small XLSX packages by hand, for decoder tests (all content is made up)."""

import io
import zipfile
from xml.sax.saxutils import escape

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
WS_TYPE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"
SST_TYPE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings"


def col_letter(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def sheet_xml(rows, shared):
    """rows: list of (row_number, [values]); str -> shared string (odd columns inline), None -> omitted."""
    out = []
    for rn, vals in rows:
        cells = []
        for ci, v in enumerate(vals):
            ref = f"{col_letter(ci)}{rn}"
            if v is None:
                continue
            if isinstance(v, tuple):
                cells.append(v[0].format(ref=ref))
            elif isinstance(v, str) and ci % 2 == 0:
                shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            elif isinstance(v, str):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        out.append(f'<row r="{rn}">{"".join(cells)}</row>')
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>{"".join(out)}</sheetData></worksheet>'


def workbook(sheets):
    """sheets: list of (name, rows). Returns XLSX bytes."""
    shared = []
    bodies = [sheet_xml(rows, shared) for _, rows in sheets]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("_rels/.rels", f'<Relationships {PNS}><Relationship Id="rId1" '
                   'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
                   'Target="xl/workbook.xml"/></Relationships>')
        sh = "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>{sh}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{WS_TYPE}" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        rels += f'<Relationship Id="rId{len(sheets) + 1}" Type="{SST_TYPE}" Target="sharedStrings.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships {PNS}>{rels}</Relationships>")
        for i, b in enumerate(bodies):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", b)
        si = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{si}</sst>")
    return buf.getvalue()
