"""A hand-traced passport page and sizing sheet, end to end (all content is made up)."""

import datetime as dt
import io
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from ledgermatch.operators import passport as P
from ledgermatch.operators import reconcile as R
from ledgermatch.plans import document_queries as D
from ledgermatch.sources import pages as PG
from ledgermatch.sources import workbookdecode as WD
from ledgermatch.sources import workbooks as WB
from tests.xlsx_fixture import workbook

PAGE = """
<div class="innerCell"><h3>Prod</h3><table>
<tr><th>Наименование</th><th>Роль</th><th>Доменное имя</th><th>IP-адрес</th><th>Сайзинг</th></tr>
<tr><td rowspan="2">Web</td><td rowspan="2">front</td><td>WEB-01</td><td>10.0.0.1</td><td rowspan="2">2/4/50/0</td></tr>
<tr><td>web-02</td><td>10.0.0.2</td></tr>
<tr><td>DB</td></tr>
<tr><td></td><td></td><td>dup</td><td>10.0.0.4</td><td>8/32/50/500</td></tr>
<tr><td>Web</td><td></td><td>DUP</td><td>10.0.0.5</td><td>2/4/50/0</td></tr>
<tr><td></td><td>cache</td><td>web-10</td><td></td><td>1/2/20/0</td></tr>
</table></div>
<div class="wide innerCell"><h3>Test</h3><table>
<tr><td>IP</td><td>Имя сервера</td></tr>
<tr><td>10.0.1.1</td><td>old-01</td></tr>
</table></div>
<div class="innerCell"><h3>Notes</h3></div>
<div class="innerCell"><h3>Empty</h3><table></table></div>
<div class="innerCell"><table><tr><th>Имя сервера</th></tr><tr><td>ghost</td></tr></table></div>
"""

HEADER = ["Имя сервера", "Сайзинг\ncpu/ram/hdd sys/hdd app", "IP адрес"]
SHEET = [
    [" web-01 ", "2/4/50/0", "10.0.0.1 "],
    ["web-02", "2/4/50/0", "10.0.0.2"],
    ["WEB-02", "4/8/50/0", "10.0.0.2"],
    ["dup", "8/32/50/500", "10.0.0.4"],
    ["web-10", "1/2/20/0", None],
    [None, "1/1/1/1", "10.9.9.9"],
    ["  ", "1/1/1/1", "10.9.9.8"],
    ["new-01", "2/4/50/0", "10.0.2.1"],
]

EXPECTED = [
    ("dup", "10.0.0.4", "10.0.0.4", "8/32/50/500", "8/32/50/500", "Раздел: Prod", "matched", []),
    ("web-01", "10.0.0.1 ", "10.0.0.1", "2/4/50/0", "2/4/50/0", "Раздел: Prod", "matched", []),
    ("web-02", "10.0.0.2", "10.0.0.2", "4/8/50/0", "2/4/50/0", "Раздел: Prod", "matched", ["sizing"]),
    ("web-10", "", "", "1/2/20/0", "1/2/20/0", "Раздел: Prod", "matched", ["ip"]),
    ("new-01", "10.0.2.1", "", "2/4/50/0", "", "", "missing_in_passport", []),
    ("old-01", "", "10.0.1.1", "", "", "Раздел: Test", "missing_in_sizing", []),
]


@pytest.fixture(scope="module")
def decoded(spark):
    pages = spark.createDataFrame([(1, "sys", 0, PAGE)], "page_id bigint, scope string, doc_idx int, html string")
    content = workbook([("Титул", [(1, ["decoy"])]),
                        ("Support", [(1, HEADER)] + [(i + 2, r) for i, r in enumerate(SHEET)])])
    books = spark.createDataFrame([(7, "sys", 0, bytearray(content))],
                                  "workbook_id bigint, scope string, doc_idx int, content binary")
    return PG.decode_pages(pages), WB.decode_workbooks(books)


def report(decoded):
    pages, books = decoded
    passport = P.dedup_pages(P.fill_pages(PG.kept_rows(pages)))
    recs = P.keyed(WB.load_sizing_workbooks(books))
    sizing = P.last_record(recs, ["scope", "server_key"], ["doc_idx", "row_idx"], ["server_name", "sizing", "ip"])
    return R.reconcile(passport, sizing)


def test_report_rows_and_order(decoded):
    rep = R.ordered_report(report(decoded)).orderBy("position").collect()
    assert [r.server_key for r in rep] == [e[0] for e in EXPECTED]
    full = {r.server_key: r for r in report(decoded).collect()}
    for key, s_ip, p_ip, s_sz, p_sz, src, status, fields in EXPECTED:
        r = full[key]
        assert (r.sheet_ip, r.passport_ip, r.sheet_sizing, r.passport_sizing, r.passport_source, r.status,
                r.mismatched_fields) == (s_ip, p_ip, s_sz, p_sz, src, status, fields), key
    assert full["new-01"].row_color == "FFC7CE" and full["old-01"].row_color == "ADD8E6"
    assert full["dup"].row_color is None


def test_counts_and_widths(decoded):
    c = R.server_counts(R.all_server_keys(*(report(decoded).where(f"status <> '{s}'") for s in ("missing_in_passport", "missing_in_sizing")))).collect()[0]
    assert (c.passport_keys, c.sizing_keys, c.total_keys) == (5, 5, 6)
    w = [r.width for r in R.report_column_widths(report(decoded)).orderBy("position").collect()]
    assert w == [34, 21, 21, 20, 20, 21]


def test_nesting(decoded):
    pages, _ = decoded
    nested = P.nest_pages(P.fill_pages(PG.kept_rows(pages)))
    got = {r.section: [(g.component, g.role, [v.server_name for v in g.vms]) for g in r.groups]
           for r in nested.collect()}
    assert got == {
        "Prod": [("Web", "front", ["WEB-01", "web-02", "DUP"]), ("DB", "front", ["dup"]), ("Web", "cache", ["web-10"])],
        "Test": [("", "", ["old-01"])],
        "Notes": [],
    }


def test_workbook_errors_and_sheet_names(spark):
    good = workbook([("Support", [(1, HEADER), (2, ["a", "1/1/1/1", "10.0.0.1"])])])
    missing = workbook([("Support", [(1, ["ip адрес", "Имя сервера"]), (2, ["x", "y"])])])
    wrong = workbook([("support", [(1, HEADER)])])
    rows = [(1, "s", 0, bytearray(good)), (2, "s", 1, bytearray(missing)), (3, "s", 2, bytearray(wrong)),
            (4, "s", 3, bytearray(good[: len(good) // 2])), (5, "s", 4, bytearray())]
    books = WB.decode_workbooks(spark.createDataFrame(rows, "workbook_id bigint, scope string, doc_idx int, content binary"))
    errs = {r.workbook_id: (r.error, r.missing_columns) for r in WB.workbook_errors(books).collect()}
    assert errs == {2: ("missing_columns", ["Сайзинг\ncpu/ram/hdd sys/hdd app", "IP адрес"]), 3: ("no_sheet", []),
                    4: ("unreadable", []), 5: ("unreadable", [])}
    names = sorted((r.workbook_id, r.sheet_pos, r.sheet_name, r.is_support)
                   for r in WB.workbook_sheet_names(books).collect())
    assert names == [(1, 0, "Support", True), (2, 0, "Support", True), (3, 0, "support", False)]


def test_workbook_cell_kinds():
    # Made-up sheet XML: rich text runs, a formula with its cached value, booleans,
    # numbers, an error cell and a sparse row.
    rich = ('<c r="{ref}" t="inlineStr"><is><r><t>srv</t></r><r><t xml:space="preserve">-01 </t></r>'
            '<rPh><t>x</t></rPh></is></c>',)
    formula = ('<c r="{ref}" t="str"><f>A1</f><v>calc</v></c>',)
    err = ('<c r="{ref}" t="e"><v>#N/A</v></c>',)
    content = workbook([("Support", [
        (1, HEADER + ["extra"]),
        (2, [rich, formula, 8.0, ("<c r=\"{ref}\" t=\"b\"><v>1</v></c>",)]),
        (5, [12345, 2.5, err]),
    ])])
    err_, names, header, rows = WD.decode_workbook(content)
    assert err_ is None and names == ["Support"]
    assert header == HEADER + ["extra"]
    assert rows == [(1, ["srv-01 ", "calc", "8", "True"]), (4, ["12345", "2.5", "#N/A", None])]


def test_na_tokens_and_leftmost_column(spark):
    content = workbook([("Support", [
        (1, [" Имя сервера ", "Сайзинг\ncpu/ram/hdd sys/hdd app", "IP адрес", "Имя сервера"]),
        (2, ["NA", "N/A", "", "right"]),
        (3, ["left", "null", "n/a", "x"]),
    ])])
    books = WB.decode_workbooks(spark.createDataFrame([(1, "s", 0, bytearray(content))],
                                                      "workbook_id bigint, scope string, doc_idx int, content binary"))
    rows = [(r.row_idx, r.server_name, r.sizing, r.ip) for r in WB.load_sizing_workbooks(books).collect()]
    assert rows == [(2, "left", None, None)]


def test_workbooks_are_read_as_far_as_asked():
    """A sheet that is damaged after its header still makes the workbook unreadable, however little of it is wanted."""
    content = workbook([("Support", [(1, HEADER), (2, ["a", "1/1/1/1", "10.0.0.1"])]), ("Other", [(1, ["x"])])])
    names = ["Support", "Other"]
    assert WD.decode_workbook(content, part="names") == (None, names, None, [])
    assert WD.decode_workbook(content, part="header")[:3] == WD.decode_workbook(content)[:3] and WD.decode_workbook(content, part="header")[3] == []
    whole = zipfile.ZipFile(io.BytesIO(content))
    damaged = io.BytesIO()
    with zipfile.ZipFile(damaged, "w") as z:
        for n in whole.namelist():
            z.writestr(n, whole.read(n).replace(b"</sheetData>", b"<") if n.endswith("sheet1.xml") else whole.read(n))
    assert {WD.decode_workbook(damaged.getvalue(), part=p)[0] for p in ("header", "rows")} == {"unreadable"}
    assert WD.decode_workbook(damaged.getvalue(), part="names")[1] == names


def test_page_queries_shuffle_once(spark, sf001):
    """Pages are decoded by one pass, and their rows dealt out once."""
    plan = D.extract_passports(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and len(re.findall(r"Exchange hashpartitioning", plan)) == 1
