"""File sources and sinks: files in, decoded tables out; written outputs read back (made-up content)."""

import json
import os
import re
import tempfile
from ledgermatch.sources import files as FS
from ledgermatch.sources import json_docs as J
from ledgermatch.sources import pages as PG
from ledgermatch.sources import workbooks as WB
from tests.xlsx_fixture import workbook

PAGE = ('<div class="innerCell"><h3>Prod</h3><table><tr><th>Имя сервера</th><th>IP</th></tr>\r\n'
        '<tr><td>a-01</td><td>10.0.0.1</td></tr></table></div>')


def test_files_to_tables(spark):
    root = tempfile.mkdtemp(prefix="files-test-")
    for scope in ("alpha", "beta"):
        os.makedirs(f"{root}/{scope}")
        for i in range(2):
            with open(f"{root}/{scope}/p{i}.html", "w", encoding="utf-8") as f:
                f.write(PAGE)
        with open(f"{root}/{scope}/s.xlsx", "wb") as f:
            f.write(workbook([("Support", [(1, ["Имя сервера", "Сайзинг\ncpu/ram/hdd sys/hdd app", "IP адрес"]),
                                           (2, ["a-01", "1/2/3/4", "10.0.0.1"])])]))
        with open(f"{root}/{scope}/d.json", "w", encoding="utf-8") as f:
            json.dump([{"Имя сервера": "a-01", "Сайзинг": "1/2/3/4", "IP адрес": None}], f, ensure_ascii=False)
    with open(f"{root}/alpha/bad.html", "wb") as f:
        f.write(b"\xff\xfe<div>")
    pages = FS.read_html_files(spark, root + "/*")
    got = sorted((r.scope, r.doc_idx, os.path.basename(r.path), r.html is None) for r in pages.collect())
    assert got == [("alpha", 0, "bad.html", True), ("alpha", 1, "p0.html", False), ("alpha", 2, "p1.html", False),
                   ("beta", 0, "p0.html", False), ("beta", 1, "p1.html", False)]
    decoded = PG.decode_pages(pages)
    assert sorted(r.error or "" for r in decoded.collect()) == ["", "", "", "", "unreadable"]
    rows = PG.passport_rows_from_pages(decoded).collect()
    assert {(r.server_name, r.ip) for r in rows} == {("a-01", "10.0.0.1")} and len(rows) == 4
    books = WB.load_sizing_workbooks(WB.decode_workbooks(FS.read_workbook_files(spark, root + "/*")))
    assert sorted((r.scope, r.server_name) for r in books.collect()) == [("alpha", "a-01"), ("beta", "a-01")]
    # Decoded where they are read, documents get the same order.
    for got, expected in ((FS.decode_html_files(spark, root + "/*"), decoded), (FS.decode_workbook_files(spark, root + "/*"), WB.decode_workbooks(FS.read_workbook_files(spark, root + "/*")))):
        assert got.schema == expected.schema and sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
        plan = got._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Join") < plan.index("MapInArrow")  # below the join there is no content left
    recs = J.read_sizing_json(FS.read_json_files(spark, root + "/*")).collect()
    assert sorted((r.scope, r.server_name, r.ip) for r in recs) == [("alpha", "a-01", None), ("beta", "a-01", None)]


# Made-up values that text files often damage.
HARD_VALUES = ["", " ", "  srv ", "\tx\t", 'a "quoted" one', '"', '""', "a,b;c", "line\nbreak", "dos\r\nbreak", "\r", "\n", "back\\slash", '\\"', "#comment", "nan", "null", "é\u00a0", "'"]
