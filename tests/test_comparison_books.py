"""Comparison workbooks: layout, colours, exact texts, and what a second run leaves (made-up content)."""

import glob
import re
import zipfile

from ledgermatch.operators.reconcile import REPORT_COLUMNS
from ledgermatch.plans import document_queries as D
from ledgermatch.profile import REPORT_BLOCK_TITLES, REPORT_COLUMN_LABELS
from ledgermatch.sources import comparison_books as CB
from ledgermatch.sources.comparison_books import read_comparison_workbooks, write_comparison_workbooks
from ledgermatch.sources.workbookdecode import decode_workbook
from tests.test_files_and_sinks import HARD_VALUES

HEADER = [label for _, label in REPORT_COLUMN_LABELS]
PINK, BLUE = "FFC7CE", "ADD8E6"


def expected_lines(rows):
    """(line, cells, fills) of one system's sheet, from its report rows."""
    out, line = [], 1
    for rank, title in enumerate(REPORT_BLOCK_TITLES):
        out += [(line, [title], [None]), (line + 1, HEADER, [None] * 6)]
        line += 2
        for r in sorted((r for r in rows if r.status_rank == rank), key=lambda r: r.server_key):
            fills = [r.row_color] * 6 if rank else [None, None, PINK if r.ip_mismatch else None, None, PINK if r.sizing_mismatch else None, None]
            out.append((line, [r[c] for c, _ in REPORT_COLUMN_LABELS], fills))
            line += 1
        line += 1
    return out


def sheets(found):
    by_scope = {}
    for r in sorted(found.collect(), key=lambda r: (r.scope, r.line)):
        by_scope.setdefault(r.scope, []).append((r.line, r.cells, r.fills))
    return by_scope


def report(spark, rows):
    types = {"status_rank": "int", "ip_mismatch": "boolean", "sizing_mismatch": "boolean", "mismatched_fields": "array<string>"}
    return spark.createDataFrame(rows, ", ".join(f"{c} {types.get(c, 'string')}" for c in REPORT_COLUMNS))


def test_every_system_gets_a_sheet(spark, sf001):
    rows = D.reconcile_documents(spark, sf001).collect()
    documents = {r.scope for t in ("passport_pages", "sizing_workbooks") for r in spark.read.parquet(f"{sf001}/{t}.parquet").collect()}
    scopes = documents - {r.scope for r in D.left_out_scopes(spark, sf001).collect()}
    assert sheets(D.comparison_workbooks(spark, sf001)) == {s: expected_lines([r for r in rows if r.scope == s]) for s in scopes}


def test_texts_stay_exact_and_old_workbooks_go(spark, tmp_path):
    path = f"{tmp_path}/with space"
    names = ["a/b", "a_b", "x" * 300, "Система " * 20, ""]
    odd = [*HARD_VALUES, "\x00\x1f", "_x0041_", "__x005F_x0041_", "<b>&amp;</b>", "\ufffe", "😀"]
    rows = [(s, f"{i:02d}{v}", v, v, odd[-i - 1], v, "s", "matched", 0, i % 2 == 0, i % 3 == 0, [], None) for s in names for i, v in enumerate(odd)]
    rows += [("a/b", "m", "1", "", "2", "", "", "missing_in_passport", 1, False, False, [], PINK), ("a/b", "n", "", "1", "", "2", "s", "missing_in_sizing", 2, False, False, [], BLUE)]
    given = report(spark, rows)
    scopes = spark.createDataFrame([(s,) for s in [*names, "nothing to report"]], "scope string")
    write_comparison_workbooks(given, scopes, path)
    reported = given.collect()
    assert sheets(read_comparison_workbooks(spark, path)) == {s: expected_lines([r for r in reported if r.scope == s]) for s in [*names, "nothing to report"]}
    assert len(glob.glob(f"{path}/*.xlsx")) == len(names) + 1

    write_comparison_workbooks(given, scopes.where("scope = 'a_b'"), path)
    assert list(sheets(read_comparison_workbooks(spark, path))) == ["a_b"]
    assert len(glob.glob(f"{path}/*.xlsx")) == 1


def test_workbooks_open_elsewhere(spark, tmp_path):
    """The library's own reader of sizing workbooks, which follows the package's relations, finds the cells; titles are bold, columns fit."""
    rows = [("s", "server-with-a-long-name-that-is-wider-than-any-title", "10.0.0.1", "10.0.0.2", "1/2/3/4", "1/2/3/4", "", "matched", 0, True, False, ["ip"], None)]
    write_comparison_workbooks(report(spark, rows), spark.createDataFrame([("s",)], "scope string"), f"{tmp_path}/out")
    (file,) = glob.glob(f"{tmp_path}/out/*.xlsx")
    with open(file, "rb") as f:
        error, names, header, found = decode_workbook(f.read(), "Sheet")
    assert (error, names, header[0], len(found)) == (None, ["Sheet"], REPORT_BLOCK_TITLES[0], 6)
    assert found[1] == (2, list(rows[0][1:7]))
    with zipfile.ZipFile(file) as parts:
        assert parts.testzip() is None
        sheet, styles = (parts.read(p).decode() for p in ("xl/worksheets/sheet1.xml", "xl/styles.xml"))
    assert [int(w) for w in re.findall(r'width="(\d+)"', sheet)] == [len(rows[0][1]) + 2, *(len(h) + 2 for h in HEADER[1:])]
    bold = int(re.search(r'<c r="A1" s="(\d+)"', sheet)[1])
    assert 'fontId="1"' in re.findall(r"<xf [^>]*>", styles.split("<cellXfs")[1])[bold]


def test_long_sheets_are_written_and_read_in_blocks(tmp_path):
    """Lines go to the file many at a time, and those that end in a later block than they begin are read whole."""
    written = []

    class Noting(zipfile.ZipFile):
        def open(self, name, mode="r", **options):
            part = super().open(name, mode, **options)
            if mode == "w":
                write = part.write
                part.write = lambda data: written.append(len(data)) or write(data)
            return part

    texts = [["", "я&<" * (i % 90), "\r_x0041_", "a\nb", f"{i}", "😀"] for i in range(3000)]
    lines = [{"block": 0, "kind": CB.WIDTHS, "cells": ["9"] * 6 + ["1"], "styles": None}]
    lines += [{"block": 0, "kind": CB.SERVER, "cells": cells, "styles": [None, PINK, None, BLUE, None, None]} for cells in texts]
    with Noting(tmp_path / "book.xlsx", "w") as book:
        CB._write_book(book, iter(lines))
    assert len(written) < len(lines) / 10
    with zipfile.ZipFile(tmp_path / "book.xlsx") as parts:
        assert list(CB._read_lines(parts)) == [(i, cells, [None, PINK, None, BLUE, None, None]) for i, cells in enumerate(texts, 1)]
