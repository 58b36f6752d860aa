"""Document pipelines over whole tables, checked against plain-Python versions of the same rules.

The per-document decoders are run directly in Python; header binding, fill down, grouping
and sheet validation are then done by hand and compared with the Spark queries, which do
that work with DataFrame expressions, windows and aggregations.
"""

import json
import os

import pyarrow.parquet as pq
import pytest

from ledgermatch.plans import document_queries as DQ
from ledgermatch.plans import inventory_queries as IQ
from ledgermatch.profile import NA_TOKENS, REQUIRED_SHEET_HEADERS, SHEET_FIELDS, WS_CHARS
from ledgermatch.sources import pagedecode, workbookdecode


def _table(data_dir, name, columns):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet"), columns=columns).to_pylist()


def _passport_aliases(data_dir):
    rows = [r for r in _table(data_dir, "header_aliases", ["alias", "field", "priority", "side"])
            if r["side"] == "passport"]
    out = {}
    for r in sorted(rows, key=lambda r: (r["field"], r["priority"], r["alias"])):
        out.setdefault(r["field"], []).append(r["alias"])
    return out


def _normalize_header(h):
    return "".join(ch for ch in h.lower() if ch != "-" and ch not in WS_CHARS)


def page_vms_by_hand(pages, aliases):
    out = []
    for p in pages:
        error, sections = pagedecode.decode_page(p["html"])
        if error:
            continue
        for s in sections:
            if not s["title"] or not s["has_table"] or not s["grid"]:
                continue
            grid = s["grid"]
            pos = {}
            for i, h in enumerate(grid[0]):
                pos[_normalize_header(h)] = i          # the rightmost equal header wins

            def first(field):
                return next((pos[a] for a in aliases.get(field, ()) if a in pos), None)

            name_i, comp_i, role_i = first("server_name"), first("component"), first("role")
            ip_cols = [pos[a] for a in aliases.get("ip", ()) if a in pos]
            sizing_cols = [pos[a] for a in aliases.get("sizing", ()) if a in pos]
            component = role = ""
            named = []
            for row_idx, cells in enumerate(grid[1:], start=1):
                def cell(i):
                    return cells[i] if i is not None and i < len(cells) and cells[i] is not None else ""
                component = cell(comp_i) or component
                role = cell(role_i) or role
                name = cell(name_i)
                ip = next((cells[i] for i in ip_cols if i < len(cells)), "")
                sizing = next((cells[i] for i in sizing_cols if i < len(cells)), "")
                if name:
                    named.append((row_idx, component, role, name, ip, sizing))
            group_idx = {}
            for row_idx, component, role, *_ in named:
                group_idx.setdefault((component, role), row_idx)
            for row_idx, component, role, name, ip, sizing in named:
                out.append((p["page_id"], p["scope"], p["doc_idx"], s["section_idx"], s["title"],
                            group_idx[(component, role)], row_idx, component, role, name, ip, sizing))
    return out


def workbook_rows_by_hand(books):
    out = []
    for b in books:
        error, _, header, rows = workbookdecode.decode_workbook(b["content"])
        if error:
            continue
        h = [x.strip() if x is not None else None for x in header]
        if any(r not in h for r in REQUIRED_SHEET_HEADERS):
            continue
        cols = {field: h.index(name) for field, name in SHEET_FIELDS}     # leftmost match

        def value(cells, i):
            v = cells[i] if i < len(cells) else None
            return None if v is None or v == "" or v in NA_TOKENS else v

        for row_idx, cells in rows:
            vals = {field: value(cells, i) for field, i in cols.items()}
            if vals["server_name"] is not None:
                out.append((b["workbook_id"], b["scope"], b["doc_idx"], row_idx,
                            vals["server_name"], vals["sizing"], vals["ip"]))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_extract_passport_vms_matches_python(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    pages = _table(d, "passport_pages", ["page_id", "scope", "doc_idx", "html"])
    want = sorted(page_vms_by_hand(pages, _passport_aliases(d)))
    got = sorted(tuple(r) for r in DQ.extract_passport_vms(spark, d).collect())
    assert len(want) > 0
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_load_sizing_workbooks_matches_python(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    books = _table(d, "sizing_workbooks", ["workbook_id", "scope", "doc_idx", "content"])
    want = sorted(workbook_rows_by_hand(books), key=lambda r: (r[0], r[3]))
    got = sorted((tuple(r) for r in DQ.load_sizing_workbooks(spark, d).collect()), key=lambda r: (r[0], r[3]))
    assert len(want) > 0
    assert got == want


def test_approx_counts_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = {r.scope: (r.passport_keys, r.sizing_keys, r.total_keys) for r in IQ.server_counts(spark, d).collect()}
    approx = {r.scope: (r.passport_keys, r.sizing_keys, r.total_keys) for r in IQ.approx_server_counts(spark, d).collect()}
    assert set(approx) == set(exact)
    for scope, counts in exact.items():
        for e, a in zip(counts, approx[scope]):
            assert abs(a - e) <= 0.05 * e, (scope, counts, approx[scope])


def report_by_hand(vms, sheet_rows, bad_scopes):
    """Last record per key on each side, full outer match, classification (quarantined scopes left out)."""
    passport, sizing = {}, {}
    for page_id, scope, doc_idx, sec_idx, section, group_idx, row_idx, _, _, name, ip, sz in vms:
        key = name.strip().lower()
        order = (doc_idx, page_id, sec_idx, group_idx, row_idx)
        if key and ((scope, key) not in passport or order > passport[(scope, key)][0]):
            passport[(scope, key)] = (order, ip, sz, section)
    for workbook_id, scope, doc_idx, row_idx, name, sz, ip in sheet_rows:
        key = name.strip().lower()
        order = (doc_idx, workbook_id, row_idx)
        if key and ((scope, key) not in sizing or order > sizing[(scope, key)][0]):
            sizing[(scope, key)] = (order, ip, sz)
    out = []
    for scope, key in set(passport) | set(sizing):
        if scope in bad_scopes:
            continue
        p, s = passport.get((scope, key)), sizing.get((scope, key))
        both = p is not None and s is not None
        status = "matched" if both else ("missing_in_passport" if s else "missing_in_sizing")
        ip_mm = both and (s[1] if s[1] is not None else "nan").strip() != p[1].strip()
        sz_mm = both and (s[2] if s[2] is not None else "nan").strip() != p[2].strip()
        out.append((scope, key, (s[1] or "") if s else "", p[1] if p else "", (s[2] or "") if s else "",
                    p[2] if p else "", "Раздел: " + p[3] if p else "", status, ip_mm, sz_mm))
    return out


def test_reconcile_documents_matches_python(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    pages = _table(d, "passport_pages", ["page_id", "scope", "doc_idx", "html"])
    books = _table(d, "sizing_workbooks", ["workbook_id", "scope", "doc_idx", "content"])
    failed_pages = {p["scope"] for p in pages if pagedecode.decode_page(p["html"])[0]}
    loaded, failed_books = set(), set()
    for b in books:
        error, _, header, _ = workbookdecode.decode_workbook(b["content"])
        names = [x.strip() if x is not None else None for x in header or []]
        (failed_books if error or any(r not in names for r in REQUIRED_SHEET_HEADERS) else loaded).add(b["scope"])
    assert failed_books & loaded - failed_pages, "a failed workbook beside a good one must not cost the scope"
    bad = failed_pages | (failed_books - loaded)
    listed = DQ.left_out_scopes(spark, d).collect()
    assert {r.scope for r in listed if r.reason == "failed_page"} == failed_pages
    assert {r.scope for r in listed if r.reason == "no_loadable_workbook"} == failed_books - loaded
    want = sorted(report_by_hand(page_vms_by_hand(pages, _passport_aliases(d)), workbook_rows_by_hand(books), bad))
    got = sorted((r.scope, r.server_key, r.sheet_ip, r.passport_ip, r.sheet_sizing, r.passport_sizing, r.passport_source,
                  r.status, r.ip_mismatch, r.sizing_mismatch) for r in DQ.reconcile_documents(spark, d).collect())
    assert len(want) > 0
    assert got == want


def test_json_document_per_page_and_workbook(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    pages = _table(d, "passport_pages", ["page_id", "scope", "doc_idx", "html"])
    want = {p["page_id"]: [] for p in pages if not pagedecode.decode_page(p["html"])[0]}
    vms = {}
    for page_id, _, _, sec, _, group, row, component, role, name, ip, sizing in page_vms_by_hand(pages, _passport_aliases(d)):
        groups = vms.setdefault((page_id, sec), {})
        groups.setdefault((group, component, role), []).append((row, {"Имя сервера": name, "IP адрес": ip, "Сайзинг": sizing}))
    for p in pages:
        for s in pagedecode.decode_page(p["html"])[1] if p["page_id"] in want else []:
            if s["title"] and (not s["has_table"] or s["table_has_tr"]):
                data = [{"Наименование": c, "Роль": r, "ВМ": [v for _, v in sorted(rows, key=lambda x: x[0])]}
                        for (_, c, r), rows in sorted(vms.get((p["page_id"], s["section_idx"]), {}).items())]
                want[p["page_id"]].append({"Раздел": s["title"], "Данные": data})
    got = DQ.page_json_documents(spark, d).collect()
    assert {r.page_id: json.loads(r.body) for r in got} == want
    assert all(r.sections == len(want[r.page_id]) and r.vms == r.body.count("Имя сервера") for r in got)

    rows = {}
    for book, _, _, row, name, sizing, ip in workbook_rows_by_hand(_table(d, "sizing_workbooks", ["workbook_id", "scope", "doc_idx", "content"])):
        rows.setdefault(book, []).append((row, {"Имя сервера": name, "Сайзинг": sizing, "IP адрес": ip}))
    got = {r.workbook_id: json.loads(r.body) for r in DQ.workbook_json_documents(spark, d).collect()}
    assert {k: v for k, v in got.items() if v} == {k: [x for _, x in sorted(v, key=lambda x: x[0])] for k, v in rows.items()}
