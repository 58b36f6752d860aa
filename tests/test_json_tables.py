"""JSON document readers over whole tables, checked against Python's own JSON parser.

Every document is parsed with ``json.loads`` (which accepts bare NaN) and flattened by
hand; the Spark readers must give the same rows and flag the same documents.
"""

import json
import math
import os

import pytest

from ledgermatch.plans import document_queries as Q


def _docs(data_dir, table):
    import pyarrow.parquet as pq
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet"),
                         columns=["doc_id", "scope", "doc_idx", "body"]).to_pylist()


def _parse(body):
    """The parsed array of objects, or None when the body is not one."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, list) or not all(isinstance(x, dict) for x in doc):
        return None
    return doc


def _text(v):
    """A passport field as read: absent or null is '', strings unchanged."""
    return "" if v is None else (v if isinstance(v, str) else json.dumps(v))


def _sizing_value(v):
    """A sizing field as read: NaN, null and absent are missing; integers become their text."""
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, bool):
        return json.dumps(v)
    if isinstance(v, int):
        return str(v)
    return v


def passport_rows_by_hand(docs):
    out = []
    for d in docs:
        doc = _parse(d["body"])
        for si, sec in enumerate(doc or []):
            for gi, grp in enumerate(sec.get("Данные") or []):
                for vi, vm in enumerate(grp.get("ВМ") or []):
                    out.append((d["doc_id"], d["scope"], d["doc_idx"], si, _text(sec.get("Раздел")), gi,
                                _text(grp.get("Наименование")), _text(grp.get("Роль")), vi,
                                _text(vm.get("Имя сервера")), _text(vm.get("IP адрес")), _text(vm.get("Сайзинг"))))
    return out


def sizing_rows_by_hand(docs):
    out = []
    for d in docs:
        for i, rec in enumerate(_parse(d["body"]) or [], start=1):
            out.append((d["doc_id"], d["scope"], d["doc_idx"], i, _sizing_value(rec.get("Имя сервера")),
                        _sizing_value(rec.get("Сайзинг")), _sizing_value(rec.get("IP адрес"))))
    return out


def _same_sizing(spark_rows, hand_rows):
    """Equal rows; a non-integer JSON number is compared by value, not by its text form."""
    def key(r):
        return r[:4]
    s, h = sorted(spark_rows, key=key), sorted(hand_rows, key=key)
    assert len(s) == len(h)
    for a, b in zip(s, h):
        for x, y in zip(a, b):
            if isinstance(y, float):
                assert float(x) == y
            else:
                assert x == y, (a, b)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_read_passport_json_matches_python(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = sorted(tuple(r) for r in Q.read_passport_json(spark, d).collect())
    assert got == sorted(passport_rows_by_hand(_docs(d, "passport_json")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_read_sizing_json_matches_python(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    _same_sizing([tuple(r) for r in Q.read_sizing_json(spark, d).collect()],
                 sizing_rows_by_hand(_docs(d, "sizing_json")))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_json_document_errors_match_python(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    want = sorted((kind, r["doc_id"]) for kind, table in (("passport", "passport_json"), ("sizing", "sizing_json"))
                  for r in _docs(d, table) if _parse(r["body"]) is None)
    got = sorted((r.kind, r.doc_id) for r in Q.json_document_errors(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_passport_table_matches_python(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    want = sorted((r[0], r[3], r[5], r[8], r[4], r[6], r[7], r[9], r[10], r[11])
                  for r in passport_rows_by_hand(_docs(d, "passport_json")) if r[4] != "" and r[9] != "")
    got = sorted(tuple(r) for r in Q.export_passport_table(spark, d).collect())
    assert got == want


def test_passport_export_shuffles_servers_by_section_once(spark, data_root):
    """They are dealt out by section before they are grouped, and not again by component and role."""
    plan = Q.passport_json_export(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    grouping = plan.split("REPARTITION_BY_COL")
    assert len(grouping) == 2 and grouping[0].count("Exchange hashpartitioning") == 3
