"""JSON document reading, validation and writing (all documents are made up)."""

import json

from ledgermatch.operators import passport as P
from ledgermatch.sources import json_docs as J

SCHEMA = "doc_id bigint, scope string, doc_idx int, body string"

PASSPORT = json.dumps([
    {"Раздел": "A", "Данные": [{"Наименование": "c", "Роль": "r", "ВМ": [
        {"Имя сервера": "s1", "IP адрес": "1", "Сайзинг": "x"}, {"Имя сервера": "", "Сайзинг": "y"}]}]},
    {"Раздел": "", "Данные": [{"Наименование": "c", "Роль": "r", "ВМ": [{"Имя сервера": " s2 ", "IP адрес": "2"}]}]},
    {"Раздел": "Empty", "Данные": []},
], ensure_ascii=False, indent=4)


def test_read_passport_json_positions_and_defaults(spark):
    docs = spark.createDataFrame([(1, "s", 0, PASSPORT), (2, "s", 1, "[]"), (3, "s", 2, "{}"), (4, "s", 3, PASSPORT[:40])],
                                 SCHEMA)
    rows = sorted(tuple(r) for r in J.read_passport_json(docs).collect())
    assert rows == [
        (1, "s", 0, 0, "A", 0, "c", "r", 0, "s1", "1", "x"),
        (1, "s", 0, 0, "A", 0, "c", "r", 1, "", "", "y"),
        (1, "s", 0, 1, "", 0, "c", "r", 0, " s2 ", "2", ""),
    ]
    sizing = spark.createDataFrame([], SCHEMA)
    errs = sorted((r.kind, r.doc_id) for r in J.json_document_errors(docs, sizing).collect())
    assert errs == [("passport", 3), ("passport", 4)]


def test_read_sizing_json_nan_null_numbers(spark):
    body = '[{"Имя сервера": "a", "Сайзинг": NaN, "IP адрес": null}, {"Имя сервера": 12345, "Сайзинг": "1/2"}]'
    docs = spark.createDataFrame([(1, "s", 0, body), (2, "s", 1, body[:-1]), (3, "s", 2, "[1, 2]")], SCHEMA)
    rows = sorted(tuple(r) for r in J.read_sizing_json(docs).collect())
    assert rows == [(1, "s", 0, 1, "a", None, None), (1, "s", 0, 2, "12345", "1/2", None)]
    errs = sorted(r.doc_id for r in J.json_document_errors(spark.createDataFrame([], SCHEMA), docs).collect())
    assert errs == [2, 3]


def test_only_complete_arrays_of_objects_are_documents(spark):
    """Made-up damaged documents, each next to a good one that must come through."""
    good = '[{"Имя сервера": "NaN", "Сайзинг": "x"}]'
    bad = ["[{'Имя сервера': 'a'}]", good + " x", good + "," + good, good + good, good[:-1], "{}", "", " ", "[1]", "[[]]", '"a"', "null", None]
    docs = spark.createDataFrame([(0, "s", 0, good), *((i, "s", i, b) for i, b in enumerate(bad, 1))], SCHEMA)
    none = docs.limit(0)
    everything = set(range(1, len(bad) + 1))
    assert {r.doc_id for r in J.json_document_errors(none, docs).collect()} == everything
    assert {r.doc_id for r in J.json_document_errors(docs, none).collect()} == everything
    assert [(r.server_name, r.sizing) for r in J.read_sizing_json(docs).collect()] == [("NaN", "x")]
    nan = spark.createDataFrame([(1, "s", 0, '[{"Раздел": NaN}]')], SCHEMA)
    assert J.json_document_errors(nan, none).count() == 1 and J.json_document_errors(none, nan).count() == 0


def test_passport_document_round_trip(spark):
    """Nest exported rows, write them as labelled JSON, read back: same VMs in the same order."""
    rows = spark.createDataFrame([
        (1, "s", 0, 0, "Зона", 1, "Web", "front", "a", "1", "x"),
        (2, "s", 0, 0, "Зона", 2, "", "", "", "2", "y"),
        (3, "s", 0, 0, "Зона", 3, "DB", "", "b", "3", "z"),
        (4, "s", 0, 0, "Зона", 4, "Web", "front", "c", "4", "w"),
        (5, "s", 0, 1, "", 1, "", "", "", "", ""),
    ], "row_id bigint, scope string, doc_idx int, section_idx int, section string, row_idx int, component string, "
       "role string, server_name string, ip string, sizing string")
    nested = P.nest_passports(P.sections_of(rows), P.group_vms(P.passport_vms(rows)))
    doc = J.passport_document_json(nested).collect()[0]
    assert "Раздел" in doc.body and "\\u" not in doc.body
    assert json.loads(doc.body) == [
        {"Раздел": "Зона", "Данные": [
            {"Наименование": "Web", "Роль": "front", "ВМ": [{"Имя сервера": "a", "IP адрес": "1", "Сайзинг": "x"},
                                                          {"Имя сервера": "c", "IP адрес": "4", "Сайзинг": "w"}]},
            {"Наименование": "DB", "Роль": "front", "ВМ": [{"Имя сервера": "b", "IP адрес": "3", "Сайзинг": "z"}]}]},
        {"Раздел": "", "Данные": []},
    ]
    back = J.read_passport_json(spark.createDataFrame([(9, "s", 0, doc.body)], SCHEMA))
    assert [r.server_name for r in back.orderBy("section_idx", "group_idx", "vm_idx").collect()] == ["a", "c", "b"]


def test_sizing_document_keeps_nulls(spark):
    conformed = spark.createDataFrame([(1, "s", 0, 2, "b", None, "1"), (2, "s", 0, 1, "a", "x", None)],
                                      "row_id bigint, scope string, doc_idx int, row_idx int, server_name string, "
                                      "sizing string, ip string")
    body = J.sizing_document_json(conformed).collect()[0].body
    assert json.loads(body) == [{"Имя сервера": "a", "Сайзинг": "x", "IP адрес": None},
                                {"Имя сервера": "b", "Сайзинг": None, "IP адрес": "1"}]
