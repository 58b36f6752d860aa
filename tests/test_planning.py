"""Capacity, renames and the report at a past date."""

import datetime as dt

import pytest

from ledgermatch.plans import inventory as I
from ledgermatch.plans import planning_queries as Q
from tests.compare import assert_same


@pytest.mark.parametrize("name", ["capacity_by_scope", "probable_renames", "pair_sheets_with_passports"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    d = f"{data_root}/{scale}"
    assert assert_same(getattr(Q, name)(spark, d), getattr(Q, name.upper() + "_SQL"), d, ["passport_rows", "sheet_rows"])


def test_capacities(spark):
    given = ["4/16/50/100", " 4 / 16 gb/50GB/ 100 ", "4GB/1/1/1", "1/2/3", "1/2/3/4/5", "1//3/4", "1234567890/1/1/1", "", None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(given)], "i int, s string")
    got = [r.c for r in df.select("i", Q.capacities(df["s"]).alias("c")).orderBy("i").collect()]
    assert got == [[4, 16, 50, 100], [4, 16, 50, 100]] + [None] * 7


def test_report_at_a_past_date(spark):
    """Made-up exports before and after the date; a scope that came later must be absent."""
    early, late = dt.datetime(2024, 3, 1), dt.datetime(2024, 9, 1)
    passport = [("a", 0, "s1", "10.0.0.1", early), ("a", 1, "s1", "10.0.0.2", late), ("a", 1, "s2", "10.0.0.3", late), ("b", 0, "s9", "10.0.0.9", late)]
    rows = spark.createDataFrame(
        [(i, s, d, 0, "T", i, "", "", n, ip, "1/2/3/4", t) for i, (s, d, n, ip, t) in enumerate(passport)],
        "row_id bigint, scope string, doc_idx int, section_idx int, section string, row_idx int, component string, role string, "
        "server_name string, ip string, sizing string, exported_at timestamp")
    header = ["Имя сервера", "Сайзинг\ncpu/ram/hdd sys/hdd app", "IP адрес"]
    sheet = spark.createDataFrame(
        [(0, "a", 0, 1, header, ["s1", "1/2/3/4", "10.0.0.1"], early), (1, "a", 1, 1, header, ["s3", "1/2/3/4", "10.0.0.4"], late)],
        "row_id bigint, scope string, doc_idx int, row_idx int, header array<string>, cells array<string>, exported_at timestamp")
    got = [(r.scope, r.server_key, r.status, r.passport_ip, r.ip_mismatch) for r in I.reconcile_as_of(rows, sheet, dt.datetime(2024, 6, 1)).collect()]
    assert got == [("a", "s1", "matched", "10.0.0.1", False)]
    assert I.reconcile_as_of(rows, sheet, late).count() == 4


def test_sheets_meet_the_system_that_knows_their_servers(spark, tmp_path):
    """Made-up sheets: one of its own system, a misfiled one, ties, names used everywhere, and unknown servers."""
    t = dt.datetime(2024, 3, 1)
    known = {"a": ["a1", "a2", "db"], "b": ["b1", "b2", "db"], "c": ["c1", "db"]}
    passport = [(i, s, 0, 0, "T", i, "", "", n, "", "", t) for i, (s, n) in enumerate((s, n) for s, names in known.items() for n in names)]
    spark.createDataFrame(passport, "row_id bigint, scope string, doc_idx int, section_idx int, section string, row_idx int, component string, role string, "
                          "server_name string, ip string, sizing string, exported_at timestamp").write.parquet(f"{tmp_path}/passport_rows.parquet")
    header = ["Имя сервера", "Сайзинг\ncpu/ram/hdd sys/hdd app", "IP адрес"]
    sheets = {("a", 0): ["A1 ", "a2", "a2"], ("a", 1): ["b1", "b2", "a1"], ("b", 0): ["db"], ("x", 0): ["db", "c1", "a1"], ("x", 1): ["new", "newer"], ("x", 2): [" "]}
    rows = [(i, s, d, i, header, [n, None, None], t) for i, (s, d, n) in enumerate((*k, n) for k, names in sheets.items() for n in names)]
    spark.createDataFrame(rows, "row_id bigint, scope string, doc_idx int, row_idx int, header array<string>, cells array<string>, exported_at timestamp").write.parquet(f"{tmp_path}/sheet_rows.parquet")
    got = sorted(map(tuple, Q.pair_sheets_with_passports(spark, str(tmp_path)).collect()))
    assert got == [("a", 0, 2, 2, "a", 2), ("a", 1, 3, 1, "b", 2), ("b", 0, 1, 1, "b", 1), ("x", 0, 3, 0, "a", 2), ("x", 1, 2, 0, None, 0)]
