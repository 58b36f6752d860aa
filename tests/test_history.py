"""Histories against their plain-SQL statements and a report computed anew for every moment."""

import datetime as dt
import random

import pytest

from ledgermatch.operators import history as H
from ledgermatch.plans import history_queries as Q
from ledgermatch.plans import inventory as I
from ledgermatch.sources.tables import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("name", ["report_history", "server_record_history"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    d = f"{data_root}/{scale}"
    assert assert_same(getattr(Q, name)(spark, d), getattr(Q, name.upper() + "_SQL"), d, ["passport_rows", "sheet_rows"])


def test_open_periods_are_the_current_report(spark, sf001):
    now = I.reconcile_inventories(read_table(spark, sf001, "passport_rows"), read_table(spark, sf001, "sheet_rows"))
    columns = ["scope", "server_key", *H.STATE]
    assert sorted(map(tuple, Q.report_history(spark, sf001).where("valid_to is null").select(*columns).collect())) == sorted(map(tuple, now.select(*columns).collect()))


def exports(spark, seed):
    """Made-up documents that arrive late, out of order and at the same moment."""
    rnd = random.Random(seed)
    header = ["Имя сервера", "Сайзинг\ncpu/ram/hdd sys/hdd app", "IP адрес"]
    passport, sheet = [], []
    for doc in range(7):
        for row in range(1, 5):
            name, ip = rnd.choice(["s1", " S1", "s2", "s3", ""]), rnd.choice(["1", "2", ""])
            at = dt.datetime(2024, 1, 1 + rnd.randrange(5))
            passport.append((len(passport), "a", doc, row % 2, "T", row, "", "", name, ip, "x", at))
            sheet.append((len(sheet), "a", doc, row, header if doc != 3 else ["other"], [name, "x", rnd.choice(["1", "2", "N/A"])], at + dt.timedelta(days=rnd.randrange(2))))
    return (
        spark.createDataFrame(passport, "row_id bigint, scope string, doc_idx int, section_idx int, section string, row_idx int, component string, role string, "
                                        "server_name string, ip string, sizing string, exported_at timestamp"),
        spark.createDataFrame(sheet, "row_id bigint, scope string, doc_idx int, row_idx int, header array<string>, cells array<string>, exported_at timestamp"))


@pytest.mark.parametrize("seed", [1, 2])
def test_every_moment_equals_its_own_report(spark, seed):
    passport, sheet = (t.cache() for t in exports(spark, seed))
    periods = H.report_history(passport, sheet).collect()
    arrival = {(kind, r.doc_idx): r.at for kind, t in (("p", passport), ("s", sheet)) for r in t.groupBy("doc_idx").agg({"exported_at": "max"}).toDF("doc_idx", "at").collect()}
    for moment in sorted(set(arrival.values())):
        there = {kind: [d for (k, d), at in arrival.items() if k == kind and at <= moment] for kind in "ps"}
        report = I.reconcile_inventories(passport.where(passport.doc_idx.isin(there["p"])), sheet.where(sheet.doc_idx.isin(there["s"])))
        then = [p for p in periods if p.valid_from <= moment and (p.valid_to is None or moment < p.valid_to)]
        assert sorted((p.server_key, p.status, p.ip_mismatch, p.sizing_mismatch) for p in then) == sorted((r.server_key, r.status, r.ip_mismatch, r.sizing_mismatch) for r in report.collect())
    for p in periods:
        assert p.valid_to is None or p.valid_from < p.valid_to
