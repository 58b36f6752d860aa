"""The blocked fill down gives the whole-section answer however small the blocks are.

Tiny blocks make almost every label cross a block boundary, so the carry from earlier
blocks (aggregated from the raw rows, copies included) is exercised on real data.
"""

import os

import pytest

from ledgermatch.operators import passport as P
from ledgermatch.plans import inventory_queries as Q
from tests.compare import assert_same

TABLES = ["passport_rows", "sheet_rows"]


@pytest.mark.parametrize("block_rows", [1, 2, 5])
def test_small_blocks_match_sql(spark, data_root, block_rows):
    d = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(os.path.join(d, "passport_rows.parquet"))
    assert_same(P.fill_down_labels(rows, block_rows), Q.FILL_DOWN_LABELS_SQL, d, TABLES)
    assert_same(P.passport_vms(rows, block_rows), Q.PASSPORT_VMS_SQL, d, TABLES)
    dedup = P.dedup_passport(rows, block_rows).select(
        "scope", "server_key", "server_name", "ip", "sizing", "section", "component", "role", "doc_idx",
        "section_idx", "group_idx", "row_idx")
    assert_same(dedup, Q.DEDUP_PASSPORT_SQL, d, TABLES)


def test_copies_and_blanks_across_blocks(spark):
    # Made-up rows: a copy of row 3 whose label is blank, labels set only in earlier blocks.
    rows = spark.createDataFrame([
        (1, "s", 0, 0, "T", 1, "A", "r1", "", "", ""),
        (2, "s", 0, 0, "T", 2, "", "", "x", "1", "a"),
        (3, "s", 0, 0, "T", 3, "B", "", "y", "2", "b"),
        (4, "s", 0, 0, "T", 3, "B", "", "y", "2", "b"),
        (5, "s", 0, 0, "T", 6, "", "r2", "z", "3", "c"),
        (6, "s", 0, 0, "T", 9, "", "", "w", "4", "d"),
        (7, "s", 0, 1, "U", 1, "", "", "v", "5", "e"),
    ], "row_id bigint, scope string, doc_idx int, section_idx int, section string, row_idx int, component string, "
       "role string, server_name string, ip string, sizing string")
    for block_rows in (1, 2, 4096):
        got = sorted((r.row_id, r.component, r.role) for r in P.fill_down_labels(rows, block_rows).collect())
        assert got == [(1, "A", "r1"), (2, "A", "r1"), (3, "B", "r1"), (4, "B", "r1"), (5, "B", "r2"),
                       (6, "B", "r2"), (7, "", "")], block_rows


def test_short_sections_are_read_once(spark, data_root):
    """Nothing is carried between blocks where each section fits one, so the table isn't read again for it."""
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "passport_rows.parquet"))
    scans = [P.filled_positions(rows, n)._jdf.queryExecution().optimizedPlan().toString().count("Relation [") for n in (4096, 2)]
    assert scans == [1, 2]


def test_rows_without_a_position_carry_labels(spark):
    # Made-up rows: one has no position and comes before all others, one stands before the first block.
    rows = spark.createDataFrame([("s", 0, 0, None, "A", "r"), ("s", 0, 0, 1, "", ""), ("s", 0, 1, -1, "B", ""), ("s", 0, 1, 1, "", "")],
                                 "scope string, doc_idx int, section_idx int, row_idx int, component string, role string")
    got = {(r.section_idx, r.row_idx): (r.component, r.role) for r in P.fill_down(rows).collect()}
    assert got == {(0, None): ("A", "r"), (0, 1): ("A", "r"), (1, -1): ("B", ""), (1, 1): ("B", "")}
