"""Page-level queries on made-up pages: sections, summaries, errors, header bindings, alias usage."""

import tracemalloc

import pyarrow as pa
import pytest

from ledgermatch.profile import PASSPORT_ALIASES
from ledgermatch.sources import pages as PG

GOOD = (
    '<div class="innerCell"><h3>One</h3><table>'
    '<tr><th>Наименование</th><th>IP</th><th>Доменное имя</th><th>ip</th><th colspan="2">Sizing</th>'
    '<th>Имя сервера</th><th>Hostname</th></tr>'
    '<tr><td>c</td><td>1</td><td>a</td><td>2</td><td>s</td><td>t</td><td>b</td><td>h</td></tr></table></div>'
    '<div class="innerCell"><h3>Two</h3><table><tr><td>Имя сервера</td><td>IP адрес</td><td>Роль</td></tr></table></div>'
    '<div class="innerCell"><h3>Three</h3></div>'
    '<div class="innerCell"><h3>Four</h3><table></table></div>'
    '<div class="innerCell"><h3></h3><table><tr><td>x</td></tr></table></div>'
)
BAD = '<div class="innerCell"><h3>Bad</h3><table><tr><td colspan="two">Имя сервера</td></tr></table></div>'
WIDE = '<div class="innerCell"><h3>W</h3><table><tr><td colspan="5000">Имя сервера</td></tr></table></div>'


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(1, "a", 0, GOOD), (2, "a", 1, BAD), (3, "b", 0, None), (4, "b", 1, "<p>no sections</p>"), (5, "c", 0, WIDE)]
    return PG.decode_pages(spark.createDataFrame(rows, "page_id bigint, scope string, doc_idx int, html string"))


def test_errors(decoded):
    got = sorted((r.page_id, r.error) for r in PG.extraction_errors(decoded).collect())
    assert got == [(2, "bad_span"), (3, "unreadable"), (5, "span_too_wide")]


def test_summary(decoded):
    got = {r.page_id: (r.sections, r.titled, r.no_table, r.empty_table) for r in PG.page_section_summary(decoded).collect()}
    assert got == {1: (5, 4, 1, 1), 2: (1, 1, 0, 0), 4: (0, 0, 0, 0), 5: (1, 1, 0, 0)}


def test_sections(decoded):
    got = sorted((r.page_id, r.section_idx, r.title, r.has_table, r.kept) for r in PG.extract_sections(decoded).collect())
    assert got[:5] == [(1, 0, "One", True, True), (1, 1, "Two", True, True), (1, 2, "Three", False, True),
                       (1, 3, "Four", True, True), (1, 4, "", True, False)]


def test_bindings(decoded):
    got = {(r.page_id, r.section_idx): (r.name_pos, r.ip_pos, r.sizing_pos, r.component_pos, r.role_pos)
           for r in PG.header_bindings(decoded, PASSPORT_ALIASES).collect()}
    # Rightmost of the equal headers 'IP'/'ip' wins; 'Sizing' spans two columns, so later positions shift.
    assert got == {(1, 0): (2, 3, 5, 0, None), (1, 1): (0, 1, None, None, 2), (1, 3): (None, None, None, None, None)}


def test_alias_usage(decoded):
    got = {r.raw_header: (r.normalized, r.field, r.sections) for r in PG.header_alias_usage(decoded, PASSPORT_ALIASES).collect()}
    assert got["Имя сервера"] == ("имясервера", "server_name", 2)
    assert got["Hostname"] == ("hostname", None, 1)
    assert got["IP"] == ("ip", "ip", 1) and got["ip"] == ("ip", "ip", 1)
    assert "x" not in got


def test_rows_follow_alias_rules(decoded):
    rows = PG.passport_rows_from_pages(decoded, PASSPORT_ALIASES).where("page_id = 1").collect()
    assert [(r.section_idx, r.row_idx, r.component, r.server_name, r.ip, r.sizing) for r in rows] == [
        (0, 1, "c", "a", "2", "t")]


def test_pages_of_a_large_batch_are_decoded_a_few_at_a_time():
    class Pages:
        """Takes the function that tasks run, instead of running it."""

        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            return run

    html = '<div class="innerCell"><h3>Prod</h3></div>' + " " * 20_000
    n = 3_000
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(n)), "scope": ["s"] * n, "doc_idx": [0] * n, "html": [html] * n})
    tracemalloc.start()
    try:
        decoded = [(out.num_rows, out["page_id"][0].as_py()) for out in PG.decode_pages(Pages())(iter([batch]))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(rows for rows, _ in decoded) == n and decoded[-1][1] == n - decoded[-1][0]
    assert peak < 10_000_000  # all texts at once are 60 MB
