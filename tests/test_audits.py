"""Servers listed more than once, counted without a copy of every position for each count."""

from ledgermatch.operators import audits


def expands(df) -> bool:
    return "Expand" in df._jdf.queryExecution().optimizedPlan().toString()


def test_duplicate_passport_servers(spark):
    rows = [
        ("s", 1, 1, 1, "Web", "10.0.0.1"), ("s", 1, 1, 1, "Web", "10.0.0.1"), ("s", 1, 2, 1, " web", "10.0.0.1"), ("s", 2, 1, 5, "WEB", "10.0.0.2"),
        ("s", 1, 1, 2, "once", ""), ("s", 1, 1, 2, "once", ""), (None, None, 1, 1, "db", None), (None, 3, None, 1, "db", None), ("s", 1, 1, 3, " ", "x"),
    ]
    found = audits.duplicate_passport_servers(
        spark.createDataFrame(rows, "scope string, doc_idx int, section_idx int, row_idx int, server_name string, ip string"))
    assert found.columns == ["scope", "server_key", "occurrences", "n_docs", "n_sections", "distinct_ips"]
    assert {tuple(r) for r in found.collect()} == {("s", "web", 3, 2, 3, 2), (None, "db", 2, 1, 0, 0)}
    assert not expands(found)


def test_duplicate_sizing_servers(spark):
    rows = [("s", 1, 1, "Web", "2 CPU"), ("s", 1, 1, "Web", "2 CPU"), ("s", 1, 2, "web ", " 2 CPU"), ("s", 2, 1, "web", "4 CPU"), ("s", 1, 3, "once", "")]
    found = audits.duplicate_sizing_servers(spark.createDataFrame(rows, "scope string, doc_idx int, row_idx int, server_name string, sizing string"))
    assert found.columns == ["scope", "server_key", "occurrences", "n_docs", "distinct_sizings"]
    assert [tuple(r) for r in found.collect()] == [("s", "web", 3, 2, 2)]
    assert not expands(found)
