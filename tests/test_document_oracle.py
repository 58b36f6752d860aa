"""Document-metadata queries against their plain SQL statements, run in DuckDB."""

import pytest

from ledgermatch.plans import document_queries as Q
from tests.compare import assert_same

TABLES = ["passport_pages", "sizing_workbooks", "passport_json", "sizing_json", "passport_rows", "sheet_rows"]


@pytest.mark.parametrize("name", ["duplicate_page_bodies", "out_of_order_documents", "scope_document_coverage"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    d = f"{data_root}/{scale}"
    assert_same(getattr(Q, name)(spark, d), getattr(Q, name.upper() + "_SQL"), d, TABLES)
