"""Every row-table query against its plain SQL statement, run in DuckDB."""

import pytest

from ledgermatch.plans import inventory_queries as Q
from tests.compare import assert_same

TABLES = ["passport_rows", "sheet_rows"]
CASES = [
    "passport_vms", "fill_down_labels", "group_vms", "nest_passports", "dedup_passport", "conform_sheet_rows",
    "sheet_validation_errors",
    "dedup_sizing", "reconcile_inventories", "reconcile_blanks_equal", "all_server_keys", "matched_servers",
    "missing_in_passport", "missing_in_sizing", "field_mismatches", "server_counts", "mismatch_summary_by_scope",
    "scope_status_counts", "ordered_report", "report_by_scope_export", "full_outer_match", "mismatches_by_section", "report_column_widths",
    "cosmetic_mismatches", "duplicate_passport_servers", "duplicate_sizing_servers", "repeated_export_rows",
    "ip_conflicts", "servers_in_many_scopes", "blank_field_audit", "sizing_value_distribution",
    "freshness_gap_by_scope", "na_token_usage", "sheet_header_profile", "passport_structure_summary",
    "server_name_variants", "passport_version_diff", "sizing_version_diff",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    d = f"{data_root}/{scale}"
    df = getattr(Q, name)(spark, d)
    sql = getattr(Q, name.upper() + "_SQL")
    assert_same(df, sql, d, TABLES)
