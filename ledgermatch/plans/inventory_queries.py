"""Queries over the exported row tables, each a function of (spark, data_dir).

``data_dir`` holds one Parquet table per input (``passport_rows.parquet``, ...). The
``*_SQL`` constants beside the queries state the same results in plain SQL over those
tables (registered as views under their names); the test suite runs them in DuckDB and
compares. They are written the simple way on purpose (whole-section windows, ordered
row numbers) so that they check the scalable plans instead of restating them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators import audits as A
from ledgermatch.operators import passport as P
from ledgermatch.operators import reconcile as R
from ledgermatch.operators import sizing as S
from ledgermatch.plans import inventory as I
from ledgermatch.profile import NA_TOKENS, REQUIRED_SHEET_HEADERS, WS
from ledgermatch.session import work_dir
from ledgermatch.sources.sinks import read_scope_reports, write_scope_reports
from ledgermatch.sources.tables import read_table


def _prows(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "passport_rows")


def _srows(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "sheet_rows")


# ---------------------------------------------------------------- SQL building blocks

_STRIP_RE = r"\A" + WS + r"+|" + WS + r"+\z"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '{_STRIP_RE}', '', 'g')"


def key_sql(x: str) -> str:
    return f"lower({strip_sql(x)})"


def _lit_sql(s: str) -> str:
    return " || chr(10) || ".join("'" + p.replace("'", "''") + "'" for p in s.split("\n"))


_NA_SQL = ", ".join(_lit_sql(t) for t in ("", *NA_TOKENS))
_NAME_H, _SIZING_H, _IP_H = (_lit_sql(h) for h in REQUIRED_SHEET_HEADERS)

PASSPORT_VMS_SQL = f"""
WITH filled AS (
  SELECT row_id, scope, doc_idx, section_idx, section, row_idx, server_name, ip, sizing,
    coalesce(last_value(nullif(component, '') IGNORE NULLS) OVER w, '') AS component,
    coalesce(last_value(nullif(role, '') IGNORE NULLS) OVER w, '') AS role
  FROM passport_rows
  WINDOW w AS (PARTITION BY scope, doc_idx, section_idx ORDER BY row_idx
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT row_id, scope, doc_idx, section_idx, section,
  CAST(min(row_idx) OVER (PARTITION BY scope, doc_idx, section_idx, component, role) AS INTEGER) AS group_idx,
  row_idx, component, role, server_name, ip, sizing
FROM filled WHERE server_name <> ''
"""

FILL_DOWN_LABELS_SQL = """
SELECT row_id, scope, doc_idx, section_idx, row_idx,
  coalesce(last_value(nullif(component, '') IGNORE NULLS) OVER w, '') AS component,
  coalesce(last_value(nullif(role, '') IGNORE NULLS) OVER w, '') AS role
FROM passport_rows
WINDOW w AS (PARTITION BY scope, doc_idx, section_idx ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

GROUP_VMS_SQL = f"""
SELECT scope, doc_idx, section_idx, component, role, CAST(min(group_idx) AS INTEGER) AS group_idx,
  count(*)::BIGINT AS n_vms,
  list({{'server_name': server_name, 'ip': ip, 'sizing': sizing}} ORDER BY row_idx, row_id) AS vms
FROM ({PASSPORT_VMS_SQL}) v
GROUP BY scope, doc_idx, section_idx, component, role
"""

NEST_PASSPORTS_SQL = f"""
SELECT s.scope, s.doc_idx, s.section_idx, s.section,
  coalesce(list({{'component': g.component, 'role': g.role, 'vms': g.vms}} ORDER BY g.group_idx)
             FILTER (WHERE g.group_idx IS NOT NULL), []) AS groups
FROM (SELECT scope, doc_idx, section_idx, max(section) AS section FROM passport_rows GROUP BY ALL) s
LEFT JOIN ({GROUP_VMS_SQL}) g USING (scope, doc_idx, section_idx)
GROUP BY s.scope, s.doc_idx, s.section_idx, s.section
"""

DEDUP_PASSPORT_SQL = f"""
SELECT scope, server_key, server_name, ip, sizing, section, component, role, doc_idx, section_idx, group_idx, row_idx
FROM (SELECT *, {key_sql('server_name')} AS server_key FROM ({PASSPORT_VMS_SQL}) v) k
WHERE server_key <> ''
QUALIFY row_number() OVER (PARTITION BY scope, server_key
                           ORDER BY doc_idx DESC, section_idx DESC, group_idx DESC, row_idx DESC) = 1
"""

CONFORM_SHEET_ROWS_SQL = f"""
SELECT row_id, scope, doc_idx, row_idx, server_name, sizing, ip FROM (
  SELECT row_id, scope, doc_idx, row_idx,
    CASE WHEN n IN ({_NA_SQL}) THEN NULL ELSE n END AS server_name,
    CASE WHEN s IN ({_NA_SQL}) THEN NULL ELSE s END AS sizing,
    CASE WHEN i IN ({_NA_SQL}) THEN NULL ELSE i END AS ip
  FROM (
    SELECT row_id, scope, doc_idx, row_idx,
      cells[list_position(h, {_NAME_H})] AS n, cells[list_position(h, {_SIZING_H})] AS s,
      cells[list_position(h, {_IP_H})] AS i
    FROM (SELECT *, list_transform(header, lambda x: {strip_sql('x')}) AS h FROM sheet_rows) t
    WHERE list_contains(h, {_NAME_H}) AND list_contains(h, {_SIZING_H}) AND list_contains(h, {_IP_H})) v) c
WHERE server_name IS NOT NULL
"""

SHEET_VALIDATION_ERRORS_SQL = f"""
SELECT scope, doc_idx, missing_columns, count(*)::BIGINT AS n_rows FROM (
  SELECT scope, doc_idx,
    list_filter([{_NAME_H}, {_SIZING_H}, {_IP_H}], lambda r: NOT list_contains(list_transform(header, lambda x: {strip_sql('x')}), r))
      AS missing_columns
  FROM sheet_rows) t
WHERE len(missing_columns) > 0
GROUP BY scope, doc_idx, missing_columns
"""

DEDUP_SIZING_SQL = f"""
SELECT scope, server_key, server_name, sizing, ip, doc_idx, row_idx
FROM (SELECT *, {key_sql('server_name')} AS server_key FROM ({CONFORM_SHEET_ROWS_SQL}) c) k
WHERE server_key <> ''
QUALIFY row_number() OVER (PARTITION BY scope, server_key ORDER BY doc_idx DESC, row_idx DESC) = 1
"""


def _report_sql(null_text: str) -> str:
    nt = _lit_sql(null_text)
    return f"""
SELECT scope, server_key,
  coalesce(s_ip, '') AS sheet_ip, coalesce(p_ip, '') AS passport_ip,
  coalesce(s_sizing, '') AS sheet_sizing, coalesce(p_sizing, '') AS passport_sizing,
  CASE WHEN p_in THEN 'Раздел: ' || p_section ELSE '' END AS passport_source,
  CASE WHEN p_in AND s_in THEN 'matched' WHEN s_in THEN 'missing_in_passport' ELSE 'missing_in_sizing' END AS status,
  CAST(CASE WHEN p_in AND s_in THEN 0 WHEN s_in THEN 1 ELSE 2 END AS INTEGER) AS status_rank,
  ipm AS ip_mismatch, szm AS sizing_mismatch,
  list_filter([CASE WHEN ipm THEN 'ip' END, CASE WHEN szm THEN 'sizing' END], lambda x: x IS NOT NULL) AS mismatched_fields,
  CASE WHEN p_in AND s_in THEN NULL WHEN s_in THEN 'FFC7CE' ELSE 'ADD8E6' END AS row_color,
  p_section
FROM (
  SELECT *,
    coalesce(p_in AND s_in AND {strip_sql(f'coalesce(s_ip, {nt})')} <> {strip_sql('p_ip')}, false) AS ipm,
    coalesce(p_in AND s_in AND {strip_sql(f'coalesce(s_sizing, {nt})')} <> {strip_sql('p_sizing')}, false) AS szm
  FROM (
    SELECT coalesce(p.scope, s.scope) AS scope, coalesce(p.server_key, s.server_key) AS server_key,
      p.ip AS p_ip, p.sizing AS p_sizing, p.section AS p_section, s.ip AS s_ip, s.sizing AS s_sizing,
      p.server_key IS NOT NULL AS p_in, s.server_key IS NOT NULL AS s_in
    FROM ({DEDUP_PASSPORT_SQL}) p FULL OUTER JOIN ({DEDUP_SIZING_SQL}) s
      ON p.scope = s.scope AND p.server_key = s.server_key) j) m
"""


_REPORT_COLS = ("scope, server_key, sheet_ip, passport_ip, sheet_sizing, passport_sizing, passport_source, status, "
                "status_rank, ip_mismatch, sizing_mismatch, mismatched_fields, row_color")
RECONCILE_INVENTORIES_SQL = f"SELECT {_REPORT_COLS} FROM ({_report_sql('nan')}) r"
RECONCILE_BLANKS_EQUAL_SQL = f"SELECT {_REPORT_COLS} FROM ({_report_sql('')}) r"
# With the default as_of (the latest export) every row counts, so the full report is expected.
RECONCILE_AS_OF_SQL = RECONCILE_INVENTORIES_SQL

ALL_SERVER_KEYS_SQL = f"""
SELECT scope, server_key, bool_or(p) AS in_passport, bool_or(s) AS in_sizing FROM (
  SELECT scope, {key_sql('server_name')} AS server_key, true AS p, false AS s FROM ({PASSPORT_VMS_SQL}) v
  UNION ALL
  SELECT scope, {key_sql('server_name')}, false, true FROM ({CONFORM_SHEET_ROWS_SQL}) c) u
WHERE server_key <> ''
GROUP BY scope, server_key
"""

MATCHED_SERVERS_SQL = f"""
SELECT scope, server_key, sheet_ip, passport_ip, sheet_sizing, passport_sizing, passport_source, ip_mismatch, sizing_mismatch
FROM ({RECONCILE_INVENTORIES_SQL}) r WHERE status = 'matched'
"""
MISSING_IN_PASSPORT_SQL = f"""
SELECT scope, server_key, sheet_ip, sheet_sizing FROM ({RECONCILE_INVENTORIES_SQL}) r WHERE status = 'missing_in_passport'
"""
MISSING_IN_SIZING_SQL = f"""
SELECT scope, server_key, passport_ip, passport_sizing, passport_source
FROM ({RECONCILE_INVENTORIES_SQL}) r WHERE status = 'missing_in_sizing'
"""
FIELD_MISMATCHES_SQL = f"""
SELECT scope, server_key, 'ip' AS field, sheet_ip AS sheet_value, passport_ip AS passport_value
FROM ({RECONCILE_INVENTORIES_SQL}) r WHERE status = 'matched' AND ip_mismatch
UNION ALL
SELECT scope, server_key, 'sizing', sheet_sizing, passport_sizing
FROM ({RECONCILE_INVENTORIES_SQL}) r WHERE status = 'matched' AND sizing_mismatch
"""
SERVER_COUNTS_SQL = f"""
SELECT scope,
  count(*) FILTER (WHERE status <> 'missing_in_passport')::BIGINT AS passport_keys,
  count(*) FILTER (WHERE status <> 'missing_in_sizing')::BIGINT AS sizing_keys,
  count(*)::BIGINT AS total_keys,
  count(*) FILTER (WHERE status = 'matched')::BIGINT AS matched,
  count(*) FILTER (WHERE status = 'missing_in_passport')::BIGINT AS missing_in_passport,
  count(*) FILTER (WHERE status = 'missing_in_sizing')::BIGINT AS missing_in_sizing
FROM ({RECONCILE_INVENTORIES_SQL}) r GROUP BY scope
"""
MISMATCH_SUMMARY_BY_SCOPE_SQL = f"""
SELECT scope,
  count(*) FILTER (WHERE status = 'matched')::BIGINT AS matched,
  count(*) FILTER (WHERE ip_mismatch)::BIGINT AS ip_mismatches,
  count(*) FILTER (WHERE sizing_mismatch)::BIGINT AS sizing_mismatches,
  count(*) FILTER (WHERE ip_mismatch AND sizing_mismatch)::BIGINT AS both_mismatch,
  CAST(count(*) FILTER (WHERE status <> 'matched' OR ip_mismatch OR sizing_mismatch) AS DOUBLE) / count(*) AS problem_share
FROM ({RECONCILE_INVENTORIES_SQL}) r GROUP BY scope
"""
SCOPE_STATUS_COUNTS_SQL = f"""
SELECT status, count(DISTINCT scope)::BIGINT AS scopes, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE ip_mismatch)::BIGINT AS ip_mismatches,
  count(*) FILTER (WHERE sizing_mismatch)::BIGINT AS sizing_mismatches
FROM ({RECONCILE_INVENTORIES_SQL}) r GROUP BY status
"""
ORDERED_REPORT_SQL = f"""
SELECT scope, server_key, status,
  CAST(row_number() OVER (PARTITION BY scope ORDER BY status_rank, server_key) AS INTEGER) AS position
FROM ({RECONCILE_INVENTORIES_SQL}) r
"""
REPORT_BY_SCOPE_EXPORT_SQL = f"""
SELECT scope, status, CAST(row_number() OVER (PARTITION BY scope, status ORDER BY server_key) AS INTEGER) AS line,
  server_key, sheet_ip, passport_ip, sheet_sizing, passport_sizing, passport_source
FROM ({RECONCILE_INVENTORIES_SQL}) r
"""
FULL_OUTER_MATCH_SQL = f"""
SELECT coalesce(p.scope, s.scope) AS scope, coalesce(p.server_key, s.server_key) AS server_key,
  p.server_name AS p_server_name, p.ip AS p_ip, p.sizing AS p_sizing, p.section AS p_section,
  s.server_name AS s_server_name, s.ip AS s_ip, s.sizing AS s_sizing
FROM ({DEDUP_PASSPORT_SQL}) p FULL OUTER JOIN ({DEDUP_SIZING_SQL}) s ON p.scope = s.scope AND p.server_key = s.server_key
"""
MISMATCHES_BY_SECTION_SQL = f"""
SELECT scope, p_section AS section, count(*)::BIGINT AS matched,
  count(*) FILTER (WHERE ip_mismatch)::BIGINT AS ip_mismatches,
  count(*) FILTER (WHERE sizing_mismatch)::BIGINT AS sizing_mismatches,
  count(*) FILTER (WHERE ip_mismatch OR sizing_mismatch)::BIGINT AS any_mismatch
FROM ({_report_sql('nan')}) r WHERE status = 'matched' GROUP BY scope, p_section
"""
REPORT_COLUMN_WIDTHS_SQL = f"""
SELECT position, column_name, CAST(2 + greatest(coalesce(w, 0), label_len) AS INTEGER) AS width FROM (
  SELECT 1 AS position, 'server_key' AS column_name, max(length(server_key)) AS w, 32 AS label_len FROM r
  UNION ALL SELECT 2, 'sheet_ip', max(length(sheet_ip)), 19 FROM r
  UNION ALL SELECT 3, 'passport_ip', max(length(passport_ip)), 19 FROM r
  UNION ALL SELECT 4, 'sheet_sizing', max(length(sheet_sizing)), 18 FROM r
  UNION ALL SELECT 5, 'passport_sizing', max(length(passport_sizing)), 18 FROM r
  UNION ALL SELECT 6, 'passport_source', max(length(passport_source)), 19 FROM r) t
"""
REPORT_COLUMN_WIDTHS_SQL = f"WITH r AS ({RECONCILE_INVENTORIES_SQL}) {REPORT_COLUMN_WIDTHS_SQL}"

COSMETIC_MISMATCHES_SQL = f"""
SELECT f.scope, f.server_key, f.field, f.sheet_value, f.passport_value
FROM ({FIELD_MISMATCHES_SQL}) f JOIN ({DEDUP_SIZING_SQL}) s ON f.scope = s.scope AND f.server_key = s.server_key
WHERE (CASE WHEN f.field = 'ip' THEN s.ip ELSE s.sizing END) IS NOT NULL
  AND f.sheet_value <> '' AND f.passport_value <> ''
  AND regexp_replace(lower(f.sheet_value), '{WS}', '', 'g') = regexp_replace(lower(f.passport_value), '{WS}', '', 'g')
"""

DUPLICATE_PASSPORT_SERVERS_SQL = f"""
SELECT scope, server_key, count(*)::BIGINT AS occurrences, count(DISTINCT doc_idx)::BIGINT AS n_docs,
  count(DISTINCT (doc_idx, section_idx))::BIGINT AS n_sections, count(DISTINCT ip)::BIGINT AS distinct_ips
FROM (SELECT DISTINCT scope, {key_sql('server_name')} AS server_key, doc_idx, section_idx, row_idx, {strip_sql('ip')} AS ip
      FROM ({PASSPORT_VMS_SQL}) v) d
WHERE server_key <> '' GROUP BY scope, server_key HAVING count(*) > 1
"""
DUPLICATE_SIZING_SERVERS_SQL = f"""
SELECT scope, server_key, count(*)::BIGINT AS occurrences, count(DISTINCT doc_idx)::BIGINT AS n_docs,
  count(DISTINCT sizing)::BIGINT AS distinct_sizings
FROM (SELECT DISTINCT scope, {key_sql('server_name')} AS server_key, doc_idx, row_idx, {strip_sql('sizing')} AS sizing
      FROM ({CONFORM_SHEET_ROWS_SQL}) c) d
WHERE server_key <> '' GROUP BY scope, server_key HAVING count(*) > 1
"""
REPEATED_EXPORT_ROWS_SQL = """
SELECT 'passport' AS kind, scope, doc_idx, section_idx, row_idx, count(*)::BIGINT AS copies, list_sort(list(row_id)) AS row_ids
FROM passport_rows GROUP BY scope, doc_idx, section_idx, row_idx HAVING count(*) > 1
UNION ALL
SELECT 'sheet', scope, doc_idx, CAST(NULL AS INTEGER), row_idx, count(*)::BIGINT, list_sort(list(row_id))
FROM sheet_rows GROUP BY scope, doc_idx, row_idx HAVING count(*) > 1
"""
IP_CONFLICTS_SQL = f"""
SELECT scope, ip_key, count(DISTINCT server_key)::BIGINT AS n_servers, list_sort(list(DISTINCT server_key)) AS server_keys
FROM (SELECT scope, server_key, {strip_sql('ip')} AS ip_key FROM ({DEDUP_PASSPORT_SQL}) w) t
WHERE ip_key <> '' GROUP BY scope, ip_key HAVING count(DISTINCT server_key) >= 2
"""
SERVERS_IN_MANY_SCOPES_SQL = f"""
SELECT server_key, count(DISTINCT scope)::BIGINT AS n_scopes, list_sort(list(DISTINCT scope)) AS scopes
FROM ({DEDUP_PASSPORT_SQL}) w GROUP BY server_key HAVING count(DISTINCT scope) >= 2
"""
BLANK_FIELD_AUDIT_SQL = f"""
SELECT scope, side, count(*)::BIGINT AS records,
  count(*) FILTER (WHERE ip IS NULL OR {strip_sql('ip')} = '')::BIGINT AS blank_ip,
  count(*) FILTER (WHERE sizing IS NULL OR {strip_sql('sizing')} = '')::BIGINT AS blank_sizing
FROM (SELECT scope, 'passport' AS side, ip, sizing FROM ({DEDUP_PASSPORT_SQL}) p
      UNION ALL SELECT scope, 'sizing', ip, sizing FROM ({DEDUP_SIZING_SQL}) s) t
GROUP BY scope, side
"""
SIZING_VALUE_DISTRIBUTION_SQL = f"""
SELECT side, sizing_value, count(*)::BIGINT AS servers
FROM (SELECT 'passport' AS side, {strip_sql('sizing')} AS sizing_value FROM ({DEDUP_PASSPORT_SQL}) p
      UNION ALL SELECT 'sizing', {strip_sql('sizing')} FROM ({DEDUP_SIZING_SQL}) s) t
GROUP BY side, sizing_value
"""
FRESHNESS_GAP_BY_SCOPE_SQL = """
SELECT p.scope, p.t AS last_passport_at, s.t AS last_sheet_at,
  (epoch_us(p.t) - epoch_us(s.t)) / 86400000000.0 AS gap_days
FROM (SELECT scope, max(exported_at) AS t FROM passport_rows GROUP BY scope) p
JOIN (SELECT scope, max(exported_at) AS t FROM sheet_rows GROUP BY scope) s USING (scope)
"""
NA_TOKEN_USAGE_SQL = f"""
SELECT scope, doc_idx, field, count(*) FILTER (WHERE v IS NULL)::BIGINT AS null_cells,
  count(*) FILTER (WHERE v IN ({_NA_SQL}))::BIGINT AS token_cells
FROM (
  SELECT scope, doc_idx, unnest(['server_name', 'sizing', 'ip']) AS field,
    unnest([cells[list_position(h, {_NAME_H})], cells[list_position(h, {_SIZING_H})], cells[list_position(h, {_IP_H})]]) AS v
  FROM (SELECT *, list_transform(header, lambda x: {strip_sql('x')}) AS h FROM sheet_rows) t
  WHERE list_contains(h, {_NAME_H}) AND list_contains(h, {_SIZING_H}) AND list_contains(h, {_IP_H})) u
GROUP BY scope, doc_idx, field
"""
SHEET_HEADER_PROFILE_SQL = f"""
SELECT header, count(*)::BIGINT AS sheets, count(*) FILTER (WHERE n >= 2)::BIGINT AS repeated,
  header IN ({_NAME_H}, {_SIZING_H}, {_IP_H}) AS required
FROM (
  SELECT scope, doc_idx, header, count(*) AS n FROM (
    SELECT scope, doc_idx, unnest(list_transform(h, lambda x: {strip_sql('x')})) AS header
    FROM (SELECT scope, doc_idx, any_value(header) AS h FROM sheet_rows GROUP BY scope, doc_idx) s) e
  GROUP BY scope, doc_idx, header) c
GROUP BY header
"""
PASSPORT_STRUCTURE_SUMMARY_SQL = f"""
WITH v AS ({PASSPORT_VMS_SQL}),
sec AS (SELECT scope, doc_idx, section_idx, any_value(section) AS section FROM passport_rows GROUP BY ALL)
SELECT d.scope, d.doc_idx,
  (SELECT count(*) FROM sec WHERE sec.scope = d.scope AND sec.doc_idx = d.doc_idx)::BIGINT AS sections,
  (SELECT count(*) FROM sec WHERE sec.scope = d.scope AND sec.doc_idx = d.doc_idx AND sec.section = '')::BIGINT AS untitled,
  (SELECT count(*) FROM (SELECT DISTINCT section_idx, component, role FROM v
                         WHERE v.scope = d.scope AND v.doc_idx = d.doc_idx) g)::BIGINT AS groups,
  (SELECT count(*) FROM v WHERE v.scope = d.scope AND v.doc_idx = d.doc_idx)::BIGINT AS named_vms,
  d.nameless::BIGINT AS nameless_rows
FROM (SELECT scope, doc_idx, count(*) FILTER (WHERE server_name = '') AS nameless FROM passport_rows GROUP BY ALL) d
"""
SERVER_NAME_VARIANTS_SQL = f"""
SELECT scope, server_key,
  coalesce(list_sort(list(DISTINCT server_name) FILTER (WHERE side = 'p')), []::VARCHAR[]) AS passport_names,
  coalesce(list_sort(list(DISTINCT server_name) FILTER (WHERE side = 's')), []::VARCHAR[]) AS sheet_names,
  CAST(count(DISTINCT server_name) AS INTEGER) AS n_variants
FROM (SELECT scope, server_name, side, {key_sql('server_name')} AS server_key FROM (
        SELECT scope, server_name, 'p' AS side FROM ({PASSPORT_VMS_SQL}) v
        UNION ALL SELECT scope, server_name, 's' FROM ({CONFORM_SHEET_ROWS_SQL}) c) u) k
WHERE server_key <> '' GROUP BY scope, server_key
"""


def _version_diff_sql(keys_sql: str, docs_sql: str) -> str:
    return f"""
WITH k AS ({keys_sql}), d AS ({docs_sql}),
chain AS (SELECT * FROM (SELECT scope, doc_idx, lag(doc_idx) OVER (PARTITION BY scope ORDER BY doc_idx) AS prev_doc_idx
                         FROM d) x WHERE prev_doc_idx IS NOT NULL)
SELECT c.scope, c.doc_idx, k.server_key, 'added' AS change, c.prev_doc_idx
FROM chain c JOIN k ON k.scope = c.scope AND k.doc_idx = c.doc_idx
WHERE NOT EXISTS (SELECT 1 FROM k k2 WHERE k2.scope = c.scope AND k2.doc_idx = c.prev_doc_idx AND k2.server_key = k.server_key)
UNION ALL
SELECT c.scope, c.doc_idx, k.server_key, 'removed', c.prev_doc_idx
FROM chain c JOIN k ON k.scope = c.scope AND k.doc_idx = c.prev_doc_idx
WHERE NOT EXISTS (SELECT 1 FROM k k2 WHERE k2.scope = c.scope AND k2.doc_idx = c.doc_idx AND k2.server_key = k.server_key)
"""


PASSPORT_VERSION_DIFF_SQL = _version_diff_sql(
    f"SELECT DISTINCT scope, doc_idx, {key_sql('server_name')} AS server_key FROM ({PASSPORT_VMS_SQL}) v "
    f"WHERE {key_sql('server_name')} <> ''",
    "SELECT DISTINCT scope, doc_idx FROM passport_rows")
SIZING_VERSION_DIFF_SQL = _version_diff_sql(
    f"SELECT DISTINCT scope, doc_idx, {key_sql('server_name')} AS server_key FROM ({CONFORM_SHEET_ROWS_SQL}) c "
    f"WHERE {key_sql('server_name')} <> ''",
    f"SELECT DISTINCT scope, doc_idx FROM (SELECT *, list_transform(header, lambda x: {strip_sql('x')}) AS h FROM sheet_rows) t "
    f"WHERE list_contains(h, {_NAME_H}) AND list_contains(h, {_SIZING_H}) AND list_contains(h, {_IP_H})")


# ---------------------------------------------------------------- queries

def passport_vms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named VM records with filled-down labels and group positions."""
    return P.passport_vms(_prows(spark, data_dir))


def fill_down_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passport row with its effective component and role."""
    return P.fill_down_labels(_prows(spark, data_dir))


def group_vms(spark: SparkSession, data_dir: str) -> DataFrame:
    """VMs of each section grouped by component and role, in first-appearance order."""
    return P.group_vms(P.passport_vms(_prows(spark, data_dir)))


def nest_passports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested passport: one row per section with its groups of VMs."""
    rows = _prows(spark, data_dir)
    return P.nest_passports(P.sections_of(rows), P.group_vms(P.passport_vms(rows)))


def dedup_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest passport record per (scope, server_key)."""
    return P.dedup_passport(_prows(spark, data_dir))


def conform_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows of valid sheets as sizing rows with NA handling."""
    return S.conform_sheet_rows(_srows(spark, data_dir))


def sheet_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets lacking a required header, naming every missing one."""
    return S.sheet_validation_errors(_srows(spark, data_dir))


def dedup_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest conformed sheet row per (scope, server_key)."""
    return I.sizing_winners(_srows(spark, data_dir))


def reconcile_inventories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciliation report of every scope."""
    return I.reconcile_inventories(_prows(spark, data_dir), _srows(spark, data_dir))


def reconcile_blanks_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with a missing sheet value comparing as empty text."""
    return I.reconcile_inventories(_prows(spark, data_dir), _srows(spark, data_dir), null_text="")


def reconcile_as_of(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The report as it stood at ``as_of`` (default: the latest export, i.e. the full report)."""
    prows, srows = _prows(spark, data_dir), _srows(spark, data_dir)
    if as_of is None:
        return I.reconcile_inventories(prows, srows)
    return I.reconcile_as_of(prows, srows, as_of)


def full_outer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.full_outer_match(_prows(spark, data_dir), _srows(spark, data_dir))


def all_server_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.all_server_keys(_prows(spark, data_dir), _srows(spark, data_dir))


def matched_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.matched_servers(reconcile_inventories(spark, data_dir))


def missing_in_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.missing_in_passport(_prows(spark, data_dir), _srows(spark, data_dir))


def missing_in_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.missing_in_sizing(reconcile_inventories(spark, data_dir))


def field_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.field_mismatches(reconcile_inventories(spark, data_dir))


def cosmetic_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cosmetic_mismatches(field_mismatches(spark, data_dir))


def server_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.server_counts(all_server_keys(spark, data_dir))


def approx_server_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_server_counts(I.passport_key_rows(_prows(spark, data_dir)), I.sizing_key_rows(_srows(spark, data_dir)))


def mismatch_summary_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mismatch_summary_by_scope(reconcile_inventories(spark, data_dir))


def mismatches_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    rep = I.reconcile_inventories(_prows(spark, data_dir), _srows(spark, data_dir), keep_section=True)
    return R.mismatches_by_section(rep)


def scope_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.scope_status_counts(reconcile_inventories(spark, data_dir))


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ordered_report(reconcile_inventories(spark, data_dir))


def report_by_scope_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report as one text file for each system and status; returns what the files hold."""
    path = work_dir(spark, "report_by_scope_export")
    write_scope_reports(reconcile_inventories(spark, data_dir), path)
    return read_scope_reports(spark, path)


def report_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.report_column_widths(reconcile_inventories(spark, data_dir))


def duplicate_passport_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duplicate_passport_servers(_prows(spark, data_dir))


def duplicate_sizing_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duplicate_sizing_servers(S.conform_sheet_rows(_srows(spark, data_dir)))


def repeated_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.repeated_export_rows(_prows(spark, data_dir), _srows(spark, data_dir))


def ip_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.ip_conflicts(P.dedup_passport(_prows(spark, data_dir)))


def servers_in_many_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.servers_in_many_scopes(P.dedup_passport(_prows(spark, data_dir)))


def blank_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.blank_field_audit(P.dedup_passport(_prows(spark, data_dir)), I.sizing_winners(_srows(spark, data_dir)))


def sizing_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sizing_value_distribution(P.dedup_passport(_prows(spark, data_dir)), I.sizing_winners(_srows(spark, data_dir)))


def server_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.server_name_variants(_prows(spark, data_dir), S.conform_sheet_rows(_srows(spark, data_dir)))


def passport_structure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _prows(spark, data_dir)
    vms = P.passport_vms(rows)
    return A.passport_structure_summary(rows, P.group_vms(vms), vms)


def na_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.na_token_usage(_srows(spark, data_dir))


def sheet_header_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sheet_header_profile(_srows(spark, data_dir))


def freshness_gap_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.freshness_gap_by_scope(_prows(spark, data_dir), _srows(spark, data_dir))


def passport_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _prows(spark, data_dir)
    keys = P.keyed(rows).select("scope", "doc_idx", "server_key").distinct()
    return A.version_diff(keys, rows.select("scope", "doc_idx"))


def sizing_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _srows(spark, data_dir)
    keys = S.sheet_keys(S.conform_sheet_rows(rows)).select("scope", "doc_idx", "server_key").distinct()
    valid = S.with_sheet_fields(rows).where(F.size("_missing") == 0).select("scope", "doc_idx")
    return A.version_diff(keys, valid)
