"""Queries that follow servers through time, each a function of (spark, data_dir), with their plain-SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import history as H
from ledgermatch.plans.inventory_queries import CONFORM_SHEET_ROWS_SQL, PASSPORT_VMS_SQL, key_sql, strip_sql
from ledgermatch.sources.tables import read_table


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when each server agrees, disagrees or is missing on one side, and when that was mended."""
    return H.report_history(read_table(spark, data_dir, "passport_rows"), read_table(spark, data_dir, "sheet_rows"))


def server_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who changed which address or sizing: every value with the document and source that brought it."""
    return H.server_record_history(read_table(spark, data_dir, "passport_rows"), read_table(spark, data_dir, "sheet_rows"))


# One record for each side, document and server.
_RECORDS_SQL = f"""
p AS (SELECT scope, server_key, doc_idx, ip, sizing, 'Раздел: ' || section AS source
  FROM (SELECT *, {key_sql('server_name')} AS server_key FROM ({PASSPORT_VMS_SQL}) v) k WHERE server_key <> ''
  QUALIFY row_number() OVER (PARTITION BY scope, server_key, doc_idx ORDER BY section_idx DESC, group_idx DESC, row_idx DESC) = 1),
s AS (SELECT scope, server_key, doc_idx, ip, sizing, 'Excel файл' AS source
  FROM (SELECT *, {key_sql('server_name')} AS server_key FROM ({CONFORM_SHEET_ROWS_SQL}) c) k WHERE server_key <> ''
  QUALIFY row_number() OVER (PARTITION BY scope, server_key, doc_idx ORDER BY row_idx DESC) = 1),
records AS (
  SELECT 'passport' AS side, p.*, (SELECT max(exported_at) FROM passport_rows r WHERE r.scope = p.scope AND r.doc_idx = p.doc_idx) AS arrived FROM p
  UNION ALL
  SELECT 'sizing', s.*, (SELECT max(exported_at) FROM sheet_rows r WHERE r.scope = s.scope AND r.doc_idx = s.doc_idx) FROM s)
"""
SERVER_RECORD_HISTORY_SQL = f"""
WITH {_RECORDS_SQL},
said AS (SELECT scope, side, server_key, doc_idx, arrived AS exported_at, coalesce({strip_sql('ip')}, '') AS ip, coalesce({strip_sql('sizing')}, '') AS sizing, source FROM records),
new AS (SELECT * FROM said QUALIFY (lag(ip || chr(1) || sizing) OVER (PARTITION BY scope, side, server_key ORDER BY doc_idx)) IS DISTINCT FROM ip || chr(1) || sizing)
SELECT scope, side, server_key, doc_idx, lead(doc_idx) OVER (PARTITION BY scope, side, server_key ORDER BY doc_idx) AS next_doc_idx, exported_at, ip, sizing, source FROM new
"""
# The winners of both sides are looked up again at every moment at which a document naming the server arrives.
REPORT_HISTORY_SQL = f"""
WITH {_RECORDS_SQL},
moments AS (SELECT DISTINCT scope, server_key, arrived FROM records),
seen AS (SELECT m.scope, m.server_key, m.arrived,
    arg_max({{'ip': r.ip, 'sizing': r.sizing}}, r.doc_idx) FILTER (WHERE r.side = 'passport') AS p,
    arg_max({{'ip': r.ip, 'sizing': r.sizing}}, r.doc_idx) FILTER (WHERE r.side = 'sizing') AS s,
    count(*) FILTER (WHERE r.side = 'passport') > 0 AS in_p, count(*) FILTER (WHERE r.side = 'sizing') > 0 AS in_s
  FROM moments m JOIN records r ON r.scope = m.scope AND r.server_key = m.server_key AND r.arrived <= m.arrived GROUP BY ALL),
states AS (SELECT scope, server_key, arrived,
    CASE WHEN in_p AND in_s THEN 'matched' WHEN in_s THEN 'missing_in_passport' ELSE 'missing_in_sizing' END AS status,
    in_p AND in_s AND {strip_sql("coalesce(s.ip, 'nan')")} IS DISTINCT FROM {strip_sql('p.ip')} AS ip_mismatch,
    in_p AND in_s AND {strip_sql("coalesce(s.sizing, 'nan')")} IS DISTINCT FROM {strip_sql('p.sizing')} AS sizing_mismatch
  FROM seen),
begins AS (SELECT * FROM states QUALIFY (lag((status, ip_mismatch, sizing_mismatch)) OVER (PARTITION BY scope, server_key ORDER BY arrived))
    IS DISTINCT FROM (status, ip_mismatch, sizing_mismatch))
SELECT scope, server_key, arrived AS valid_from, lead(arrived) OVER (PARTITION BY scope, server_key ORDER BY arrived) AS valid_to, status, ip_mismatch, sizing_mismatch FROM begins
"""
