"""Queries over raw documents (pages, workbooks, JSON), each a function of (spark, data_dir).

Document decoding is the only Python work and runs once per document inside Spark
tasks; the end-to-end pipelines write the decoded tables to the shared checkpoint
folder so that errors, quarantine and rows are all read from one decode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators import audits as A
from ledgermatch.operators import passport as P
from ledgermatch.operators import reconcile as R
from ledgermatch.operators import sizing as S
from ledgermatch.profile import PASSPORT_ALIASES
from ledgermatch.session import materialize, work_dir
from ledgermatch.sources import json_docs as J
from ledgermatch.sources import pages as PG
from ledgermatch.sources import workbooks as WB
from ledgermatch.sources.comparison_books import read_comparison_workbooks, write_comparison_workbooks
from ledgermatch.sources.tables import read_table


def load_passport_aliases(aliases: DataFrame) -> dict:
    """Passport aliases per field in priority order, from a header_aliases table."""
    by_priority = F.array_sort(F.collect_set(F.struct("priority", "alias")))
    # One row for each of the few fields that a passport has.
    known = aliases.where((F.col("side") == "passport") & F.col("field").isin(*PASSPORT_ALIASES)).groupBy("field").agg(by_priority.alias("ordered"))
    return {f: () for f in PASSPORT_ALIASES} | {r["field"]: tuple(a["alias"] for a in r["ordered"]) for r in known.collect()}


def _aliases(spark: SparkSession, d: str) -> dict:
    return load_passport_aliases(read_table(spark, d, "header_aliases"))


def _pages(spark: SparkSession, d: str, table_rows: int | None = None) -> DataFrame:
    return PG.decode_pages(read_table(spark, d, "passport_pages", spread=True), table_rows=table_rows)


def _workbooks(spark: SparkSession, d: str, part: str = "rows") -> DataFrame:
    return WB.decode_workbooks(read_table(spark, d, "sizing_workbooks", spread=True), part=part)


# ---------------------------------------------------------------- pages

def extract_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections of every page with title, table flag and whether they are kept."""
    return PG.extract_sections(_pages(spark, data_dir, table_rows=0))


def page_section_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.page_section_summary(_pages(spark, data_dir, table_rows=0))


def passport_extraction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that cannot be extracted, with the reason."""
    return PG.extraction_errors(_pages(spark, data_dir, table_rows=0))


def passport_header_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.header_bindings(_pages(spark, data_dir, table_rows=1), _aliases(spark, data_dir))


def header_alias_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.header_alias_usage(_pages(spark, data_dir, table_rows=0), _aliases(spark, data_dir))


def expand_table_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span-expanded rows of each titled section's first table (row 0 is the header)."""
    return PG.grid_rows(_pages(spark, data_dir)).withColumn("row_idx", F.col("row_idx").cast("int"))


def _filled_pages(spark: SparkSession, d: str) -> DataFrame:
    return P.fill_pages(PG.kept_rows(_pages(spark, d), _aliases(spark, d)))


def extract_passport_vms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named VM rows of every page with filled labels and group positions (no nesting)."""
    return P.page_vms(_filled_pages(spark, data_dir))


def extract_passports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested passports: one row per kept section with its component/role groups of VMs."""
    return P.nest_pages(_filled_pages(spark, data_dir)).where("section_idx is not null")


# ---------------------------------------------------------------- workbooks

def load_sizing_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return WB.load_sizing_workbooks(_workbooks(spark, data_dir))


def sizing_workbook_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return WB.workbook_errors(_workbooks(spark, data_dir, "header"))


def workbook_sheet_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return WB.workbook_sheet_names(_workbooks(spark, data_dir, "names"))


def _document_report(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    """The report over pages and workbooks, and the ``scope`` of every system that it covers."""
    pages = materialize(_pages(spark, d))
    books = materialize(_workbooks(spark, d))
    passport = P.dedup_pages(P.fill_pages(PG.kept_rows(pages, _aliases(spark, d))))
    recs = P.keyed(WB.load_sizing_workbooks(books))
    sizing = P.last_record(recs, ["scope", "server_key"], ["doc_idx", "workbook_id", "row_idx"],
                           ["server_name", "sizing", "ip"])
    left_out = A.left_out_scopes(pages, WB.workbook_status(books))
    scopes = pages.select("scope").unionByName(books.select("scope")).distinct()
    return R.reconcile(passport, sizing).join(left_out, "scope", "left_anti"), scopes.join(left_out, "scope", "left_anti")


def reconcile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: pages and workbooks of every scope to the reconciliation report.

    A workbook that can't be loaded contributes nothing. Scopes that would be reported
    wrongly without their failed documents are left out (see ``left_out_scopes``).
    """
    return _document_report(spark, data_dir)[0]


def comparison_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole comparison, from documents to one highlighted workbook for each system; returns what the sheets hold."""
    path = work_dir(spark, "comparison_workbooks")
    write_comparison_workbooks(*_document_report(spark, data_dir), path)
    return read_comparison_workbooks(spark, path)


def left_out_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scopes that ``reconcile_documents`` leaves out, with the reason."""
    return A.left_out_scopes(_pages(spark, data_dir, table_rows=0), WB.workbook_status(_workbooks(spark, data_dir, "header")))


def passport_rows_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table rows of every page before fill down, to compare page decoding with the row exports."""
    return PG.passport_rows_from_pages(_pages(spark, data_dir), _aliases(spark, data_dir))


def page_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested JSON document per readable page; a page without sections gives []."""
    return J.passport_document_json(P.nest_pages(_filled_pages(spark, data_dir)), ["page_id", "scope", "doc_idx"])


def workbook_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat JSON document of records per loadable workbook."""
    book = ["workbook_id", "scope", "doc_idx"]
    decoded = materialize(_workbooks(spark, data_dir))
    docs = J.sizing_document_json(WB.load_sizing_workbooks(decoded), book).drop("scope", "doc_idx")
    return WB.workbook_status(decoded).where("error is null").select(*book).join(docs, "workbook_id", "left").select(
        *book, F.coalesce("records", F.lit(0).cast("bigint")).alias("records"), F.coalesce("body", F.lit("[]")).alias("body"))


# ---------------------------------------------------------------- JSON documents

def read_passport_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.read_passport_json(read_table(spark, data_dir, "passport_json"))


def read_sizing_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.read_sizing_json(read_table(spark, data_dir, "sizing_json"))


def json_document_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.json_document_errors(read_table(spark, data_dir, "passport_json"), read_table(spark, data_dir, "sizing_json"))


def export_passport_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat export rows: titled sections and named VMs (whitespace-only names stay)."""
    vms = J.read_passport_json(read_table(spark, data_dir, "passport_json"))
    return vms.where((F.col("section") != "") & (F.col("server_name") != "")).select(
        "doc_id", "section_idx", "group_idx", "vm_idx", "section", "component", "role", "server_name", "ip", "sizing")


def reconcile_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciliation report from passport and sizing JSON documents."""
    vms = P.keyed(J.read_passport_json(read_table(spark, data_dir, "passport_json")))
    passport = P.last_record(vms, ["scope", "server_key"], ["doc_idx", "doc_id", "section_idx", "group_idx", "vm_idx"],
                             ["server_name", "ip", "sizing", "section"])
    recs = P.keyed(J.read_sizing_json(read_table(spark, data_dir, "sizing_json")))
    sizing = P.last_record(recs, ["scope", "server_key"], ["doc_idx", "doc_id", "row_idx"], ["server_name", "sizing", "ip"])
    return R.reconcile(passport, sizing)


def passport_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passport of the row exports as one nested, labelled JSON document."""
    rows = read_table(spark, data_dir, "passport_rows")
    # A section ends up in one record, so its servers may as well meet before they are grouped: they are shuffled once.
    vms = P.passport_vms(rows).repartition(*P.SEC)
    nested = P.nest_passports(P.sections_of(rows), P.group_vms(vms))
    return J.passport_document_json(nested).select("scope", "doc_idx", "body")


def sizing_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid sheet of the row exports as one JSON array of records, nulls kept."""
    rows = read_table(spark, data_dir, "sheet_rows")
    docs = J.sizing_document_json(S.conform_sheet_rows(rows))
    valid = S.with_sheet_fields(rows).where(F.size("_missing") == 0).select("scope", "doc_idx").distinct()
    return valid.join(docs, ["scope", "doc_idx"], "left").select(
        "scope", "doc_idx", F.coalesce("body", F.lit("[]")).alias("body"))


# ---------------------------------------------------------------- document metadata

def duplicate_page_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duplicate_page_bodies(read_table(spark, data_dir, "passport_pages"))


def _doc_times(spark: SparkSession, d: str) -> DataFrame:
    p = read_table(spark, d, "passport_pages").select(F.lit("page").alias("kind"), F.col("page_id").alias("doc_id"),
                                                      "scope", "doc_idx", F.col("fetched_at").alias("ts"))
    w = read_table(spark, d, "sizing_workbooks").select(F.lit("workbook").alias("kind"), F.col("workbook_id").alias("doc_id"),
                                                        "scope", "doc_idx", F.col("modified_at").alias("ts"))
    return p.unionByName(w)


def out_of_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.out_of_order_documents(_doc_times(spark, data_dir))


def scope_document_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scope: documents of each kind, exports, latest arrivals, and whether it can be reconciled."""
    def t(name):
        return read_table(spark, data_dir, name)

    z = F.lit(None)
    parts = [
        t("passport_pages").select("scope", F.lit(1).alias("pg"), z.alias("wb"), z.alias("pj"), z.alias("sj"),
                                   z.alias("pe"), z.alias("se"), F.col("fetched_at").alias("lp"), z.alias("lw")),
        t("sizing_workbooks").select("scope", z, F.lit(1), z, z, z, z, z, F.col("modified_at")),
        t("passport_json").select("scope", z, z, F.lit(1), z, z, z, z, z),
        t("sizing_json").select("scope", z, z, z, F.lit(1), z, z, z, z),
        t("passport_rows").select("scope", z, z, z, z, "doc_idx", z, z, z),
        t("sheet_rows").select("scope", z, z, z, z, z, "doc_idx", z, z),
    ]
    names = ["scope", "pg", "wb", "pj", "sj", "pe", "se", "lp", "lw"]
    u = parts[0]
    for p in parts[1:]:
        u = u.union(p.toDF(*names))
    return u.groupBy("scope").agg(
        F.count("pg").alias("pages"), F.count("wb").alias("workbooks"), F.count("pj").alias("passport_docs"),
        F.count("sj").alias("sizing_docs"), F.count_distinct("pe").alias("passport_exports"),
        F.count_distinct("se").alias("sheet_exports"), F.max("lp").cast("timestamp").alias("last_page_at"),
        F.max("lw").cast("timestamp").alias("last_workbook_at"),
    ).withColumn("reconcilable", (F.col("pages") > 0) & (F.col("workbooks") > 0))


DUPLICATE_PAGE_BODIES_SQL = """
SELECT min(page_id) AS first_page_id, count(*)::BIGINT AS n_pages, list_sort(list(page_id)) AS page_ids,
  list_sort(list(DISTINCT scope)) AS scopes
FROM passport_pages WHERE html IS NOT NULL GROUP BY html HAVING count(*) >= 2
"""
OUT_OF_ORDER_DOCUMENTS_SQL = """
SELECT kind, doc_id, scope, doc_idx, (epoch_us(newest) - epoch_us(ts)) / 1000000.0 AS lag_seconds FROM (
  SELECT d.*, (SELECT max(e.ts) FROM docs e WHERE e.kind = d.kind AND e.scope = d.scope AND e.doc_idx < d.doc_idx) AS newest
  FROM docs d) t
WHERE ts < newest
"""
OUT_OF_ORDER_DOCUMENTS_SQL = ("WITH docs AS (SELECT 'page' AS kind, page_id AS doc_id, scope, doc_idx, fetched_at AS ts "
                              "FROM passport_pages UNION ALL SELECT 'workbook', workbook_id, scope, doc_idx, modified_at "
                              "FROM sizing_workbooks) " + OUT_OF_ORDER_DOCUMENTS_SQL)
SCOPE_DOCUMENT_COVERAGE_SQL = """
WITH s AS (SELECT scope FROM passport_pages UNION SELECT scope FROM sizing_workbooks UNION SELECT scope FROM passport_json
           UNION SELECT scope FROM sizing_json UNION SELECT scope FROM passport_rows UNION SELECT scope FROM sheet_rows)
SELECT s.scope,
  (SELECT count(*) FROM passport_pages p WHERE p.scope = s.scope)::BIGINT AS pages,
  (SELECT count(*) FROM sizing_workbooks w WHERE w.scope = s.scope)::BIGINT AS workbooks,
  (SELECT count(*) FROM passport_json j WHERE j.scope = s.scope)::BIGINT AS passport_docs,
  (SELECT count(*) FROM sizing_json j WHERE j.scope = s.scope)::BIGINT AS sizing_docs,
  (SELECT count(DISTINCT doc_idx) FROM passport_rows r WHERE r.scope = s.scope)::BIGINT AS passport_exports,
  (SELECT count(DISTINCT doc_idx) FROM sheet_rows r WHERE r.scope = s.scope)::BIGINT AS sheet_exports,
  (SELECT max(fetched_at) FROM passport_pages p WHERE p.scope = s.scope) AS last_page_at,
  (SELECT max(modified_at) FROM sizing_workbooks w WHERE w.scope = s.scope) AS last_workbook_at,
  (SELECT count(*) FROM passport_pages p WHERE p.scope = s.scope) > 0
    AND (SELECT count(*) FROM sizing_workbooks w WHERE w.scope = s.scope) > 0 AS reconcilable
FROM s
"""
