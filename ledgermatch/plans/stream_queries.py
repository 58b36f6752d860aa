"""Streaming and incremental jobs run to completion over whole tables, as (spark, data_dir) queries.

Each run works in a fresh folder under the shared checkpoint folder: the streams read
the table with ``availableNow`` and the result is read back from their sinks; the
upserts split the table into export-month batches and merge them one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.plans.document_queries import _aliases
from ledgermatch.plans.inventory_queries import (
    CONFORM_SHEET_ROWS_SQL, DEDUP_PASSPORT_SQL, DEDUP_SIZING_SQL, RECONCILE_INVENTORIES_SQL,
)
from ledgermatch.session import work_dir
from ledgermatch.sources.tables import read_table
from ledgermatch.streaming import streams as ST
from ledgermatch.streaming import upserts as U


def _path(d: str, name: str) -> str:
    """The table as a stream source: a glob, so a single-file table is accepted as well as a folder."""
    return f"{d.rstrip('/')}/{{{name}}}.parquet"


def stream_sheet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed sizing rows produced by streaming the exported sheet rows."""
    w = work_dir(spark, "stream_sheet_ingest")
    for q in ST.sheet_ingest(spark, _path(data_dir, "sheet_rows"), f"{w}/out", f"{w}/checkpoint"):
        q.awaitTermination()
    return ST.read_sheet_rows(spark, f"{w}/out")


def stream_passport_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat VM rows produced by streaming the fetched passport pages."""
    w = work_dir(spark, "stream_passport_pages_ingest")
    ST.page_ingest(spark, _path(data_dir, "passport_pages"), f"{w}/out", f"{w}/checkpoint",
                   aliases=_aliases(spark, data_dir)).awaitTermination()
    return ST.read_page_vms(spark, f"{w}/out")


def stream_reconcile_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live report after streaming both exported row tables."""
    w = work_dir(spark, "stream_reconcile_scopes")
    ST.reconcile_scopes(spark, _path(data_dir, "passport_rows"), _path(data_dir, "sheet_rows"), f"{w}/out",
                        f"{w}/checkpoint").awaitTermination()
    return ST.read_report(spark, f"{w}/out")


def upsert_passport_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed passport inventory after merging the export-quarter batches in order."""
    w = work_dir(spark, "upsert_passport_inventory")
    rows = read_table(spark, data_dir, "passport_rows")
    for period in U.export_batches(rows, "quarter"):
        U.merge_passport_batch(spark, U.in_batch(rows, period, "quarter"), w)
    return U.read_inventory(spark, f"{w}/inventory", U.PASSPORT_COLUMNS)


def upsert_sizing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed sizing inventory after merging the export-quarter batches in order."""
    w = work_dir(spark, "upsert_sizing_inventory")
    rows = read_table(spark, data_dir, "sheet_rows")
    for period in U.export_batches(rows, "quarter"):
        U.merge_sizing_batch(spark, U.in_batch(rows, period, "quarter"), w)
    return U.read_inventory(spark, w, U.SIZING_COLUMNS)


# After every batch has arrived, each job's table equals a batch query over the whole input.
STREAM_SHEET_INGEST_SQL = CONFORM_SHEET_ROWS_SQL
STREAM_RECONCILE_SCOPES_SQL = RECONCILE_INVENTORIES_SQL
UPSERT_PASSPORT_INVENTORY_SQL = (
    "SELECT scope, server_key, server_name, ip, sizing, section, doc_idx, section_idx, group_idx, row_idx "
    f"FROM ({DEDUP_PASSPORT_SQL}) d")
UPSERT_SIZING_INVENTORY_SQL = DEDUP_SIZING_SQL
