"""Structured Streaming jobs: sheet ingest, page ingest and a per-scope live report.

Every job keeps its progress in a checkpoint folder and writes idempotently, so it can
be stopped and restarted (or lose executors) without losing or duplicating rows:

* ``sheet_ingest`` is stateless (a sheet's validity travels with each row), so it
  appends straight to Parquet file sinks, which commit exactly once per micro-batch.
* ``page_ingest`` decodes whole pages inside ``foreachBatch`` and writes each batch to
  its own ``batch_id`` partition with overwrite, so a replayed batch replaces itself.
* ``reconcile_scopes`` merges each batch into the keyed inventories of both sides, which
  last between batches, and replaces the report rows of the scopes that the batch touched.
  The report is a table of complete copies, as the inventories are, so that the number of
  its files doesn't grow with the number of scopes, and a batch takes effect in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators import passport as P
from ledgermatch.operators import reconcile as R
from ledgermatch.operators import sizing as S
from ledgermatch.session import materialize, scratch_scope
from ledgermatch.sources import pages as PG
from ledgermatch.streaming import upserts as U

SHEET_ROW_COLUMNS = ("row_id", "scope", "doc_idx", "row_idx", "header", "cells", "exported_at")
PASSPORT_ROW_COLUMNS = ("row_id", "scope", "doc_idx", "section_idx", "section", "row_idx", "component", "role",
                        "server_name", "ip", "sizing", "exported_at")


def _run(writer, trigger_once: bool):
    w = writer.trigger(availableNow=True) if trigger_once else writer
    return w.start()


def sheet_ingest(spark: SparkSession, source: str, out: str, checkpoint: str, trigger_once: bool = True,
                 max_files_per_trigger: int | None = None):
    """Stream exported sheet rows at ``source`` into ``out/rows`` and ``out/quarantine``."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source_rows = reader.parquet(source)
    rows = S.conform_sheet_rows(source_rows)
    bad = S.with_sheet_fields(source_rows).where(F.size("_missing") > 0) \
        .select("row_id", "scope", "doc_idx", "row_idx", F.col("_missing").alias("missing_columns"))
    q1 = _run(rows.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/rows")
              .outputMode("append").option("path", f"{out}/rows"), trigger_once)
    q2 = _run(bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine")
              .outputMode("append").option("path", f"{out}/quarantine"), trigger_once)
    return q1, q2


def page_ingest(spark: SparkSession, source: str, out: str, checkpoint: str, aliases: dict | None = None,
                trigger_once: bool = True):
    """Stream fetched pages into a flat VM table (``out/vms``) and a quarantine (``out/quarantine``)."""
    schema = spark.read.parquet(source).schema
    pages = spark.readStream.schema(schema).parquet(source).select("page_id", "scope", "doc_idx", "html")

    def per_batch(batch: DataFrame, batch_id: int):
        decoded = PG.decode_pages(batch).persist()
        vms = P.page_vms(P.fill_pages(PG.kept_rows(decoded, aliases)))
        for found, name in ((PG.extraction_errors(decoded), "quarantine"), (vms, "vms")):
            found.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out}/{name}")
        decoded.unpersist()

    return _run(pages.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint), trigger_once)


# Schemas of the page stream's outputs, so a folder a run left without data files (a run
# with no failing pages) still reads as an empty table.
PAGE_VMS_SCHEMA = ("page_id bigint, scope string, doc_idx int, section_idx int, section string, group_idx int, "
                   "row_idx int, component string, role string, server_name string, ip string, sizing string, "
                   "batch_id bigint")
PAGE_QUARANTINE_SCHEMA = "page_id bigint, scope string, doc_idx int, error string, batch_id bigint"


def read_page_vms(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(PAGE_VMS_SCHEMA).parquet(f"{out}/vms").drop("batch_id")


def read_page_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(PAGE_QUARANTINE_SCHEMA).parquet(f"{out}/quarantine").drop("batch_id")


def _tagged(df: DataFrame, kind: str) -> DataFrame:
    cols = {c: F.lit(None).cast(t) for c, t in (
        ("section_idx", "int"), ("section", "string"), ("component", "string"), ("role", "string"),
        ("server_name", "string"), ("ip", "string"), ("sizing", "string"), ("header", "array<string>"),
        ("cells", "array<string>"))}
    present = {c: F.col(c) for c in df.columns if c in cols}
    return df.select(F.lit(kind).alias("kind"), "row_id", "scope", "doc_idx", "row_idx", "exported_at",
                     *[present.get(c, e).alias(c) for c, e in cols.items()])


def reconcile_scopes(spark: SparkSession, passport_source: str, sheet_source: str, out: str, checkpoint: str,
                     trigger_once: bool = True):
    """Keep the report in ``out/report`` (see ``read_report``) equal to the one over all rows seen so far."""
    p = spark.readStream.schema(spark.read.parquet(passport_source).schema).parquet(passport_source)
    s = spark.readStream.schema(spark.read.parquet(sheet_source).schema).parquet(sheet_source)
    both = _tagged(p.select(*PASSPORT_ROW_COLUMNS), "passport").unionByName(
        _tagged(s.select(*SHEET_ROW_COLUMNS), "sheet"))

    def run_batch(batch: DataFrame):
        prows = batch.where(F.col("kind") == "passport").select(*PASSPORT_ROW_COLUMNS)
        srows = batch.where(F.col("kind") == "sheet").select(*SHEET_ROW_COLUMNS)
        if not prows.isEmpty():
            U.merge_passport_batch(spark, prows, f"{out}/passport", documents=prows)
        if not srows.isEmpty():
            U.merge_sizing_batch(spark, srows, f"{out}/sizing")
        # Written first, so that Spark knows how small it is and needn't shuffle the inventories to join it.
        scopes = materialize(batch.select("scope").distinct(), "touched_scopes")
        passport = U.read_inventory(spark, f"{out}/passport/inventory", U.PASSPORT_COLUMNS).join(scopes, "scope", "left_semi")
        sizing = U.read_inventory(spark, f"{out}/sizing", U.SIZING_COLUMNS).join(scopes, "scope", "left_semi")
        others = read_report(spark, out).join(scopes, "scope", "left_anti")
        U.publish(others.unionByName(R.reconcile(passport, sizing)), f"{out}/report", buckets=None)

    def per_batch(batch: DataFrame, batch_id: int):
        batch.persist()
        with scratch_scope(spark, "reconcile_batch"):
            run_batch(batch)
        batch.unpersist()

    return _run(both.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint), trigger_once)


REPORT_SCHEMA = ("scope string, server_key string, sheet_ip string, passport_ip string, sheet_sizing string, "
                 "passport_sizing string, passport_source string, status string, status_rank int, "
                 "ip_mismatch boolean, sizing_mismatch boolean, mismatched_fields array<string>, row_color string")
SHEET_ROWS_SCHEMA = ("row_id bigint, scope string, doc_idx int, row_idx int, server_name string, sizing string, "
                     "ip string")
SHEET_QUARANTINE_SCHEMA = "row_id bigint, scope string, doc_idx int, row_idx int, missing_columns array<string>"


def read_report(spark: SparkSession, out: str) -> DataFrame:
    """The report after the last batch; an empty one before the first."""
    newest = U.newest_copy(spark, f"{out}/report")
    report = spark.read.schema(REPORT_SCHEMA).parquet(newest) if newest else spark.createDataFrame([], REPORT_SCHEMA)
    return report.select(*R.REPORT_COLUMNS)


def read_sheet_rows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SHEET_ROWS_SCHEMA).parquet(f"{out}/rows")


def read_sheet_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SHEET_QUARANTINE_SCHEMA).parquet(f"{out}/quarantine")
