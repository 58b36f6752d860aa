"""Streams and upserts reach the batch answer whatever the split, order, replays or restarts."""

import random
import re
import tempfile

import pytest

from pyspark.sql import functions as F

from ledgermatch.plans import inventory as I
from ledgermatch.operators import passport as P
from ledgermatch.operators import sizing as S
from ledgermatch.sources.tables import read_table
from ledgermatch.streaming import streams as ST
from ledgermatch.streaming import upserts as U


def same(a, b):
    cols = b.columns
    a = a.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split_into(df, folder, parts, seed):
    """Write ``df`` as ``parts`` Parquet folders (one per arrival), in shuffled arrival order."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64("row_id", F.lit(seed)), F.lit(parts)))
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    paths = []
    for i, p in enumerate(order):
        path = f"{folder}/arrival={i:03d}"
        tagged.where(F.col("_part") == p).drop("_part").write.parquet(path)
        paths.append(path)
    return paths


def test_reconcile_stream_with_restarts(spark, data_root):
    d = f"{data_root}/odd"
    prows, srows = read_table(spark, d, "passport_rows"), read_table(spark, d, "sheet_rows")
    work = tempfile.mkdtemp(prefix="stream-test-")
    p_src, s_src = f"{work}/in/passport", f"{work}/in/sheet"
    p_parts = split_into(prows, f"{work}/stage/passport", 3, 1)
    s_parts = split_into(srows, f"{work}/stage/sheet", 3, 2)
    for i in range(3):
        # Arrivals land in the watched folders; each round is a fresh start from the checkpoint.
        spark.read.parquet(p_parts[i]).write.mode("append").parquet(p_src)
        spark.read.parquet(s_parts[i]).write.mode("append").parquet(s_src)
        ST.reconcile_scopes(spark, p_src, s_src, f"{work}/out", f"{work}/ckpt").awaitTermination()
    assert same(ST.read_report(spark, f"{work}/out"), I.reconcile_inventories(prows, srows))


def test_report_stream_writes_few_files_for_many_scopes(spark):
    """A folder for each scope took most of the time of a batch."""
    work = tempfile.mkdtemp(prefix="many-scopes-test-")
    sheets = spark.range(500).selectExpr("id row_id", "concat('scope ', id) scope", "0 doc_idx", "1 row_idx", "array('Имя сервера') header", "array('h') cells", "timestamp'2024-01-01' exported_at")
    passports = spark.range(500).selectExpr("id row_id", "concat('scope ', id) scope", "0 doc_idx", "0 section_idx", "'s' section", "1 row_idx", "'' component", "'' role", "'h' server_name", "'' ip", "'' sizing", "timestamp'2024-01-01' exported_at")
    passports.write.parquet(f"{work}/passports")
    sheets.write.parquet(f"{work}/sheets")
    ST.reconcile_scopes(spark, f"{work}/passports", f"{work}/sheets", f"{work}/out", f"{work}/ckpt").awaitTermination()
    report = ST.read_report(spark, f"{work}/out")
    assert report.select("scope").distinct().count() == 500
    assert len(report.inputFiles()) < 50


def test_report_stream_leaves_inventories_in_their_buckets(spark, data_root, tmp_path, monkeypatch):
    """Finding the scopes that a batch touches needs one look at it, and shuffles neither inventory."""
    plans, publish = [], U.publish

    def noting(df, folder, **options):
        if folder.endswith("/report"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        publish(df, folder, **options)

    monkeypatch.setattr(U, "publish", noting)
    d = f"{data_root}/sf0.001"
    ST.reconcile_scopes(spark, f"{d}/{{passport_rows}}.parquet", f"{d}/{{sheet_rows}}.parquet", f"{tmp_path}/out", f"{tmp_path}/ckpt").awaitTermination()
    assert len(plans) == 1 and "InMemoryTableScan" not in plans[0] and "Exchange hashpartitioning" not in plans[0]


def test_sheet_stream_exactly_once(spark, data_root):
    d = f"{data_root}/odd"
    rows = read_table(spark, d, "sheet_rows")
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = split_into(rows, f"{work}/stage", 2, 3)
    for i, part in enumerate(parts):
        spark.read.parquet(part).write.mode("append").parquet(f"{work}/in")
        for q in ST.sheet_ingest(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt"):
            q.awaitTermination()
        # A second run with nothing new must not add rows.
        for q in ST.sheet_ingest(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt"):
            q.awaitTermination()
    got = ST.read_sheet_rows(spark, f"{work}/out")
    assert got.count() == got.select("row_id").distinct().count()
    assert same(got, S.conform_sheet_rows(rows))
    quarantined = ST.read_sheet_quarantine(spark, f"{work}/out")
    bad = S.sheet_validation_errors(rows)
    assert quarantined.select("scope", "doc_idx").distinct().count() == bad.count()


def test_upserts_any_order_with_replay(spark, data_root):
    d = f"{data_root}/odd"
    prows, srows = read_table(spark, d, "passport_rows"), read_table(spark, d, "sheet_rows")
    work = tempfile.mkdtemp(prefix="upsert-test-")
    for name, rows, merge, expected in [
        ("p", prows, lambda b: U.merge_passport_batch(spark, b, f"{work}/p"), P.dedup_passport(prows)),
        ("s", srows, lambda b: U.merge_sizing_batch(spark, b, f"{work}/s"), I.sizing_winners(srows)),
    ]:
        periods = U.export_batches(rows, "year")
        random.Random(7).shuffle(periods)
        for period in periods + periods[:1]:
            merge(U.in_batch(rows, period, "year"))
        path = f"{work}/p/inventory" if name == "p" else f"{work}/s"
        cols = U.PASSPORT_COLUMNS if name == "p" else U.SIZING_COLUMNS
        assert same(U.read_inventory(spark, path, cols), expected.select(*cols))


def test_merges_read_only_batches_that_share_documents(spark, data_root, tmp_path, monkeypatch):
    """Earlier positions are read only for documents that arrive in parts, those of a table in the older layout included."""
    rows = read_table(spark, f"{data_root}/sf0.001", "passport_rows")
    read, dedup = [], P.dedup_passport
    monkeypatch.setattr(P, "dedup_passport", lambda known: read.append(len({f.rsplit("/", 2)[1] for f in known.inputFiles() if "touched_documents" not in f})) or dedup(known))
    half, even = F.pmod(F.xxhash64("row_id"), F.lit(2)) == 0, F.col("doc_idx") % 2 == 0
    for batch in (even & half, ~even, even & ~half):
        U.merge_passport_batch(spark, rows.where(batch), f"{tmp_path}/new")
    assert read == [1, 1, 2]

    P.positions(rows.where(half)).select(*U.POSITION_COLUMNS).write.parquet(f"{tmp_path}/old/positions")
    for batch in (even & ~half, ~even & ~half):
        U.merge_passport_batch(spark, rows.where(batch), f"{tmp_path}/old")
    assert read[3:] == [2, 2]
    for table in ("new", "old"):
        assert same(U.read_inventory(spark, f"{tmp_path}/{table}/inventory", U.PASSPORT_COLUMNS), dedup(rows).select(*U.PASSPORT_COLUMNS))


def test_merges_leave_old_records_where_they_are(spark, data_root, tmp_path, monkeypatch):
    """Nothing is shuffled after the new records have joined the old ones."""
    d = f"{data_root}/sf0.001"
    plans, publish = [], U.publish

    def noting(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        publish(df, *args)

    monkeypatch.setattr(U, "publish", noting)
    for table, merge in (("passport_rows", U.merge_passport_batch), ("sheet_rows", U.merge_sizing_batch)):
        for half in (0, 1):
            merge(spark, read_table(spark, d, table).where(F.col("doc_idx") % 2 == half), f"{tmp_path}/{table}")
        merging, sources = plans[-1].split("Union", 1)
        assert "Exchange" not in merging and "Exchange" in sources


def test_merges_that_stop_midway_lose_nothing(spark, data_root, monkeypatch):
    """A task fails while a copy is written, or the job ends between its steps; the same batch then goes through."""
    d = f"{data_root}/sf0.001"
    prows, srows = read_table(spark, d, "passport_rows"), read_table(spark, d, "sheet_rows")
    work = tempfile.mkdtemp(prefix="stopped-merge-test-")
    half = F.pmod(F.xxhash64("row_id"), F.lit(2)) == 0
    for rows, merge, folder, columns, expected in [
        (prows, U.merge_passport_batch, f"{work}/p", U.PASSPORT_COLUMNS, P.dedup_passport),
        (srows, U.merge_sizing_batch, f"{work}/s", U.SIZING_COLUMNS, lambda r: S.dedup_sizing(S.conform_sheet_rows(r))),
    ]:
        inventory = f"{folder}/inventory" if rows is prows else folder
        merge(spark, rows.where(half), folder)
        before = U.read_inventory(spark, inventory, columns)
        broken = rows.where(~half).withColumn("doc_idx", F.when(F.col("row_idx") > 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("doc_idx")).cast("int"))
        with pytest.raises(Exception, match="stopped"):
            merge(spark, broken, folder)

        def stop(df, to):
            df.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{to}/copy-000000002-{'0' * 32}")
            raise KeyboardInterrupt

        with monkeypatch.context() as m:
            m.setattr(U, "publish", stop)
            with pytest.raises(KeyboardInterrupt):
                merge(spark, rows.where(~half), folder)
        assert same(U.read_inventory(spark, inventory, columns), expected(rows.where(half)).select(*columns))
        merge(spark, rows.where(~half), folder)
        assert same(U.read_inventory(spark, inventory, columns), expected(rows).select(*columns))
        assert before.count() > 0  # a reader of the copy before isn't disturbed


def test_batches_are_ranges_of_times(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.001", "sheet_rows")
    periods = U.export_batches(rows, "quarter")
    assert sum(U.in_batch(rows, p, "quarter").count() for p in periods) == rows.count()
    plan = U.in_batch(rows, periods[0], "quarter")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"exported_at#\d+ >= 2.*exported_at#\d+ < 2", plan)  # compared with constants, so the scan can skip files


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_page_stream_matches_batch_extraction(spark, data_root, scale):
    from ledgermatch.plans import document_queries as DQ
    from ledgermatch.sources import pages as PG
    d = f"{data_root}/{scale}"
    pages = read_table(spark, d, "passport_pages")
    aliases = DQ._aliases(spark, d)
    work = tempfile.mkdtemp(prefix="page-stream-test-")
    parts = split_into(pages.withColumn("row_id", F.col("page_id")), f"{work}/stage", 3, 5)
    for part in parts:
        spark.read.parquet(part).drop("row_id").write.mode("append").parquet(f"{work}/in")
        ST.page_ingest(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt", aliases=aliases).awaitTermination()
    got = ST.read_page_vms(spark, f"{work}/out")
    assert got.count() > 0
    assert same(got, DQ.extract_passport_vms(spark, d))
    errors = ST.read_page_quarantine(spark, f"{work}/out")
    assert same(errors, PG.extraction_errors(PG.decode_pages(pages)))


def test_stream_outputs_read_when_empty(spark):
    # Made-up sheet rows whose header lacks every required column: nothing to conform or report.
    rows = spark.createDataFrame([(1, "s", 0, 1, ["Hostname"], ["h1"]), (2, "s", 0, 2, ["Hostname"], ["h2"])],
                                 "row_id bigint, scope string, doc_idx int, row_idx int, header array<string>, "
                                 "cells array<string>")
    work = tempfile.mkdtemp(prefix="empty-stream-test-")
    rows.write.parquet(f"{work}/in")
    for q in ST.sheet_ingest(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt"):
        q.awaitTermination()
    assert ST.read_sheet_rows(spark, f"{work}/out").count() == 0
    assert ST.read_sheet_quarantine(spark, f"{work}/out").count() == 2


def test_inventory_reads_empty_before_any_merge(spark):
    path = tempfile.mkdtemp(prefix="no-merge-test-") + "/inventory"
    inv = U.read_inventory(spark, path, U.SIZING_COLUMNS)
    assert inv.count() == 0 and tuple(inv.columns) == U.SIZING_COLUMNS
