"""Sizing workbooks as Spark tables: decode once per workbook, then built-in expressions.

``decode_workbooks`` is one ``mapInArrow`` pass over the binary workbook column. Its
output has the shape of exported sheet rows (``header`` and ``cells`` per row), so the
same column binding, validation and NA handling as for exported rows apply unchanged.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators import sizing as S
from ledgermatch.sources import workbookdecode

cloudpickle.register_pickle_by_value(workbookdecode)

DECODED_SCHEMA = ("workbook_id bigint, scope string, doc_idx int, error string, sheet_names array<string>, "
                  "header array<string>, rows array<struct<row_idx:int,cells:array<string>>>")

# Workbooks per output Arrow batch.
WORKBOOKS_PER_BATCH = 16


def _arrow_schema():
    import pyarrow as pa
    row = pa.struct([("row_idx", pa.int32()), ("cells", pa.list_(pa.string()))])
    return pa.schema([("workbook_id", pa.int64()), ("scope", pa.string()), ("doc_idx", pa.int32()),
                      ("error", pa.string()), ("sheet_names", pa.list_(pa.string())),
                      ("header", pa.list_(pa.string())), ("rows", pa.list_(row))])


def decode_workbooks(workbooks: DataFrame, sheet: str = workbookdecode.DATA_SHEET, part: str = "rows") -> DataFrame:
    """One row per workbook: error (or null), its sheet names, the data sheet's header and rows.

    ``part`` is how far to read: to the sheets' ``names``, to the ``header`` or to the last of the ``rows``.
    """
    decode = workbookdecode.decode_workbook
    schema = _arrow_schema()

    def run(batches):
        import pyarrow as pa
        out = []
        for batch in batches:
            cols = batch.to_pydict()
            for wid, scope, doc_idx, content in zip(cols["workbook_id"], cols["scope"], cols["doc_idx"], cols["content"]):
                error, names, header, rows = decode(content, sheet, part)
                out.append({"workbook_id": wid, "scope": scope, "doc_idx": doc_idx, "error": error,
                            "sheet_names": names, "header": header,
                            "rows": [{"row_idx": r, "cells": c} for r, c in rows]})
                if len(out) >= WORKBOOKS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return workbooks.select("workbook_id", "scope", "doc_idx", "content").mapInArrow(run, DECODED_SCHEMA)


def workbook_sheet_names(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("sheet_names").isNotNull()).select(
        "workbook_id", F.posexplode("sheet_names").alias("sheet_pos", "sheet_name")
    ).select("workbook_id", F.col("sheet_pos").cast("int").alias("sheet_pos"), "sheet_name",
             (F.col("sheet_name") == F.lit(workbookdecode.DATA_SHEET)).alias("is_support"))


def workbook_status(decoded: DataFrame) -> DataFrame:
    """Per workbook: error ('unreadable', 'no_sheet', 'missing_columns' or null) and missing columns."""
    missing = S.missing_columns(S.stripped_header(F.coalesce("header", F.array().cast("array<string>"))))
    error = F.coalesce(F.col("error"), F.when(F.size(missing) > 0, F.lit("missing_columns")))
    return decoded.select(
        "workbook_id", "scope", "doc_idx", error.alias("error"),
        F.when(F.col("error").isNull(), missing).otherwise(F.array().cast("array<string>")).alias("missing_columns"))


def workbook_errors(decoded: DataFrame) -> DataFrame:
    return workbook_status(decoded).where(F.col("error").isNotNull())


def workbook_sheet_rows(decoded: DataFrame) -> DataFrame:
    """Data rows of every workbook holding the data sheet, shaped like exported sheet rows."""
    return decoded.where(F.col("error").isNull()).select(
        "workbook_id", "scope", "doc_idx", "header", F.explode("rows").alias("r")
    ).select("workbook_id", "scope", "doc_idx", "r.row_idx", "header", "r.cells")


def load_sizing_workbooks(decoded: DataFrame) -> DataFrame:
    """Conformed sizing rows of every valid workbook (named rows only)."""
    return S.conformed_records(workbook_sheet_rows(decoded), carry=("workbook_id", "scope", "doc_idx", "row_idx")) \
        .select("workbook_id", "scope", "doc_idx", "row_idx", "server_name", "sizing", "ip")
