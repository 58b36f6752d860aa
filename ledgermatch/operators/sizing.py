"""Sizing-side operators: header validation, conforming sheet rows and last-row-wins.

Input is a table of sheet rows: ``scope, doc_idx, row_idx, header, cells`` (plus
``row_id``), where every row carries its sheet's raw header. Because the header travels
with each row, validation and column binding are per-row expressions: conforming a
sheet needs no shuffle and no per-sheet state, and works the same on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.text import normalize_key, null_na_tokens, strip
from ledgermatch.operators.passport import last_record
from ledgermatch.profile import NA_TOKENS, REQUIRED_SHEET_HEADERS, SHEET_FIELDS

SHEET = ("scope", "doc_idx")


def stripped_header(header: Column | str = "header") -> Column:
    h = F.col(header) if isinstance(header, str) else header
    return F.transform(h, lambda x: strip(x))


def missing_columns(header: Column, required=REQUIRED_SHEET_HEADERS) -> Column:
    """Required names absent from a stripped header, in the order given (exact match).

    ``array_except`` keeps the order of its first argument and is code-generated, unlike
    a lambda over the required names that would evaluate ``header`` once per name.
    """
    return F.array_except(F.array(*[F.lit(r) for r in required]), header)


def bound_cell(header: Column, cells: Column, name: str) -> Column:
    """Cell under the leftmost header position holding ``name``; null when absent."""
    return F.get(cells, F.array_position(header, F.lit(name)).cast("int") - 1)


def with_sheet_fields(rows: DataFrame, fields=SHEET_FIELDS, required=REQUIRED_SHEET_HEADERS,
                      na_tokens=NA_TOKENS) -> DataFrame:
    """Add ``_missing`` (required headers absent) and the NA-nulled business fields."""
    h = stripped_header("header")
    out = rows.withColumn("_h", h).withColumn("_missing", missing_columns(F.col("_h"), required))
    for field, name in fields:
        out = out.withColumn(field, null_na_tokens(bound_cell(F.col("_h"), F.col("cells"), name), na_tokens))
    return out.drop("_h")


def conformed_records(rows: DataFrame, carry=("row_id", *SHEET, "row_idx"), fields=SHEET_FIELDS,
                      required=REQUIRED_SHEET_HEADERS, na_tokens=NA_TOKENS) -> DataFrame:
    """Rows of valid sheets with a name, as ``carry`` columns plus the business fields.

    The stripped header is the one expression that runs outside generated code, so it is
    computed once per row. Validity and the fields are packed into a zero-or-one element
    array and exploded: a plain filter would be pushed below the projection and repeat
    the header expression for every condition that reads it.
    """
    h = rows.select(*carry, "cells", stripped_header("header").alias("_h"))
    rec = F.struct(*[null_na_tokens(bound_cell(F.col("_h"), F.col("cells"), name), na_tokens).alias(field)
                     for field, name in fields])
    valid = F.size(missing_columns(F.col("_h"), required)) == 0
    return (
        h.select(*carry, F.explode(F.when(valid, F.array(rec))).alias("_r"))
        .where(F.col("_r.server_name").isNotNull())
        .select(*carry, *[F.col("_r")[field].alias(field) for field, _ in fields])
    )


def conform_sheet_rows(rows: DataFrame) -> DataFrame:
    """Rows of valid sheets as (server_name, sizing, ip); rows with a null name are dropped."""
    return conformed_records(rows).select("row_id", *SHEET, "row_idx", "server_name", "sizing", "ip")


def sheet_validation_errors(rows: DataFrame) -> DataFrame:
    """One row per sheet whose header lacks a required column, naming every missing one."""
    h = stripped_header("header")
    return (
        rows.select(*SHEET, missing_columns(h).alias("missing_columns"))
        .groupBy(*SHEET)
        .agg(F.max("missing_columns").alias("missing_columns"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.size("missing_columns") > 0)
    )


def dedup_sizing(conformed: DataFrame) -> DataFrame:
    """Latest conformed sheet row per (scope, server_key) by (doc_idx, row_idx), nulls included."""
    keyed = conformed.withColumn("server_key", normalize_key("server_name")).where(F.col("server_key") != "")
    return last_record(keyed, ["scope", "server_key"], ["doc_idx", "row_idx"],
                       ["server_name", "sizing", "ip", "doc_idx", "row_idx"])


def na_token_usage(rows: DataFrame, fields=SHEET_FIELDS, na_tokens=NA_TOKENS) -> DataFrame:
    """Per valid sheet and field: cells absent or null, and cells holding '' or an NA token."""
    h = stripped_header("header")
    base = rows.select(*SHEET, h.alias("_h"), "cells").where(F.size(missing_columns(F.col("_h"))) == 0)
    per_field = F.explode(F.array(*[
        F.struct(F.lit(field).alias("field"), bound_cell(F.col("_h"), F.col("cells"), name).alias("v"))
        for field, name in fields
    ])).alias("f")
    return (
        base.select(*SHEET, per_field)
        .groupBy(*SHEET, F.col("f.field").alias("field"))
        .agg(
            F.count_if(F.col("f.v").isNull()).cast("bigint").alias("null_cells"),
            F.count_if(F.col("f.v").isin("", *na_tokens)).cast("bigint").alias("token_cells"),
        )
    )


def sheet_header_profile(rows: DataFrame) -> DataFrame:
    """Distinct stripped header texts: sheets using them, sheets repeating them, required or not."""
    sheets = rows.select(*SHEET, "header").dropDuplicates(list(SHEET))
    per_sheet = (
        sheets.select(*SHEET, F.explode(stripped_header("header")).alias("header"))
        .groupBy(*SHEET, "header").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_sheet.groupBy("header")
        .agg(F.count(F.lit(1)).alias("sheets"), F.count_if(F.col("n") >= 2).cast("bigint").alias("repeated"))
        .withColumn("required", F.col("header").isin(*REQUIRED_SHEET_HEADERS))
    )


def sheet_keys(conformed: DataFrame) -> DataFrame:
    return conformed.withColumn("server_key", normalize_key("server_name")).where(F.col("server_key") != "")
