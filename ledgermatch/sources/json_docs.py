"""Passport and sizing JSON documents: parse with ``from_json``, explode with positions.

A document is one string column value. Parsing is Spark's JSON reader (no Python), with
explicit schemas and the positions of every array level kept as columns, so the
document order survives and no schema inference pass is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermatch.profile import (
    COMPONENT_LABEL, GROUPS_LABEL, IP_LABEL, NAME_LABEL, ROLE_LABEL, SECTION_LABEL, SIZING_LABEL, VMS_LABEL,
)

VM_TYPE = T.StructType([T.StructField(NAME_LABEL, T.StringType()), T.StructField(IP_LABEL, T.StringType()),
                        T.StructField(SIZING_LABEL, T.StringType())])
GROUP_TYPE = T.StructType([T.StructField(COMPONENT_LABEL, T.StringType()), T.StructField(ROLE_LABEL, T.StringType()),
                           T.StructField(VMS_LABEL, T.ArrayType(VM_TYPE))])
SECTION_TYPE = T.StructType([T.StructField(SECTION_LABEL, T.StringType()),
                             T.StructField(GROUPS_LABEL, T.ArrayType(GROUP_TYPE))])
PASSPORT_DOC_TYPE = T.ArrayType(SECTION_TYPE)
SIZING_RECORD_TYPE = T.StructType([T.StructField(NAME_LABEL, T.StringType()), T.StructField(SIZING_LABEL, T.StringType()),
                                   T.StructField(IP_LABEL, T.StringType())])
SIZING_DOC_TYPE = T.ArrayType(SIZING_RECORD_TYPE)

def _document(body: Column, schema: T.ArrayType, bare_nan: bool) -> Column:
    """The parsed document, or null where ``body`` isn't one complete JSON array of objects.

    The body is read as the only element of an array that another field follows: text
    after the document, a second document or a missing bracket would break one of the two.
    """
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": str(bare_nan).lower()}
    whole = T.StructType([T.StructField("d", T.ArrayType(schema)), T.StructField("end", T.IntegerType())])
    parsed = F.from_json(F.concat(F.lit('{"d":['), body, F.lit('],"end":1}')), whole, options)

    def checked(p: Column) -> Column:
        document = F.get(p["d"], 0)
        return F.when((p["end"] == 1) & (F.size(p["d"]) == 1) & F.forall(document, lambda x: x.isNotNull()), document)

    # As an array's element it has a name in the lambda, so the text is parsed once.
    return F.get(F.transform(F.array(parsed), checked), 0)


def passport_document(body: str = "body") -> Column:
    return _document(F.col(body), PASSPORT_DOC_TYPE, bare_nan=False)


def sizing_document(body: str = "body") -> Column:
    """A parsed sizing document; bare NaN may stand for a missing value."""
    return _document(F.col(body), SIZING_DOC_TYPE, bare_nan=True)


def read_passport_json(docs: DataFrame) -> DataFrame:
    """One row per VM of every valid passport document, with section, group and VM positions."""
    s = docs.select("doc_id", "scope", "doc_idx", F.posexplode(passport_document()).alias("section_idx", "s"))
    g = s.select("doc_id", "scope", "doc_idx", "section_idx", F.coalesce(F.col("s")[SECTION_LABEL], F.lit("")).alias("section"),
                 F.posexplode(F.col("s")[GROUPS_LABEL]).alias("group_idx", "g"))
    v = g.select("doc_id", "scope", "doc_idx", "section_idx", "section", "group_idx",
                 F.coalesce(F.col("g")[COMPONENT_LABEL], F.lit("")).alias("component"),
                 F.coalesce(F.col("g")[ROLE_LABEL], F.lit("")).alias("role"),
                 F.posexplode(F.col("g")[VMS_LABEL]).alias("vm_idx", "v"))
    return v.select(
        "doc_id", "scope", "doc_idx", F.col("section_idx").cast("int"), "section", F.col("group_idx").cast("int"),
        "component", "role", F.col("vm_idx").cast("int"),
        F.coalesce(F.col("v")[NAME_LABEL], F.lit("")).alias("server_name"),
        F.coalesce(F.col("v")[IP_LABEL], F.lit("")).alias("ip"),
        F.coalesce(F.col("v")[SIZING_LABEL], F.lit("")).alias("sizing"),
    )


def _value(c: Column) -> Column:
    """A sizing JSON value as text: a bare NaN, which the reader gives in quotes, becomes null."""
    return F.when(c != '"NaN"', c)


def read_sizing_json(docs: DataFrame) -> DataFrame:
    """One row per record of every valid sizing document; row_idx is the array position from 1."""
    r = docs.select("doc_id", "scope", "doc_idx", F.posexplode(sizing_document()).alias("pos", "r"))
    return r.select(
        "doc_id", "scope", "doc_idx", (F.col("pos") + 1).cast("int").alias("row_idx"),
        _value(F.col("r")[NAME_LABEL]).alias("server_name"),
        _value(F.col("r")[SIZING_LABEL]).alias("sizing"),
        _value(F.col("r")[IP_LABEL]).alias("ip"),
    )


def json_document_errors(passport_docs: DataFrame, sizing_docs: DataFrame) -> DataFrame:
    """Documents that are no complete JSON array of objects, null bodies included."""
    def failed(docs: DataFrame, kind: str, document: Column) -> DataFrame:
        return docs.where(document.isNull()).select(F.lit(kind).alias("kind"), "doc_id", "scope", "doc_idx")

    return failed(passport_docs, "passport", passport_document()).unionByName(failed(sizing_docs, "sizing", sizing_document()))


def passport_document_json(nested: DataFrame, keys=("scope", "doc_idx")) -> DataFrame:
    """One labelled JSON document per passport from nested sections, with its numbers of sections and VMs.

    A row without ``section_idx`` stands for a passport that has no sections.
    """
    obj = F.struct(
        F.col("section").alias(SECTION_LABEL),
        F.transform("groups", lambda g: F.struct(
            g["component"].alias(COMPONENT_LABEL), g["role"].alias(ROLE_LABEL),
            F.transform(g["vms"], lambda v: F.struct(
                v["server_name"].alias(NAME_LABEL), v["ip"].alias(IP_LABEL), v["sizing"].alias(SIZING_LABEL),
            )).alias(VMS_LABEL),
        )).alias(GROUPS_LABEL),
    )
    return (
        nested.groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.when(F.col("section_idx").isNotNull(), F.struct("section_idx", obj.alias("obj"))))).alias("_s"),
             F.sum(F.aggregate("groups", F.lit(0), lambda n, g: n + F.size(g["vms"]))).alias("vms"))
        .select(*keys, F.size("_s").cast("bigint").alias("sections"), "vms",
                F.to_json(F.transform("_s", lambda x: x["obj"])).alias("body"))
    )


def sizing_document_json(conformed: DataFrame, keys=("scope", "doc_idx")) -> DataFrame:
    """One JSON array of records per sheet, nulls written as null, with its number of records."""
    rec = F.struct(F.col("server_name").alias(NAME_LABEL), F.col("sizing").alias(SIZING_LABEL), F.col("ip").alias(IP_LABEL))
    place = [c for c in ("row_idx", "row_id") if c in conformed.columns]
    return (
        conformed.groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct(*place, rec.alias("rec")))).alias("_r"))
        .select(*keys, F.size("_r").cast("bigint").alias("records"),
                F.to_json(F.transform("_r", lambda x: x["rec"]), {"ignoreNullFields": "false"}).alias("body"))
    )
