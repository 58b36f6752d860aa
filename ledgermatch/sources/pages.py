"""Passport pages as Spark tables: decode once per page, then built-in expressions.

``decode_pages`` is the only Python step: one ``mapInArrow`` pass that turns each page
into its sections (title, table flags, header cells, span-expanded grid) and a page
error. Everything downstream (header binding, rows, fill down, grouping) is Spark
expressions over that output.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.text import normalize_header
from ledgermatch.profile import PASSPORT_ALIASES
from ledgermatch.sources import pagedecode

cloudpickle.register_pickle_by_value(pagedecode)

SECTION_TYPE = ("struct<section_idx:int,title:string,has_table:boolean,table_has_tr:boolean,"
                "header_cells:array<string>,grid:array<array<string>>>")
DECODED_SCHEMA = f"page_id bigint, scope string, doc_idx int, error string, sections array<{SECTION_TYPE}>"

# Pages taken from an Arrow batch at a time, and put into one; pages are whole documents, so these stay few.
PAGES_PER_BATCH = 64


def _arrow_schema():
    import pyarrow as pa
    section = pa.struct([
        ("section_idx", pa.int32()), ("title", pa.string()), ("has_table", pa.bool_()), ("table_has_tr", pa.bool_()),
        ("header_cells", pa.list_(pa.string())), ("grid", pa.list_(pa.list_(pa.string()))),
    ])
    return pa.schema([("page_id", pa.int64()), ("scope", pa.string()), ("doc_idx", pa.int32()),
                      ("error", pa.string()), ("sections", pa.list_(section))])


def decode_pages(pages: DataFrame, section_tag: str = pagedecode.SECTION_TAG,
                 section_class: str = pagedecode.SECTION_CLASS, title_tag: str = pagedecode.TITLE_TAG,
                 max_colspan: int = pagedecode.MAX_COLSPAN, table_rows: int | None = None) -> DataFrame:
    """One row per page: its error (or null) and its sections in document order.

    ``table_rows`` says how many rows of each table to expand, from the header on; all by
    default. Titles, errors and headers as written need none.
    """
    decode = pagedecode.decode_page
    schema = _arrow_schema()

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_PER_BATCH):
                out = []
                for page in zip(*(column.to_pylist() for column in batch.slice(at, PAGES_PER_BATCH).columns)):
                    error, sections = decode(page[3], section_tag, section_class, title_tag, max_colspan, table_rows)
                    out.append({"page_id": page[0], "scope": page[1], "doc_idx": page[2], "error": error, "sections": sections})
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    return pages.select("page_id", "scope", "doc_idx", "html").mapInArrow(run, DECODED_SCHEMA)


def page_sections(decoded: DataFrame) -> DataFrame:
    """One row per section of every page, with the page's error."""
    return decoded.select("page_id", "scope", "doc_idx", "error", F.explode("sections").alias("s")).select(
        "page_id", "scope", "doc_idx", "error", "s.*")


def extract_sections(decoded: DataFrame) -> DataFrame:
    return page_sections(decoded).select(
        "page_id", "scope", "doc_idx", "section_idx", "title", "has_table",
        (F.col("title").isNotNull() & (F.col("title") != "")).alias("kept"))


def page_section_summary(decoded: DataFrame) -> DataFrame:
    """Per readable page: sections, titled, titled without table, titled with an empty table."""
    def titled(s):
        return s["title"].isNotNull() & (s["title"] != "")

    def count(pred):
        return F.size(F.filter("sections", pred)).cast("bigint")

    return decoded.where(F.col("error").isNull() | (F.col("error") != "unreadable")).select(
        "page_id", "scope", "doc_idx",
        F.size("sections").cast("bigint").alias("sections"),
        count(titled).alias("titled"),
        count(lambda s: titled(s) & ~s["has_table"]).alias("no_table"),
        count(lambda s: titled(s) & s["has_table"] & ~s["table_has_tr"]).alias("empty_table"),
    )


def extraction_errors(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNotNull()).select("page_id", "scope", "doc_idx", "error")


def rightmost_position(headers: Column, name: str) -> Column:
    """0-based position of the rightmost element equal to ``name``; null when absent."""
    p = F.array_position(F.reverse(headers), F.lit(name))
    return F.when(p > 0, F.size(headers) - p).cast("int")


def first_present(headers: Column, aliases) -> Column:
    return F.coalesce(*[rightmost_position(headers, a) for a in aliases]) if aliases else F.lit(None).cast("int")


def table_sections(decoded: DataFrame) -> DataFrame:
    """Titled sections holding a table, of pages without an error, with normalized headers."""
    s = page_sections(decoded).where(F.col("error").isNull() & (F.col("title") != "") & F.col("has_table"))
    return s.withColumn("_h", F.transform(F.coalesce(F.get(F.col("grid"), 0), F.array().cast("array<string>")),
                                          lambda x: normalize_header(x)))


def header_bindings(decoded: DataFrame, aliases=None) -> DataFrame:
    """Per titled table section: position of each field's column after alias priority."""
    aliases = aliases or PASSPORT_ALIASES
    t = table_sections(decoded)
    return t.select(
        "page_id", "section_idx",
        *[first_present(F.col("_h"), aliases.get(f, ())).alias(f"{f if f != 'server_name' else 'name'}_pos")
          for f in ("server_name", "ip", "sizing", "component", "role")],
    )


def header_alias_usage(decoded: DataFrame, aliases=None) -> DataFrame:
    """Raw header texts with their normalized form, recognised field and section count."""
    aliases = aliases or PASSPORT_ALIASES
    lookup = F.create_map(*[x for f, al in aliases.items() for a in al for x in (F.lit(a), F.lit(f))])
    cells = (
        page_sections(decoded)
        .where(F.col("error").isNull() & (F.col("title") != "") & F.col("has_table"))
        .select("page_id", "section_idx", F.explode("header_cells").alias("raw_header"))
        .dropDuplicates(["page_id", "section_idx", "raw_header"])
    )
    return (
        cells.groupBy("raw_header").agg(F.count(F.lit(1)).alias("sections"))
        .withColumn("normalized", normalize_header("raw_header"))
        .withColumn("field", F.try_element_at(lookup, F.col("normalized")))
        .select("raw_header", "normalized", "field", "sections")
    )


def grid_rows(decoded: DataFrame) -> DataFrame:
    """Every expanded table row of titled sections on pages without an error (row 0 is the header)."""
    t = page_sections(decoded).where(F.col("error").isNull() & (F.col("title") != "") & F.col("has_table"))
    return t.select("page_id", "scope", "doc_idx", "section_idx", F.col("title").alias("section"),
                    F.posexplode("grid").alias("row_idx", "cells"))


def kept_rows(decoded: DataFrame, aliases=None) -> DataFrame:
    """Table rows of every kept section as passport rows (before fill down).

    Kept are titled sections that hold no table or one with rows. A kept section without
    data rows gives one row without ``row_idx``, and a page without kept sections one without
    ``section_idx``, so that both can still be told from pages that failed, which give none.

    The name comes from the first name alias present in the header, and a row too
    short for that column has no name; IP and sizing take the first alias present and
    within the row, else ''. Component and role cells feed the fill down ('' keeps
    the label above).
    """
    aliases = aliases or PASSPORT_ALIASES
    kept = F.filter("sections", lambda s: F.coalesce(s["title"] != "", F.lit(False)) & (~s["has_table"] | (F.size(s["grid"]) > 0)))
    sections = decoded.where("error is null").select("page_id", "scope", "doc_idx", F.explode_outer(kept).alias("s")).select(
        "page_id", "scope", "doc_idx", "s.section_idx", F.col("s.title").alias("section"), F.col("s.grid").alias("grid"),
        F.transform(F.get(F.col("s.grid"), 0), lambda x: normalize_header(x)).alias("_h"))
    bound = sections.select(
        "page_id", "scope", "doc_idx", "section_idx", "section", F.slice("grid", 2, F.greatest(F.size("grid"), F.lit(1))).alias("grid"),
        *[first_present(F.col("_h"), aliases.get(f, ())).alias(f"_{f}") for f in ("server_name", "component", "role")],
        *[F.array(*[rightmost_position(F.col("_h"), a) for a in aliases.get(f, ())]).alias(f"_{f}")
          for f in ("ip", "sizing")],
    )
    rows = bound.select("*", F.posexplode_outer("grid").alias("row_idx", "cells"))

    def cell(idx):
        return F.get(F.col("cells"), idx)

    def first_within(arr):
        within = F.filter(F.transform(F.col(arr), lambda i: F.get(F.col("cells"), i)), lambda v: v.isNotNull())
        return F.coalesce(F.get(within, 0), F.lit(""))

    return rows.select(
        "page_id", "scope", "doc_idx", "section_idx", "section", (F.col("row_idx") + 1).cast("int").alias("row_idx"),
        F.coalesce(cell(F.col("_component")), F.lit("")).alias("component"),
        F.coalesce(cell(F.col("_role")), F.lit("")).alias("role"),
        F.coalesce(cell(F.col("_server_name")), F.lit("")).alias("server_name"),
        first_within("_ip").alias("ip"),
        first_within("_sizing").alias("sizing"),
    )


def passport_rows_from_pages(decoded: DataFrame, aliases=None) -> DataFrame:
    """The data rows of ``kept_rows``."""
    return kept_rows(decoded, aliases).where("row_idx is not null")
