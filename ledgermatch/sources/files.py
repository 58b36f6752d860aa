"""Documents stored as files: read them into the tables the decoders and readers take.

Files are read whole with the ``binaryFile`` source (one row per file, path and
modification time included). Text documents must be valid UTF-8; a file that is not
keeps a null body, which the page decoder reports as unreadable. The scope is taken
from the path with a regex group, and ``doc_idx`` is the rank of the path among the
scope's files. The rank is computed on the paths alone (the ``binaryFile`` source skips
file contents when they are not selected) with a range-partitioned numbering, so a scope
holding most of the files is still spread over many tasks.

``decode_html_files`` and ``decode_workbook_files`` give decoded documents their ``doc_idx``
after decoding, so file contents are only ever read by the task that decodes them. The
``read_*`` functions return contents with their ``doc_idx``, for which both must meet in a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators.ranking import dense_position
from ledgermatch.sources.pages import decode_pages
from ledgermatch.sources.workbooks import decode_workbooks

# Default: the scope is the name of the folder holding the file.
SCOPE_FROM_PARENT = r"([^/]+)/[^/]+$"


def _scan(spark: SparkSession, paths, scope_pattern: str, glob: str | None) -> DataFrame:
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(paths if isinstance(paths, (list, tuple)) else [paths]) \
        .withColumn("scope", F.regexp_extract("path", scope_pattern, 1)).withColumn("doc_id", F.xxhash64("path"))


def _order(files: DataFrame) -> DataFrame:
    """The ``doc_idx`` of each file (``doc_id``), from its path alone."""
    ranked = dense_position(files.select("scope", "path", "doc_id").distinct(), ["scope"], ["path"], name="_pos")
    return ranked.select("doc_id", (F.col("_pos") - 1).cast("int").alias("doc_idx"))


def _files(spark: SparkSession, paths, scope_pattern: str, glob: str | None) -> DataFrame:
    files = _scan(spark, paths, scope_pattern, glob)
    return files.join(_order(files), "doc_id")


def _decoded(files: DataFrame, id_col: str, content: Column, decode) -> DataFrame:
    """Decode files where they are read, then give each document its ``doc_idx``."""
    documents = files.select(F.col("doc_id").alias(id_col), "scope", F.lit(None).cast("int").alias("doc_idx"), content)
    decoded = decode(documents)
    order = _order(files).withColumnRenamed("doc_id", id_col).withColumnRenamed("doc_idx", "_order")
    return decoded.join(order, id_col).withColumn("doc_idx", F.col("_order")).select(*decoded.columns)


def decode_html_files(spark: SparkSession, paths, scope_pattern: str = SCOPE_FROM_PARENT, glob: str | None = "*.html") -> DataFrame:
    """Decoded passport pages (see ``pages.decode_pages``) of HTML files."""
    return _decoded(_scan(spark, paths, scope_pattern, glob), "page_id", _text("content").alias("html"), decode_pages)


def decode_workbook_files(spark: SparkSession, paths, scope_pattern: str = SCOPE_FROM_PARENT, glob: str | None = "*.xlsx") -> DataFrame:
    """Decoded sizing workbooks (see ``workbooks.decode_workbooks``) of XLSX files."""
    return _decoded(_scan(spark, paths, scope_pattern, glob), "workbook_id", F.col("content"), decode_workbooks)


def _text(content) -> Column:
    s = F.col(content).cast("string")
    return F.when(F.is_valid_utf8(s), F.regexp_replace(s, "\r\n?", "\n"))


def read_html_files(spark: SparkSession, paths, scope_pattern: str = SCOPE_FROM_PARENT,
                    glob: str | None = "*.html") -> DataFrame:
    """Passport pages table: page_id, scope, doc_idx, path, fetched_at, html."""
    return _files(spark, paths, scope_pattern, glob).select(
        F.col("doc_id").alias("page_id"), "scope", "doc_idx", "path",
        F.col("modificationTime").alias("fetched_at"), _text("content").alias("html"))


def read_workbook_files(spark: SparkSession, paths, scope_pattern: str = SCOPE_FROM_PARENT,
                        glob: str | None = "*.xlsx") -> DataFrame:
    """Sizing workbooks table: workbook_id, scope, doc_idx, path, modified_at, content."""
    return _files(spark, paths, scope_pattern, glob).select(
        F.col("doc_id").alias("workbook_id"), "scope", "doc_idx", "path",
        F.col("modificationTime").alias("modified_at"), "content")


def read_json_files(spark: SparkSession, paths, scope_pattern: str = SCOPE_FROM_PARENT,
                    glob: str | None = "*.json") -> DataFrame:
    """JSON documents table: doc_id, scope, doc_idx, path, written_at, body (null if the file isn't valid UTF-8)."""
    return _files(spark, paths, scope_pattern, glob).select(
        "doc_id", "scope", "doc_idx", "path", F.col("modificationTime").alias("written_at"),
        _text("content").alias("body"))
