"""Comparison workbooks: one highlighted XLSX file for each system, for people to open.

Spark lays out and sorts the lines of all sheets; tasks only turn them into XML, line by
line, so a workbook of any length needs little memory. Files are written through
``pyarrow.fs``, which knows local, HDFS, S3, GCS and Azure addresses.
"""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from collections.abc import Iterator
from itertools import groupby
from xml.etree import ElementTree as ET
from xml.parsers import expat
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.profile import MATCHED, MISMATCH_COLOR, MISSING_IN_PASSPORT_COLOR, MISSING_IN_SIZING_COLOR, REPORT_BLOCK_TITLES, REPORT_COLUMN_LABELS
from ledgermatch.session import discard, materialize
from ledgermatch.sources.sinks import EXACT_CSV, READ_EXACT_CSV, storage_address
from ledgermatch.sources.workbookdecode import MAIN_NS, PKG_REL_NS, REL_NS

SHEET = "xl/worksheets/sheet1.xml"
BOLD = "bold"
# Styles of cells, by their position in the style sheet.
STYLES = (None, BOLD, *dict.fromkeys((MISMATCH_COLOR, MISSING_IN_PASSPORT_COLOR, MISSING_IN_SIZING_COLOR)))
WIDTHS, TITLE, HEADER, SERVER = range(4)
STYLE_NUMBERS = {style: number for number, style in enumerate(STYLES)}
LINES_AT_ONCE = 5_000
BYTES_AT_ONCE = 64 * 1024
# XML needs at most so many bytes for a byte of text, and for the markup of a line.
TEXT_BYTES, LINE_BYTES = 7, 500

_M = "{%s}" % MAIN_NS
# What XML can't hold or would change, and texts that look like an escaped character.
_UNSAFE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_MARKUP = re.compile(f"[&<>]|{_UNSAFE.pattern}")
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


def _file_name(scope: Column) -> Column:
    """A file name that any storage takes; a hash keeps similar names apart."""
    readable = F.left(F.regexp_replace(scope, r"[^\p{L}\p{N}._-]", "_"), F.lit(50))
    return F.concat(readable, F.lit("-"), F.lower(F.hex(F.xxhash64(scope))), F.lit(".xlsx"))


def _sheet_lines(report: DataFrame, scopes: DataFrame) -> DataFrame:
    """Every line of every workbook, with its block and the styles of its cells."""
    columns = [c for c, _ in REPORT_COLUMN_LABELS]
    wrong = {"passport_ip": F.col("ip_mismatch"), "passport_sizing": F.col("sizing_mismatch")}
    marked = F.array(*(F.when(wrong[c], F.lit(MISMATCH_COLOR)) if c in wrong else F.lit(None).cast("string") for c in columns))
    styles = F.when(F.col("status") == MATCHED, marked).otherwise(F.array_repeat("row_color", len(columns)))
    servers = report.select(_file_name(F.col("scope")).alias("file"), F.col("status_rank").alias("block"), F.lit(SERVER).alias("kind"), "server_key", F.array(*columns).alias("cells"), styles.alias("styles"))
    heads = []
    for block, title in enumerate(REPORT_BLOCK_TITLES):
        for kind, cells, style in ((TITLE, [title], BOLD), (HEADER, [label for _, label in REPORT_COLUMN_LABELS], None)):
            texts = [F.array(*map(F.lit, cells)), F.array_repeat(F.lit(style).cast("string"), len(cells))]
            heads.append(F.struct(F.lit(block).alias("block"), F.lit(kind).alias("kind"), F.lit("").alias("server_key"), texts[0].alias("cells"), texts[1].alias("styles")))
    return servers.unionByName(scopes.select(_file_name(F.col("scope")).alias("file"), F.explode(F.array(*heads)).alias("head")).select("file", "head.*"))


def write_comparison_workbooks(report: DataFrame, scopes: DataFrame, path: str) -> None:
    """Write one workbook for each of ``scopes`` (distinct ``scope``, never null) under ``path``.

    Its sheet has a block for matched servers, one for those missing in the passport and one
    for those missing in the sizing sheet, also where no server is in it. Differing cells and
    missing servers are coloured, titles bold, and columns as wide as their longest text plus two.

    Whatever an earlier run left at ``path`` is replaced by a CSV list of the workbooks; these
    are then written beside it, each under its name only once it is whole. Report rows of other
    scopes are left out. A file comes from one task. Nothing is cut, though spreadsheet
    programs show no more than 1,048,576 lines.
    """
    spark = report.sparkSession
    scopes = materialize(scopes.select("scope"), "workbook_scopes")
    books = scopes.select("scope", _file_name(F.col("scope")).alias("file"))
    books.write.mode("overwrite").options(**EXACT_CSV).option("header", True).csv(path)

    lines = materialize(_sheet_lines(report.join(scopes, "scope", "left_semi"), scopes), "workbook_lines")
    widest = [F.coalesce(F.max(F.length(F.get("cells", F.lit(i)))), F.lit(0)) + 2 for i in range(len(REPORT_COLUMN_LABELS))]
    size = F.sum(F.octet_length(F.array_join("cells", "")) * TEXT_BYTES + LINE_BYTES)
    first = lines.groupBy("file").agg(F.array(*widest, size).cast("array<string>").alias("cells")).select(
        "file", F.lit(-1).alias("block"), F.lit(WIDTHS).alias("kind"), F.lit("").alias("server_key"), "cells", F.lit(None).cast("array<string>").alias("styles"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = lines.unionByName(first).repartition(tasks, "file").sortWithinPartitions("file", "block", "kind", "server_key")
    dealt.mapInArrow(_book_writer(storage_address(spark, path)), "file string").write.format("noop").mode("overwrite").save()
    discard(lines, scopes)


def read_comparison_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """What the sheets of ``write_comparison_workbooks`` hold: a row for each line that isn't blank.

    Returns ``scope``, ``line`` (from 1), ``cells`` (their texts) and ``fills`` (their colours, or null).
    """
    books = spark.read.options(**READ_EXACT_CSV, pathGlobFilter="*.csv").schema("scope string, file string").csv(path)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return books.repartition(tasks, "file").mapInArrow(_book_reader(storage_address(spark, path)), "scope string, line int, cells array<string>, fills array<string>")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, LINES_AT_ONCE):
            # Lists of texts become Python objects much faster by way of NumPy than with to_pylist().
            part = batch.slice(at, LINES_AT_ONCE)
            columns = (column.to_numpy(zero_copy_only=False) for column in part.columns)
            yield from (dict(zip(part.schema.names, row, strict=True)) for row in zip(*columns, strict=True))


def _book_writer(address: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(address)
        for name, lines in groupby(_rows(batches), key=lambda line: line["file"]):
            unfinished = f"{folder}/_{uuid.uuid4().hex}"
            with fs.open_output_stream(unfinished) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
                _write_book(book, lines)
            fs.move(unfinished, f"{folder}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name]})

    return write


def _write_book(book: zipfile.ZipFile, lines: Iterator[dict]) -> None:
    """Write the parts of a workbook; the first of ``lines`` has the column widths and a bound of the sheet's size."""
    for part, xml in _fixed_parts().items():
        book.writestr(part, xml)
    *widths, size = next(lines)["cells"]
    with io.BufferedWriter(book.open(SHEET, "w", force_zip64=int(size) >= 2**31), BYTES_AT_ONCE) as sheet:
        columns = "".join(f'<col min="{i}" max="{i}" width="{w}" customWidth="1"/>' for i, w in enumerate(widths, 1))
        sheet.write(f'<worksheet xmlns="{MAIN_NS}"><cols>{columns}</cols><sheetData>'.encode())
        number = 0
        for line in lines:
            # A blank line comes before every block but the first.
            number += 2 if line["kind"] == TITLE and line["block"] else 1
            sheet.write(_row_xml(number, line["cells"], line["styles"]).encode())
        sheet.write(b"</sheetData></worksheet>")


def _xml_text(text: str) -> str:
    if not _MARKUP.search(text):
        return text
    return escape(_UNSAFE.sub(lambda m: f"_x{ord(m[0]):04X}_", text))


def _row_xml(number: int, cells: list[str], styles: list[str | None]) -> str:
    inner = "".join(
        f'<c r="{chr(65 + i)}{number}" s="{STYLE_NUMBERS[style]}" t="inlineStr"><is><t xml:space="preserve">{_xml_text(text)}</t></is></c>'
        for i, (text, style) in enumerate(zip(cells, styles, strict=True)))
    return f'<row r="{number}">{inner}</row>'


def _fixed_parts() -> dict[str, str]:
    """The parts that are alike in every workbook."""
    office, package = "application/vnd.openxmlformats-officedocument.spreadsheetml", "application/vnd.openxmlformats-package"
    colours = [s for s in STYLES if s not in (None, BOLD)]
    # Programs keep the first two fills for themselves.
    fills = '<fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>' + "".join(
        f'<fill><patternFill patternType="solid"><fgColor rgb="FF{c}"/></patternFill></fill>' for c in colours)
    formats = "".join(f'<xf numFmtId="0" borderId="0" xfId="0" fontId="{int(s == BOLD)}" fillId="{colours.index(s) + 2 if s in colours else 0}" applyFont="1" applyFill="1"/>' for s in STYLES)
    return {
        "[Content_Types].xml": f'<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"><Default Extension="rels" ContentType="{package}.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{office}.sheet.main+xml"/><Override PartName="/xl/styles.xml" ContentType="{office}.styles+xml"/>'
        f'<Override PartName="/{SHEET}" ContentType="{office}.worksheet+xml"/></Types>',
        "_rels/.rels": f'<Relationships xmlns="{PKG_REL_NS}"><Relationship Id="rId1" Type="{REL_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets><sheet name="Sheet" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PKG_REL_NS}"><Relationship Id="rId1" Type="{REL_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{REL_NS}/styles" Target="styles.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN_NS}"><fonts count="2"><font><sz val="11"/><name val="Calibri"/></font><font><b/><sz val="11"/><name val="Calibri"/></font></fonts>'
        f'<fills count="{len(colours) + 2}">{fills}</fills><borders count="1"><border/></borders><cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
        f'<cellXfs count="{len(STYLES)}">{formats}</cellXfs></styleSheet>',
    }


def _book_reader(address: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(address)
        for book in _rows(batches):
            with fs.open_input_file(f"{folder}/{book['file']}") as content, zipfile.ZipFile(content) as parts:
                for lines in _in_blocks(_read_lines(parts)):
                    number, cells, fills = zip(*lines, strict=True)
                    arrays = [pa.array([book["scope"]] * len(lines)), pa.array(number, pa.int32()), pa.array(cells, pa.list_(pa.string())), pa.array(fills, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays(arrays, ["scope", "line", "cells", "fills"])

    return read


def _in_blocks(lines: Iterator[tuple]) -> Iterator[list[tuple]]:
    for _, block in groupby(enumerate(lines), key=lambda numbered: numbered[0] // LINES_AT_ONCE):
        yield [line for _, line in block]


def _read_lines(parts: zipfile.ZipFile) -> Iterator[tuple[int, list[str], list[str | None]]]:
    """(row number, texts, fill colours) of each row of the sheet, without holding the whole sheet."""
    look = ET.fromstring(parts.read("xl/styles.xml"))
    colours = [fill.find(f"{_M}patternFill/{_M}fgColor") for fill in look.find(_M + "fills")]
    fills = [colours[int(form.get("fillId"))] for form in look.find(_M + "cellXfs")]
    fills = [None if colour is None else colour.get("rgb")[2:] for colour in fills]
    lines: list[tuple[int, list[str], list[str | None]]] = []

    def start(tag: str, attributes: dict[str, str]) -> None:
        if tag == "row":
            lines.append((int(attributes["r"]), [], []))
        elif tag == "c":
            lines[-1][1].append("")
            lines[-1][2].append(fills[int(attributes["s"])])

    def add_text(text: str) -> None:
        lines[-1][1][-1] += text

    parser = expat.ParserCreate()
    parser.buffer_text, parser.StartElementHandler, parser.CharacterDataHandler = True, start, add_text
    with parts.open(SHEET) as sheet:
        ended = False
        while not ended:
            block = sheet.read(BYTES_AT_ONCE)
            ended = not block
            parser.Parse(block, ended)
            # The last line may go on in the next block.
            whole = len(lines) if ended else max(len(lines) - 1, 0)
            for number, texts, colours in lines[:whole]:
                yield number, [_ESCAPED.sub(lambda m: chr(int(m[1], 16)), text) for text in texts], colours
            del lines[:whole]
