"""Packing of documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.llm.tokenizers import tokenizer_file, word_ids
from ledgermatch.session import work_dir
from ledgermatch.sources.tables import read_table

SEQUENCE_TOKENS = 2048
# The id that closes each document.
END_ID = 1


def pack(docs: DataFrame, tokenizer: bytes, length: int = SEQUENCE_TOKENS, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Concatenate all documents' tokens and cut the stream into sequences of ``length``.

    The first pass tokenizes and writes each task's documents with their offsets in that
    task; a prefix sum over the tasks' totals (one row a task) then gives every document
    its offset in the whole stream. The second pass cuts documents where a sequence ends,
    without moving them. Only the last sequence can be short.

    Returns a row per piece: ``id_col``, ``start`` (its document's tokens before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence. Each document ends with ``end_id``, so a null or
    empty text has one token; repeated rows are packed each, a null id stays null, an
    empty table gives no sequences, and other columns are ignored.
    """
    spark = docs.sparkSession
    end = np.array([end_id], "<u4").tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, at, part = word_ids(tokenizer), 0, TaskContext.get().partitionId()
        for batch in batches:
            ids = [words.encode(t.as_py() or "") + end for t in batch.column(1)]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            starts = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(sizes), pa.array(starts), pa.array([part] * len(ids), pa.int32())], [id_col, "ids", "doc_tokens", "part_start", "part"])

    chosen = docs.select(id_col, text_col)
    id_type = chosen.schema[id_col].dataType.simpleString()
    path = work_dir(spark, "token_ids")
    chosen.mapInArrow(tokenize, f"`{id_col}` {id_type}, ids binary, doc_tokens bigint, part_start bigint, part int").write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)

    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))

    begin = F.col("base") + F.col("part_start")
    first, last = F.floor(begin / length), F.floor((begin + F.col("doc_tokens") - 1) / length)

    def piece(sequence):
        start = F.greatest(sequence * length - begin, F.lit(0))
        size = F.least((sequence + 1) * length - begin, F.col("doc_tokens")) - start
        ids = F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int"))
        return F.struct(start.alias("start"), size.alias("length"), ids.alias("ids"), sequence.alias("sequence_id"), (begin + start - sequence * length).alias("offset"))

    # One row a task, so small at any size; without the hint the tokens would be shuffled to it.
    pieces = tokens.join(F.broadcast(bases), "part").select(id_col, "doc_tokens", F.inline(F.transform(F.sequence(first, last), piece)))
    return pieces.select(id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_name: str = "word_bpe_49k.json") -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece."""
    pieces = pack(read_table(spark, data_dir, "documents"), tokenizer_file(tokenizer_name))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
