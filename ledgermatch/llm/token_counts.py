"""Token counts of documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgermatch.llm.tokenizers import PieceCounts, tokenizer_file
from ledgermatch.sources.tables import read_table

# Documents over this many tokens don't fit the training context.
CONTEXT_TOKENS = 4096
# Texts that are split into words at a time.
TEXTS_AT_ONCE = 256


def count_tokens(docs: DataFrame, model: bytes, limit: int = CONTEXT_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count every text's tokens with a sentencepiece model, given as its file's content.

    Each task counts the pieces of a distinct pre-token once, joins these counts to the
    pre-tokens of its documents and sums them, so token ids of documents never exist and
    nothing is shuffled. Returns ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` for each row; a null text counts as an empty one (0 tokens), a null id
    stays null, repeated rows are counted each, and other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounts(model)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [t or "" for t in part.column(1).to_pylist()]
                tokens = counter.count(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                    [id_col, "n_bytes", "n_tokens", "over_limit"],
                )

    chosen = docs.select(id_col, text_col)
    id_type = chosen.schema[id_col].dataType.simpleString()
    return chosen.mapInArrow(count, f"`{id_col}` {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str = "piece_bpe_32k.model") -> DataFrame:
    """Tokens of every document, to budget a training run and find texts beyond the context."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(model_file))
