"""Removal of word passages that occur earlier in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.llm.words import Words, scrambled, split_words, text_blocks
from ledgermatch.sources.tables import read_table

PASSAGE_WORDS = 20


def window_anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``size`` words and the anchor of each; all anchors and where they are.

    A window's anchor is the block of half its length with the smallest hash, so equal
    windows have equal anchors, and neighbouring ones mostly share theirs: about every
    sixth block is one. Returns the windows' first words, the hashes of their anchors, the
    anchors' own first words and hashes.
    """
    block = size // 2
    at, hashes = words.windows(block)
    blocks = np.full(len(words.hashes) + size, np.iinfo(np.uint64).max, np.uint64)
    blocks[at] = hashes
    windows, _ = words.windows(size)
    inner = size - block + 1
    anchor = np.zeros(len(words.hashes) + 1, np.uint64)
    anchor[windows] = np.min([blocks[windows + j] for j in range(inner)], 0) if len(windows) else 0
    # A block is an anchor if it is as small as the smallest block of any window around it.
    around = np.append(np.zeros(inner - 1, np.uint64), anchor[:-1])
    largest = np.max([around[j : j + len(words.hashes)] for j in range(inner)], 0)
    chosen = np.flatnonzero((largest == blocks[: len(largest)]) & (largest > 0))
    return windows, anchor[windows], chosen, blocks[chosen]


def drop_repeated_passages(docs: DataFrame, size: int = PASSAGE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that lies in a passage of ``size`` words which also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one; passages are
    judged on the texts as they came. First, anchors that occur once only are dropped, and
    with them nearly all text that nothing repeats. Windows around the others are compared
    by their hashes, and those after the first of their kind give the words to remove.

    Returns for each row ``id_col``, ``text_col`` (the kept words, joined by a space),
    ``n_words`` and ``n_removed``. Words are separated by ASCII white space. Null texts
    have no words; texts without an id are neither compared nor changed; repeated rows
    count as one document; other columns are ignored.
    """
    docs = docs.select(id_col, text_col)
    id_type = docs.schema[id_col].dataType.simpleString()

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            words = split_words(texts)
            _, _, at, hashes = window_anchors(words, size)
            text = words.text_of()[at]
            order = np.lexsort((hashes, text))
            text, hashes = text[order], hashes[order]
            first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)])
            times = np.diff(first, append=len(text))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)), part.column(0).take(pa.array(text[first])), pa.array(times, pa.int32())], ["anchor", "id", "times"])

    # Both joins below deal the same rows by id, so the texts are shuffled once.
    named, unnamed = docs.where(F.col(id_col).isNotNull()), docs.where(F.col(id_col).isNull())
    found = named.mapInArrow(anchors, f"anchor bigint, id {id_type}, times int")
    repeated = found.withColumn("every", F.sum("times").over(Window.partitionBy("anchor"))).where("every > 1")
    of_doc = repeated.groupBy("id").agg(F.collect_set("anchor").alias("anchors"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            words = split_words(texts)
            at, anchor, _, _ = window_anchors(words, size)
            _, hashes = words.windows(size)
            text = words.text_of()[at]
            known = part.column(2)
            shared = np.zeros(len(at), bool)
            for i, (a, b) in enumerate(zip(*(np.searchsorted(text, np.arange(len(texts)), side=s) for s in ("left", "right")), strict=True)):
                shared[a:b] = np.isin(anchor[a:b], known[i].values.to_numpy().view(np.uint64))
            at, hashes, text = at[shared], hashes[shared], text[shared]
            start = at - words.offsets[text]
            # What comes again in these very texts is settled here, so a passage that is
            # everywhere reaches the task that compares its windows once a block only.
            # Repeated rows have equal ranks: a window is no later than itself in another copy.
            _, rank = np.unique(part.column(0).to_numpy(zero_copy_only=False), return_inverse=True)
            order = np.lexsort((start, rank[text], hashes))
            _, first, kind = np.unique(hashes[order], return_index=True, return_inverse=True)
            earliest = order[first[kind]]
            later = np.zeros(len(at), bool)
            later[order] = (rank[text[order]] != rank[text[earliest]]) | (start[order] != start[earliest])
            key = np.where(later, scrambled(hashes + start.astype(np.uint64) * np.uint64(7919) + rank[text].astype(np.uint64)), hashes)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), part.column(0).take(pa.array(text)), pa.array(start, pa.int32()), pa.array(later)], ["window", "id", "start", "later"])

    near = named.join(of_doc, named[id_col] == of_doc["id"]).select(id_col, text_col, "anchors")
    compared = near.mapInArrow(windows, f"window bigint, id {id_type}, start int, later boolean")
    first = Window.partitionBy("window", "later").orderBy("id", "start")
    again = compared.withColumn("place", F.rank().over(first)).where("later or place > 1")
    removed = again.groupBy("id").agg(F.collect_set("start").alias("starts"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            kept, n, gone = [], [], []
            for text, starts in zip(texts, part.column(2), strict=True):
                words = (text or "").encode().split()
                n.append(len(words))
                if starts.is_valid:
                    covered = np.zeros(len(words) + 1, int)
                    begins = starts.values.to_numpy()
                    covered[begins] += 1
                    np.add.at(covered, begins + size, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(covered)[:-1] == 0)]
                gone.append(n[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(kept, pa.string()), pa.array(n, pa.int64()), pa.array(gone, pa.int64())], [id_col, text_col, "n_words", "n_removed"])

    marked = named.join(removed, named[id_col] == removed["id"], "left").select(id_col, text_col, "starts")
    marked = marked.unionByName(unnamed.withColumn("starts", F.lit(None).cast("array<int>")))
    return marked.mapInArrow(keep, f"`{id_col}` {id_type}, `{text_col}` string, n_words bigint, n_removed bigint")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is new, with a checksum of the words that stay."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
