"""Finding benchmark passages in training documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.words import PUNCTUATION, Words, split_words, text_blocks
from ledgermatch.session import materialize
from ledgermatch.sources.tables import read_table

WINDOW_WORDS = 10
# Benchmark windows that are sent to the tasks at once (about 100 bytes each); a larger
# benchmark is matched in several passes over the documents.
WINDOWS_AT_ONCE = 500_000
# Places where a rare word is met that are compared with the benchmark at a time.
PAIRS_AT_ONCE = 1_000_000


def benchmark_windows(benchmark: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """Distinct windows of ``size`` consecutive words with the items they occur in.

    A shorter item is one window; items without words have none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            words = split_words(texts, PUNCTUATION, lower=True)
            ids, windows = [], []
            for item, a, b in zip(part.column(0).to_pylist(), words.offsets, words.offsets[1:], strict=False):
                own = words.hashes[a:b].view(np.int64)
                for i in range(max(1, b - a - size + 1) if b > a else 0):
                    ids.append(item)
                    windows.append(own[i : i + size])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(windows, pa.list_(pa.int64()))], ["item_id", "words"])

    items = benchmark.select(F.col(id_col).cast("string"), text_col).where(F.col(id_col).isNotNull())
    return items.mapInArrow(cut, "item_id string, words array<bigint>").groupBy("words").agg(F.collect_set("item_id").alias("items"))


def corpus_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word (sorted hashes) occurs in all texts of ``docs`` (id, text)."""
    wanted = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = wanted.value
        total, maybe = np.zeros(len(vocabulary), np.int64), _filter(vocabulary)
        for _, texts in text_blocks(batches):
            found = split_words(texts, PUNCTUATION, lower=True).hashes
            found = found[maybe[found >> _FILTER_SHIFT]]
            at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
            total += np.bincount(at[vocabulary[at] == found], minlength=len(vocabulary))
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["word", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    for word, n in docs.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    return counts


_FILTER_SHIFT = np.uint64(64 - 22)


def _filter(hashes: np.ndarray) -> np.ndarray:
    """A table of the hashes' first 22 bits, to pass over most other words with one lookup."""
    table = np.zeros(1 << 22, bool)
    table[hashes >> _FILTER_SHIFT] = True
    return table


class WindowIndex:
    """Benchmark windows by their rarest word.

    A text holds a window only if it holds that word, so nothing else is looked up; the
    word's place in the window says where the window would start, the text's bounds
    drop windows that don't fit, and the rest are compared word by word.
    """

    def __init__(self, windows: list[np.ndarray], items: list[list[str]], vocabulary: np.ndarray, counts: np.ndarray, size: int):
        self.sizes = np.array([len(w) for w in windows])
        self.words = np.zeros((len(windows), size), np.uint64)
        for row, w in zip(self.words, windows, strict=True):
            row[: len(w)] = w
        frequency = counts[np.minimum(np.searchsorted(vocabulary, self.words), len(vocabulary) - 1)]
        frequency[np.arange(size) >= self.sizes[:, None]] = np.iinfo(np.int64).max
        self.place = frequency.argmin(1)
        rarest = self.words[np.arange(len(windows)), self.place]
        order = np.argsort(rarest, kind="stable")
        self.rarest, self.place, self.sizes, self.words = rarest[order], self.place[order], self.sizes[order], self.words[order]
        self.items = [items[i] for i in order]

    def find(self, words: Words, maybe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: the first word of each, and its window."""
        at = np.flatnonzero(maybe[words.hashes >> _FILTER_SHIFT])
        low, high = (np.searchsorted(self.rarest, words.hashes[at], side=s) for s in ("left", "right"))
        at, low, n = at[high > low], low[high > low], (high - low)[high > low]
        end, text = words.offsets[1:], words.text_of()
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(n) // PAIRS_AT_ONCE)) + 1):
            window = np.repeat(low[part] - np.cumsum(n[part]) + n[part], n[part]) + np.arange(n[part].sum())
            rare = np.repeat(at[part], n[part])
            start = rare - self.place[window]
            inside = (start >= words.offsets[text[rare]]) & (start + self.sizes[window] <= end[text[rare]])
            start, window = start[inside], window[inside]
            for j in range(self.words.shape[1]):
                short = self.sizes[window] <= j
                same = short | (words.hashes[np.where(short, 0, start + j)] == self.words[window, j])
                start, window = start[same], window[same]
            found.append((start, window))
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """Find all words of documents that lie in a passage shared with a benchmark item.

    Words are runs of letters and digits (A-Z folded; every character beyond ASCII
    counts as a letter). A passage is ``size`` consecutive words of an item, or all
    words of a shorter one. Returns a row per document id: ``n_words``, ``n_hit`` (words
    in any occurrence) and ``items`` (ids of the items found, as sorted strings). Null
    or empty texts have no words; repeated ids count as one document with the hits and
    words of the largest; items with a null id are left out, an empty benchmark hits
    nothing, and other columns are ignored.
    """
    spark, docs = docs.sparkSession, docs.select(id_col, text_col)
    windows = materialize(benchmark_windows(benchmark, size, item_col, item_text_col), "benchmark_windows")
    passes = max(1, math.ceil(2 * windows.count() / at_once))
    id_type = docs.schema[id_col].dataType.simpleString()
    hits = []
    for k in range(passes):
        own = windows.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == k).collect()
        if not own:
            own_index = None
        else:
            keys = [np.array(r.words, np.int64).view(np.uint64) for r in own]
            vocabulary = np.unique(np.concatenate(keys))
            own_index = WindowIndex(keys, [r["items"] for r in own], vocabulary, corpus_frequencies(docs, vocabulary), size)
        hits.append(docs.mapInArrow(_matcher(spark.sparkContext.broadcast(own_index), id_col), f"`{id_col}` {id_type}, n_words bigint, hit array<int>, items array<string>"))
    every = hits[0]
    for more in hits[1:]:
        every = every.unionByName(more)
    found = every.groupBy(id_col).agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hit")).alias("hit"), F.flatten(F.collect_list("items")).alias("items"))
    return found.select(id_col, "n_words", F.size(F.array_distinct("hit")).cast("long").alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"))


def _matcher(index, id_col: str):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: WindowIndex | None = index.value
        maybe = _filter(windows.rarest) if windows else None
        for part, texts in text_blocks(batches):
            words = split_words(texts, PUNCTUATION, lower=True)
            hit, items = [[] for _ in texts], [set() for _ in texts]
            if windows:
                starts, found = windows.find(words, maybe)
                text = words.text_of()
                covered = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(covered, starts, 1)
                np.add.at(covered, starts + windows.sizes[found], -1)
                at = np.flatnonzero(np.cumsum(covered)[:-1])
                for i in np.unique(text[at]):
                    hit[i] = at[text[at] == i] - words.offsets[i]
                for i, w in np.unique(np.stack([text[starts], found]), axis=1).T:
                    items[i].update(windows.items[w])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(words.offsets)), pa.array(hit, pa.list_(pa.int32())), pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                [id_col, "n_words", "hit", "items"],
            )

    return match


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that benchmark items share, so that evaluations stay fair."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
