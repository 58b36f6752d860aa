"""Near-duplicate documents by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.llm.graph import connected_groups
from ledgermatch.llm.words import scrambled, split_words, text_blocks
from ledgermatch.session import materialize
from ledgermatch.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# Shingles that one search holds in memory; larger groups are searched block against block.
SEARCH_SHINGLES = 1_000_000
# Inverted lists longer than this are probed for candidates rather than merged.
LONG_LIST = 16

# Size of the table that is sent to all tasks to find the documents to search (a byte each).
FILTER_BITS = 1 << 24


def least_overlap(n, percent: int):
    """Shingles that a set of ``n`` shares with any set it links with, at least."""
    return -(-n * percent // 100)


def shingle_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, one text after another, and where each text's begin.

    A text of fewer words has all of them as its one shingle, one without words has none.
    """
    words = split_words(texts, lower=True)
    at, shingles = words.windows(size)
    text = words.text_of()[at]
    lengths = np.diff(words.offsets)
    for few in range(1, size):
        short = np.flatnonzero(lengths == few)
        first = words.offsets[short]
        whole = sum((words.hashes[first + j] * np.uint64(2 * j + 3) for j in range(few)), np.full(len(short), few, np.uint64))
        text, shingles = np.append(text, short), np.append(shingles, scrambled(whole))
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _signatures(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each whole set; 0 for an empty one."""
    sums = np.append(np.uint64(0), np.cumsum(scrambled(sets ^ np.uint64(0x5E7)), dtype=np.uint64))[offsets]
    return np.where(np.diff(offsets) > 0, scrambled(np.diff(sums) + np.diff(offsets).astype(np.uint64)), np.uint64(0))


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT, id_col: str = "doc_id", text_col: str = "text", search_shingles: int = SEARCH_SHINGLES) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Two documents link when their intersection is at least ``percent`` % of their union.
    Equal sets count as one class. Classes come together for a search when the rarest
    shingles of a part of each, chosen by hash and long enough that linked classes must
    agree in it, have one in common; so passages that many documents share join nothing.
    In each group a T-occurrence search finds all links.

    Returns for each row ``id_col``, ``n_shingles``, ``component_id`` (the smallest id of
    the group, its own if alone) and ``n_links`` (other classes it links with). Null and
    empty texts have no shingles and no links; repeated rows are in one group and each
    returned; a null id stays null where no other id is in the group; other columns are ignored.
    """
    docs = docs.select(id_col, text_col)
    id_type = docs.schema[id_col].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            sets, offsets = shingle_sets(texts, size)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(offsets)), pa.array(_signatures(sets, offsets).view(np.int64))], [id_col, "n_shingles", "class"])

    members = materialize(docs.mapInArrow(describe, f"`{id_col}` {id_type}, n_shingles bigint, class bigint"), "shingle_classes")
    classes = members.where("n_shingles > 0").groupBy("class").agg(F.min(id_col).alias("first"), F.first("n_shingles").alias("n"))

    near = _candidate_groups(docs, classes, size, percent)
    links = materialize(_links(docs, classes, near, size, percent, search_shingles, id_col), "similar_classes")
    groups = connected_groups(links.select("a", "b"))
    found = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").select("class", "first", F.coalesce("group", "class").alias("group"))
    smallest = found.groupBy("group").agg(F.min("first").alias("component_id"))
    counts = links.groupBy(F.col("a").alias("class")).agg(F.sum("n_links").alias("n_links"))
    by_class = found.join(smallest, "group").join(counts, "class", "left").select("class", "component_id", "n_links")
    return members.join(by_class, "class", "left").select(id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _candidate_groups(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Put classes that may be linked into groups (``class``, ``near``).

    Sets of n and overlap T agree in at least s of their first n - T + s shingles in any
    common order; here by hash, with s a sixth of n. Of those parts in turn, all but the
    s - 1 most frequent shingles must hold a common one.
    """

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches):
            sets, offsets = shingle_sets(texts, size)
            n = np.diff(offsets)
            place = np.arange(len(sets)) - np.repeat(offsets[:-1], n)
            chosen = place < np.repeat(n - least_overlap(n, percent) + _spare(n), n)
            of = np.repeat(_signatures(sets, offsets), n)[chosen]
            yield pa.RecordBatch.from_arrays([pa.array(sets[chosen].view(np.int64)), pa.array(of.view(np.int64))], ["shingle", "class"])

    # Dealt by shingle once; copies of a set then fall together before its frequency is counted.
    postings = docs.mapInArrow(prefixes, "shingle bigint, class bigint").repartition("shingle").dropDuplicates(["shingle", "class"])
    shared = postings.withColumn("frequency", F.count("*").over(Window.partitionBy("shingle"))).where("frequency > 1")
    of_class = Window.partitionBy("class")
    n = F.col("n")
    part = n - F.ceil(n * percent / 100) + F.greatest(F.floor(n / 6), F.lit(1))
    # What it agrees in with the smallest set that it can link with.
    spare = F.greatest(F.floor(F.floor(n * percent / 100) / 6), F.lit(1))
    ranked = shared.join(classes.select("class", "n"), "class").withColumn("unshared", part - F.count("*").over(of_class))
    ranked = ranked.withColumn("rank", F.row_number().over(of_class.orderBy("frequency", "shingle")) + F.col("unshared"))
    rare = materialize(ranked.where(F.col("rank") <= part - spare + 1).select("shingle", "class"), "rare_shingles")
    leaders = rare.groupBy("shingle").agg(F.min("class").alias("leader"), F.max("class").alias("last")).where("leader < last")
    groups = connected_groups(rare.join(leaders, "shingle").select(F.col("class").alias("a"), F.col("leader").alias("b")))
    return groups.select(F.col("node").alias("class"), F.col("group").alias("near")).unionByName(groups.select(F.col("group").alias("class"), F.col("group").alias("near")).distinct())


def _spare(n: np.ndarray) -> np.ndarray:
    return np.maximum(n // 6, 1)


def _filter_bit(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(FILTER_BITS))


def _id_filter(near: DataFrame) -> Broadcast:
    """A table of fixed size that says for an id's hash whether the id may be in ``near``.

    Most documents resemble no other one; with this, their texts needn't be shuffled to find that out.
    """
    bits = near.select(_filter_bit("first").alias("bit")).groupBy(F.floor(F.col("bit") / 32768).alias("page")).agg(F.bitmap_construct_agg(F.col("bit") % 32768).alias("bits"))
    table = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for page, content in bits.collect():
        table[page] = np.frombuffer(content, np.uint8)
    return near.sparkSession.sparkContext.broadcast(np.unpackbits(table.ravel(), bitorder="little").astype(bool))


def _links(docs: DataFrame, classes: DataFrame, near: DataFrame, size: int, percent: int, search_shingles: int, id_col: str) -> DataFrame:
    """Search each group for links: (a, b, n_links), b one class of a chain that connects what is linked."""
    near = materialize(near.join(classes, "class"), "near_classes")
    volumes = near.groupBy("near").agg(F.sum("n").alias("volume"))
    total = volumes.agg(F.sum("volume")).first()[0] or 0
    # Small groups share a search, large ones are cut into blocks that meet two by two.
    blocks = F.ceil(F.col("volume") / search_shingles).cast("int")
    searches = near.join(volumes, "near").select(
        "class", F.col("first").alias(id_col), blocks.alias("blocks"),
        F.when(blocks > 1, F.col("near")).otherwise(F.pmod(F.xxhash64("near"), F.lit(total // search_shingles + 1))).alias("search"),
        F.pmod(F.xxhash64("class"), blocks).cast("int").alias("block"),
    )
    wanted = _id_filter(near)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_wanted = wanted.value
        for batch in batches:
            for part, texts in text_blocks([batch.filter(pa.array(is_wanted[batch.column(2).to_numpy()]))]):
                shingles, offsets = shingle_sets(texts, size)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(_signatures(shingles, offsets).view(np.int64)), lists], [id_col, "class", "shingles"])

    id_type = docs.schema[id_col].dataType.simpleString()
    chosen = docs.withColumn("bit", _filter_bit(id_col)).mapInArrow(sets, f"`{id_col}` {id_type}, class bigint, shingles array<bigint>")
    first = searches.withColumnRenamed("class", "of").withColumnRenamed(id_col, "first")
    found = chosen.join(first, (F.col("class") == F.col("of")) & chosen[id_col].eqNullSafe(first["first"])).drop("of", "first")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = found.withColumn("other", other).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates("class")
        across = cell["low"].iloc[0] != cell["high"].iloc[0]
        a, b, n = linked_sets([np.asarray(x).view(np.uint64) for x in cell["shingles"]], percent, cell["block"].to_numpy() if across else None)
        of = cell["class"].to_numpy()
        return pd.DataFrame({"a": of[a], "b": of[b], "n_links": n})

    return cells.groupBy("search", "blocks", "low", "high").applyInPandas(search, "a bigint, b bigint, n_links bigint")


def linked_sets(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """T-occurrence search of every set among the others: who is linked, with whom to connect it, its number of links.

    For each set, the lists of sets that hold its shingles are divided: the longest, fewer
    than the overlap T it needs, are set aside; the others are merged, and what occurs in
    them often enough to reach T is looked up in the long lists by binary search. With
    ``side``, only sets of different sides are compared. Each set is connected with the
    leader of what its links have joined so far, so a group of n has n - 1 connections.
    """
    sizes = np.array([len(s) for s in sets])
    owner, shingles = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    owners = owner[order]  # ascending in each list
    _, which, lengths = np.unique(shingles, return_inverse=True, return_counts=True)
    begins, offsets = np.cumsum(lengths) - lengths, np.append(0, np.cumsum(sizes))
    leader, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    needed = least_overlap(sizes, percent)

    def lead(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    for i in range(len(sets)):
        lists = which[offsets[i] : offsets[i + 1]]
        lists = lists[lengths[lists] > 1]
        if len(lists) < needed[i]:
            continue
        lists = lists[np.argsort(lengths[lists])]
        aside = min(int(needed[i]) - 1, int((lengths[lists] > LONG_LIST).sum()))
        short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
        merged = np.concatenate([owners[begins[x] : begins[x] + lengths[x]] for x in short])
        met, times = np.unique(merged[merged > i], return_counts=True)
        fits = (times >= needed[i] - aside) & (sizes[met] * 100 >= sizes[i] * percent) & (sizes[i] * 100 >= sizes[met] * percent)
        if side is not None:
            fits &= side[met] != side[i]
        met, times = met[fits], times[fits]
        for k, x in enumerate(long):
            if not len(met):
                break
            held = owners[begins[x] : begins[x] + lengths[x]]
            times = times + (held[np.minimum(np.searchsorted(held, met), len(held) - 1)] == met)
            hopeful = times + (aside - k - 1) >= needed[i]
            met, times = met[hopeful], times[hopeful]
        met = met[times * 100 >= percent * (sizes[i] + sizes[met] - times)]
        links[i] += len(met)
        links[met] += 1
        for j in met:
            a, b = sorted((lead(i), lead(j)))
            leader[b] = a
    linked = np.flatnonzero(links)
    return linked, np.array([lead(i) for i in linked], np.int64), links[linked]


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, so that a corpus keeps one of each."""
    return similar_documents(read_table(spark, data_dir, "documents"))
