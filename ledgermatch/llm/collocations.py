"""Set phrases of each language: words that stand together far more often than by chance."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.llm.words import scrambled, split_words, text_blocks, word_bytes
from ledgermatch.session import materialize
from ledgermatch.sources.tables import read_table

MOST_WORDS = 5
LEAST_COUNT = 100
PHRASES_PER_LANGUAGE = 2000
# Phrases never reach over these.
BREAKS = ".,;:!?\n\x0b\x0c\r"
IN_WORD = word_bytes(" \t" + BREAKS)
_IS_BREAK = ~word_bytes(BREAKS)

# Size of the table that is sent to all tasks to tell which short phrases are frequent (in bits).
MARKS = 1 << 27
PAGE = 32768
# Phrases of up to so many words are counted by their hashes first, each size in a pass over the texts.
MARKED_WORDS = 3
# Hashes, and phrases, that a task holds before it passes some on.
HELD_HASHES = 4_000_000
HELD_PHRASES = 400_000
# A container of more phrases is split by their next word.
BURST = 4096
ROWS_AT_ONCE = 50_000
# Tasks that count phrases, for each core.
TASKS_PER_CORE = 2


class PhraseTrie:
    """Counts of phrases: hash containers under a shallow trie of words.

    Phrases that begin alike share a container, which holds what follows and its count.
    A container that grows too large bursts into one for each next word. When the trie
    holds too much, its largest subtrees leave it as sorted runs.
    """

    def __init__(self, most: int = HELD_PHRASES, burst: int = BURST):
        self.most, self.burst = most, burst
        self.root: dict[bytes, _Branch] = {}
        self.held = 0

    def add(self, phrase: bytes, count: int) -> None:
        """Count a phrase, its words with a space between; the first one names the subtree."""
        first, _, rest = phrase.partition(b" ")
        branch = self.root.get(first)
        if branch is None:
            branch = self.root[first] = _Branch()
        top = branch
        while branch.below is not None and rest:
            word, _, rest = rest.partition(b" ")
            branch = branch.below.setdefault(word, _Branch())
        before = branch.rest.get(rest)
        branch.rest[rest] = (before or 0) + count
        if before is None:
            top.held += 1
            self.held += 1
            if branch.below is None and len(branch.rest) > self.burst:
                branch.split()

    def spill(self, down_to: int = 0) -> Iterator[tuple[bytes, int]]:
        """Take the largest subtrees out until at most ``down_to`` phrases are left; each comes in order."""
        for word in sorted(self.root, key=lambda w: self.root[w].held, reverse=True):
            if self.held <= down_to:
                return
            branch = self.root.pop(word)
            self.held -= branch.held
            yield from branch.run(word)

    def is_full(self) -> bool:
        return self.held > self.most


class _Branch:
    __slots__ = ("below", "held", "rest")

    def __init__(self):
        self.rest: dict[bytes, int] = {}
        self.below: dict[bytes, _Branch] | None = None
        self.held = 0

    def split(self) -> None:
        self.below, phrases = {}, self.rest
        self.rest = {b"": phrases.pop(b"")} if b"" in phrases else {}
        for phrase, count in phrases.items():
            word, _, rest = phrase.partition(b" ")
            self.below.setdefault(word, _Branch()).rest[rest] = count

    def run(self, path: bytes) -> Iterator[tuple[bytes, int]]:
        for rest in sorted(self.rest):
            yield (path + b" " + rest if rest else path), self.rest[rest]
        for word in sorted(self.below or ()):
            yield from self.below[word].run(path + b" " + word)


class _Block:
    """Words of some texts with their languages, and the hashes of the phrases that they make."""

    def __init__(self, languages: list[str | None], texts: list[str | None], default: str):
        self.words = words = split_words(texts, IN_WORD, lower=True)
        self.names = sorted({x if x is not None else default for x in languages})
        of_text = np.array([self.names.index(x if x is not None else default) for x in languages], np.int64)
        self.language = of_text[words.text_of()]
        seeds = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in self.names]
        self.seed = np.array(seeds, np.uint64)[self.language]
        self.piece = np.cumsum(_IS_BREAK[np.frombuffer(words.data, np.uint8)])[words.starts]

    def hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all phrases of ``size`` words within a piece, and hashes of these with their language."""
        at, hashes = self.words.windows(size)
        whole = self.piece[at] == self.piece[at + size - 1]
        at = at[whole]
        return at, scrambled(hashes[whole] + self.seed[at])

    def candidates(self, table: np.ndarray | None, known: int, sizes: tuple[int, ...]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size, phrases that may be frequent: their first words and hashes.

        ``table`` marks the frequent phrases of up to ``known`` words. A longer one can only
        be frequent if all of its parts of that size are.
        """
        if known:
            at, hashes = self.hashes(known)
            begins = np.zeros(len(self.language) + 1, bool)
            begins[at[_is_marked(table, hashes)]] = True
        for size in sizes:
            at, hashes = self.hashes(size)
            if known:
                chosen = _is_marked(table, hashes) if size <= known else np.all([begins[at + i] for i in range(size - known + 1)], 0)
                at, hashes = at[chosen], hashes[chosen]
            yield size, at, hashes

    def phrase(self, at: int, size: int) -> bytes:
        return b" ".join(self.words.data[self.words.starts[at] : self.words.ends[at + size - 1]].lower().split())


def _is_marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(MARKS - 1)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _mark_frequent(texts: DataFrame, least: int, default: str, known: int, marks: Broadcast | None) -> Broadcast:
    """Mark phrases of ``known`` + 1 words that occur ``least`` times, in a table of fixed size, by their hashes.

    It never misses a frequent one. ``marks`` are those of shorter phrases; they stay.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def total() -> pa.RecordBatch:
            keys, counts = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(keys, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
            return pa.RecordBatch.from_arrays([pa.array(keys[order][first].view(np.int64)), pa.array(np.add.reduceat(counts[order], first))], ["key", "n"])

        for part, own in text_blocks(batches):
            block = _Block(part.column(0).to_pylist(), own, default)
            for _, _, hashes in block.candidates(marks and marks.value, known, (known + 1,)):
                if len(hashes):
                    held.append(np.unique(hashes, return_counts=True))
                    size += len(held[-1][0])
            if size > HELD_HASHES:
                yield total()
                held, size = [], 0
        if held:
            yield total()

    frequent = texts.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.pmod("key", F.lit(MARKS))
    pages = frequent.groupBy(F.floor(bit / PAGE).alias("page")).agg(F.bitmap_construct_agg(bit % PAGE).alias("bits")).toArrow()
    table = np.zeros((MARKS // PAGE, PAGE // 8), np.uint8) if marks is None else marks.value.reshape(-1, PAGE // 8).copy()
    for page, bits in zip(pages["page"].to_pylist(), pages["bits"].to_pylist(), strict=True):
        table[page] |= np.frombuffer(bits, np.uint8)
    return texts.sparkSession.sparkContext.broadcast(table.ravel())


def _phrase_runs(texts: DataFrame, marks: Broadcast, most_words: int, default: str, held: int) -> DataFrame:
    """What each task counts of the phrases that may be frequent: ``lang``, ``prefix`` (two words), ``rest`` and ``n``.

    Each task sends nearly every frequent phrase. So there are a few tasks for each core,
    however many partitions the texts have; what a task holds is bounded all the same.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # In the trie, a phrase starts with the number of its language.
        table, trie, numbers = marks.value, PhraseTrie(held), {}

        def runs(down_to: int) -> Iterator[pa.RecordBatch]:
            names, rows = list(numbers), []
            for path, n in trie.spill(down_to):
                number, _, phrase = path.partition(b"/")
                words = phrase.decode().split(" ", 2)
                rows.append((names[int(number)], " ".join(words[:2]), words[2] if len(words) > 2 else None, n))
                if len(rows) == ROWS_AT_ONCE:
                    yield _rows(rows)
                    rows = []
            if rows:
                yield _rows(rows)

        for part, own in text_blocks(batches):
            block = _Block(part.column(0).to_pylist(), own, default)
            begins = [b"%d/" % numbers.setdefault(name, len(numbers)) for name in block.names]
            for begin, n in zip(begins, np.bincount(block.language, minlength=len(begins)).tolist(), strict=True):
                trie.add(begin, n)
            for size, at, hashes in block.candidates(table, MARKED_WORDS, tuple(range(1, most_words + 1))):
                _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                places = at[first]
                for place, language, n in zip(places.tolist(), block.language[places].tolist(), counts.tolist(), strict=True):
                    trie.add(begins[language] + block.phrase(place, size), n)
            if trie.is_full():
                yield from runs(held // 2)
        yield from runs(0)

    few = texts.coalesce(TASKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism)
    return few.mapInArrow(count, "lang string, prefix string, rest string, n bigint")


def count_phrases(texts: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT, default: str = "und", held: int = HELD_PHRASES) -> DataFrame:
    """Count all phrases of ``texts`` (language, text) that occur ``least`` times in their language.

    Returns ``lang``, ``phrase`` and ``n``, with an empty phrase for the number of all words.
    """
    marks = None
    for known in range(MARKED_WORDS):
        marks = _mark_frequent(texts, least, default, known, marks)

    # Runs meet by the first two words of their phrases, so all that begins alike is merged in one place.
    runs = _phrase_runs(texts, marks, most_words, default, held).repartition("lang", "prefix")
    merged = runs.groupBy("lang", "prefix", "rest").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("prefix") == ""))
    return merged.select("lang", F.concat_ws(" ", "prefix", "rest").alias("phrase"), "n")


def _rows(rows: list[tuple[str, str, str | None, int]]) -> pa.RecordBatch:
    lang, prefix, rest, n = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(lang), pa.array(prefix), pa.array(rest, pa.string()), pa.array(n, pa.int64())], ["lang", "prefix", "rest", "n"])


def find_collocations(docs: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT, top: int = PHRASES_PER_LANGUAGE, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Find the set phrases of each language, 2 to ``most_words`` words long.

    A phrase of ``a`` occurrences is cut in two where it holds together least: its parts occur
    ``l`` and ``r`` times, and ``score`` is a thousand times its frequency over what chance
    would give among all ``n`` words (rounded down). Phrases of fewer than ``least``
    occurrences, and those that only occur as part of a longer one, are left out.

    Words are separated by spaces and tabs (A-Z folded), and no phrase reaches over
    punctuation or a line's end. Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``,
    ``r``, ``n`` and ``score`` of the ``top`` best in each language; ties go by ``a``, then by
    phrase. A null language is ``und``; null texts have no words; every row counts, repeated
    ones too; other columns are ignored.
    """
    counted = materialize(count_phrases(docs.select(lang_col, text_col), most_words, least), "phrase_counts")
    frequent = counted.where("phrase <> ''")
    words = F.split("phrase", " ")
    phrases = frequent.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    def joined(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    parts = phrases.select("lang", "phrase", "a", "words", cuts.alias("k")).select("lang", "phrase", "a", "k", joined(1, F.col("k")).alias("left"), joined(F.col("k") + 1, F.size("words")).alias("right"))
    parts = parts.join(frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    parts = parts.join(frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    parts = parts.join(counted.where("phrase = ''").select("lang", "n"), "lang")
    # Whole-number division of decimals, since the products may pass 64 bits.
    score = F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r", "n", "a")).alias("cut")
    scored = parts.groupBy("lang", "phrase").agg(weakest).select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")

    inner = F.explode(F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: joined(start, size))))))
    around = phrases.where(F.size("words") > 2).select("lang", "a", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = scored.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = alone.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set phrases of each language in the documents: terms, names and boilerplate."""
    return find_collocations(read_table(spark, data_dir, "documents"))
