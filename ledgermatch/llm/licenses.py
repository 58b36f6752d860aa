"""Licence notices and licence expressions in texts, and how freely these let a text be used."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.words import LOWER_A_TO_Z, PUNCTUATION, text_blocks
from ledgermatch.sources.tables import read_table

# Words of a notice, and the licence that it names.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MORE_NOTICES = {
    "bsd 2 clause license": "bsd-2-clause",
    "bsd 3 clause license": "bsd-3-clause",
    "mozilla public license version 2": "mpl-2",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license version 3": "lgpl-3",
    "gnu affero general public license version 3": "agpl-3",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
}
# Words of the tag that a licence expression follows.
TAG = "spdx license identifier"
TAGGED = re.compile(r"spdx-license-identifier\s*:([^\n\r]*)", re.IGNORECASE)

# How freely a text may be used: 1 without conditions on what is made of it, 0 not for sale. The
# longest beginning of a licence's name counts; a licence that isn't listed permits nothing.
FREEDOM = {
    "0bsd": 1.0, "apache": 1.0, "bsd": 1.0, "cc-by": 1.0, "cc0": 1.0, "isc": 1.0, "mit": 1.0, "unlicense": 1.0, "zlib": 1.0,
    "epl": 0.75, "lgpl": 0.75, "mpl": 0.75,
    "agpl": 0.25, "cc-by-sa": 0.5, "gpl": 0.5,
    "cc-by-nc": 0.0, "cc-by-nd": 0.0,
}
# Later binds first. What follows "with" is an exception, not a licence.
BINDING = {"or": 1, "and": 2, "with": 3}


def license_label(identifier: str) -> str:
    """An identifier in the form of the notices' labels: "GPL-3.0-only" and "CC-BY-NC-4.0" are gpl-3 and cc-by-nc."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    return re.sub(r"-[0-9.]+$", "", name) if name.startswith("cc-") else re.sub(r"\.0$", "", name)


def freedom(label: str) -> float:
    return FREEDOM.get(max((f for f in FREEDOM if label.startswith(f)), key=len, default=""), 0.0)


def evaluate(expression: str) -> tuple[float, frozenset[str]] | None:
    """Freedom and licences of an expression like ``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``.

    Two stacks, of values and of waiting operators, put the operators in order. Of
    alternatives the freest counts, of joint licences the strictest; an exception takes
    away half of a licence's limits. Reading stops where the text can't go on as an
    expression; null if it isn't a whole one by then.
    """
    values: list[tuple[float, frozenset[str]]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, (b, more), (a, names) = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(((a + 1) / 2, names))
        else:
            values.append(((min if operator == "and" else max)(a, b), names | more))

    wants_value = True
    for token in re.findall(r"[()]|[a-z0-9.+:-]+", expression.lower()):
        if token == "(" and wants_value:
            waiting.append(token)
        elif token == ")" and not wants_value and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif token in BINDING and not wants_value:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[token]:
                apply()
            waiting.append(token)
            wants_value = True
        elif wants_value and token not in BINDING and token not in "()":
            label = license_label(token)
            values.append((freedom(label), frozenset([label])))
            wants_value = False
        else:
            break
    if wants_value or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


_WORDS_ONLY = bytes(LOWER_A_TO_Z[b] if PUNCTUATION[b] else 32 for b in range(256))


class NoticeFinder:
    """Finds all phrases of words at once, by an Aho-Corasick automaton over a text's words."""

    def __init__(self, phrases: list[str]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for phrase in phrases:
            self.automaton.add_word(f" {phrase} ".encode().decode("latin-1"), (phrase, phrase.count(" ") + 1))
        self.automaton.make_automaton()

    def find(self, text: str) -> tuple[int, list[tuple[int, str]]]:
        """Number of words, and each place (its first word, from 0) where a phrase's words stand."""
        words = text.encode().translate(_WORDS_ONLY).split()
        line = (b" %b " % b" ".join(words)).decode("latin-1")  # a character for each byte
        found, read, spaces = [], 0, 0
        for end, (phrase, length) in self.automaton.iter(line):
            spaces += line.count(" ", read, end + 1)
            read = end + 1
            found.append((spaces - length - 1, phrase))
        return len(words), found


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence notices and tagged licence expressions in whole texts.

    ``notices`` gives the label of each phrase, in lower-case words with a space between.
    Words are runs of letters and digits (A-Z folded; every character beyond ASCII counts
    as a letter).

    Returns a row per row: ``id_col``, ``n_words``, ``notices`` (``word``, from 0, and ``phrase``
    of each place), ``expressions`` (those that could be read), ``labels`` (sorted) and
    ``freedom``: that of the strictest licence, 0 to 1, and 0 where none is named. Null
    texts have no words; null and repeated ids are returned as they are; other columns
    are ignored.
    """
    labels = dict(notices) if notices is not None else NOTICES | MORE_NOTICES
    chosen = docs.select(id_col, text_col)
    place = pa.struct([("word", pa.int64()), ("phrase", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder([*labels, TAG] if TAG not in labels else list(labels))
        for part, texts in text_blocks(batches):
            counts, places, expressions, names, free = [], [], [], [], []
            for text in texts:
                n, found = finder.find(text or "")
                tagged = TAGGED.findall(text) if any(phrase == TAG for _, phrase in found) else []
                read = {e.strip(): value for e in tagged if (value := evaluate(e))}
                noticed = {labels[phrase] for _, phrase in found if phrase in labels}
                counts.append(n)
                places.append([{"word": word, "phrase": phrase} for word, phrase in found if phrase in labels])
                expressions.append(list(read))
                names.append(sorted(noticed.union(*(more for _, more in read.values()))))
                free.append(min([*map(freedom, noticed), *(value for value, _ in read.values())], default=0.0))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(place)), pa.array(expressions, pa.list_(pa.string())), pa.array(names, pa.list_(pa.string())), pa.array(free, pa.float64())],
                [id_col, "n_words", "notices", "expressions", "labels", "freedom"],
            )

    id_type = chosen.schema[id_col].dataType.simpleString()
    return chosen.mapInArrow(scan, f"`{id_col}` {id_type}, n_words bigint, notices array<struct<word:bigint,phrase:string>>, expressions array<string>, labels array<string>, freedom double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names, to keep texts out that may not be used."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    base = F.filter("notices", lambda x: x["phrase"].isin(*NOTICES))
    label = F.create_map(*(F.lit(x) for pair in NOTICES.items() for x in pair))
    starts = F.transform("base", lambda x: x["word"])
    base_labels = F.array_sort(F.array_distinct(F.transform("base", lambda x: F.try_element_at(label, x["phrase"]))))
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), F.col("freedom").alias("score"),
    )
