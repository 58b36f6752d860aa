"""Licences, vector codes and set phrases against plain-Python versions."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgermatch.llm import collocations, licenses, vector_codes
from tests.llm import brute

# Made-up notices among made-up words.
NOTICED = [
    "Released under the MIT License.", "under THE mit license under the mit license", "Apache License, Version 2.0; CC-BY-NC 4.0", "underthe mit license", "cc by\nnc by cc by nc",
    "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0 */\ncode",
    "é under the mit license é", "SPDX-License-Identifier: AND MIT", "spdx license identifier", "x " * 50_000 + "cc by nc",
]


def test_licenses(spark):
    texts = [*brute.ODD_TEXTS, *NOTICED]
    got = {r.doc_id: r for r in licenses.scan_licenses(brute.documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = brute.ALNUM.findall((text or "").translate(brute.LOWER))
        places = [(k, p) for p in licenses.NOTICES | licenses.MORE_NOTICES for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        assert got[i].n_words == len(words) and sorted(map(tuple, got[i].notices)) == sorted(places)
    tagged = got[len(texts) - 5]
    assert tagged.labels == ["apache-2", "gpl-2", "mit"] and tagged.freedom == 0.75 and len(tagged.expressions) == 1
    assert got[len(texts) - 3].labels == [] and got[len(texts) - 3].freedom == 0
    assert licenses.scan_licenses(brute.documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize(("expression", "freedom", "labels"), [
    ("MIT", 1, "mit"), ("MIT AND GPL-3.0-or-later OR ISC", 1, "gpl-3 isc mit"), ("MIT AND (GPL-3.0 OR CC-BY-NC-4.0)", 0.5, "cc-by-nc gpl-3 mit"),
    ("GPL-2.0+ with Classpath-exception-2.0", 0.75, "gpl-2"), ("((Secret))", 0, "secret"), ("MIT in all files", 1, "mit"), ("MIT)", 1, "mit"),
])
def test_expressions(expression, freedom, labels):
    assert licenses.evaluate(expression) == (freedom, frozenset(labels.split()))


@pytest.mark.parametrize("expression", ["", "AND", "(MIT", "MIT OR", "()", "MIT AND )"])
def test_broken_expressions(expression):
    assert licenses.evaluate(expression) is None


def plain_codes(vectors: list[tuple], parts: int, entries: int, rounds: int):
    """Codes by comparing everything, in Python's whole numbers."""
    rows = {i: [math.floor(1024 * x) for x in v] for i, v in vectors if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(rows.values()))) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in rows.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            of = defaultdict(list)
            for x in cut.values():
                of[nearest(p, x[p])[1]].append(x[p])
            books[p] = [tuple(sum(c) // len(of[k]) for c in zip(*of[k], strict=True)) if k in of else e for k, e in enumerate(books[p])]
    found = {i: [nearest(p, x[p]) for p in range(parts)] for i, x in cut.items()}
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize(("scale", "entries"), [(0.2, 16), (5000.0, 7), (0.002, 300)])
def test_vector_codes(spark, scale, entries):
    random = np.random.default_rng(2)
    centres = random.standard_normal((9, 12)) * scale
    vectors = [(i, (centres[i % 9] + random.standard_normal(12) * scale / 4).tolist()) for i in range(250)]
    vectors += [(250, None), (251, [math.nan] * 12), (252, [None] * 12), (253, [math.inf] + [0.0] * 11), (254, [0.0] * 12), *((300 + i, vectors[i][1]) for i in range(20))]
    table = spark.createDataFrame([(v, i, "x", "y") for i, v in vectors], "embedding array<double>, vec_id bigint, code string, entry string").repartition(3)
    coded, books = vector_codes.compress_vectors(table, entries=min(entries, 256))
    expected, expected_books = plain_codes(vectors, 4, min(entries, 256), 4)
    assert coded.columns == ["vec_id", "entry", "code", "error"]
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == expected
    assert [[tuple(e) for e in b.tolist()] for b in books] == expected_books


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id bigint, embedding array<float>"
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([(1, None)], schema))
    assert coded.count() == 0 and all(b.size == 0 for b in books)
    # Repeated and null ids, a length that 4 doesn't divide, and a vector of another length.
    rows = [(2, [1.0] * 5), (2, [1.0] * 5), (None, [-1.0] * 5), (3, [1.0, 2.0])]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, schema))
    assert sorted((str(r.vec_id), bytes(r.code), r.error) for r in coded.collect()) == [("2", bytes(4), 0), ("2", bytes(4), 0), ("None", b"\2\2\2\0", 0)]


def plain_collocations(rows, most, least, top):
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(brute.LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts["und" if lang is None else lang].update(tuple(words[i:i + k]) for k in range(1, most + 1) for i in range(len(words) - k + 1))
    out = {}
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in phrases.items():
            score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if not any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in phrases.items()):
                found.append((-score, -a, " ".join(p).encode(), left, right, n))
        out |= {(lang, i): (p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right, n) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations(spark, top):
    texts = [*brute.some_texts(), "New York. New York, new\tYork é è\x1cx; new\nyork", "a:b a b a b!"] * 2
    rows = [((None, "en", "de", "und", "", "en")[i % 6], t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "z", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(4)
    got = collocations.find_collocations(docs, least=6, top=top)
    assert {(r.lang, r["rank"]): tuple(r)[2:] for r in got.collect()} == plain_collocations(rows, 5, 6, top)


def test_collocations_of_empty_tables(spark):
    rows = spark.createDataFrame([(None, None), ("en", "")], "lang string, text string")
    assert collocations.find_collocations(rows).count() == collocations.find_collocations(rows.limit(0)).count() == 0


def test_phrases_are_sent_once_a_task_and_not_once_a_partition(spark):
    texts = spark.range(128).selectExpr("'en' AS lang", "'a b' AS text").repartition(64)
    marks = None
    for known in range(collocations.MARKED_WORDS):
        marks = collocations._mark_frequent(texts, 100, "und", known, marks)
    runs = collocations._phrase_runs(texts, marks, 5, "und", 1000).collect()
    sent, total = Counter(r.prefix for r in runs), Counter()
    for r in runs:
        total[r.prefix] += r.n
    assert total == {"": 256, "a": 128, "b": 128, "a b": 128}
    assert max(sent.values()) <= 2 * spark.sparkContext.defaultParallelism < 64


def test_phrase_trie_keeps_counts_when_it_bursts_and_spills():
    trie, expected, got = collocations.PhraseTrie(most=200, burst=5), Counter(), Counter()
    random = np.random.default_rng(1)
    for _ in range(3000):
        phrase = b" ".join(b"%d" % w for w in random.integers(0, 6, random.integers(1, 6)))
        trie.add(phrase, 2)
        expected[phrase] += 2
        if trie.is_full():
            run = list(trie.spill(100))
            assert trie.held <= 100
            got.update(dict(run))
            assert len(run) == len({p for p, _ in run})
    got.update(dict(trie.spill()))
    assert got == expected and trie.held == 0
