"""Operators on word passages, lines and tokens against brute force and round trips."""

import os
import random

import pytest

from ledgermatch.llm import decontamination, packing, repeated_passages, similar_documents, token_counts
from ledgermatch.llm.graph import connected_groups
from ledgermatch.llm.tokenizers import tokenizer_file
from tests.llm import brute

TEXTS = brute.some_texts()


def letters(i: int) -> str:
    """A word of its own for each number."""
    return "".join("abcdefghij"[int(c)] for c in f"{i:04d}")


@pytest.fixture(scope="module")
def docs(spark):
    return brute.documents(spark, TEXTS).cache()


@pytest.mark.parametrize("search_shingles", [10**6, 700])
def test_similar_documents(docs, search_shingles):
    got = similar_documents.similar_documents(docs, search_shingles=search_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == brute.similar(TEXTS)


def test_similar_documents_with_null_and_repeated_rows(spark):
    text = "a b c d e f g h i j"
    rows = spark.createDataFrame([(None, text), (3, text), (3, text), (2, None), (None, "z")], "doc_id bigint, text string")
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in similar_documents.similar_documents(rows).collect())
    assert got == [("2", 0, 2), ("3", 6, 3), ("3", 6, 3), ("None", 1, None), ("None", 6, 3)]


def test_near_copies_without_an_id_are_linked(spark):
    base = [letters(i) for i in range(60)]
    rows = [(7, " ".join(base)), (None, " ".join([*base, "more"])), (None, " ".join(["first", *base])), (None, "alone it is")]
    got = similar_documents.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((str(r.doc_id), r.component_id, r.n_links) for r in got), key=str) == sorted([("7", 7, 2), ("None", 7, 2), ("None", 7, 2), ("None", None, 0)], key=str)


def test_connected_groups(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (120, 200), (200, 120)]
    got = {r.node: r.group for r in connected_groups(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in [*range(101, 130), 200]}


def test_repeated_passages(docs):
    got = repeated_passages.drop_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == brute.without_repeats(TEXTS)


@pytest.mark.parametrize("partitions", [1, 4])
def test_repeated_rows_keep_their_passages(spark, partitions):
    text = " ".join(letters(i) for i in range(30))
    rows = spark.createDataFrame([(2, text), (1, text), (1, text), (3, f"{text} {text}"), (3, f"{text} {text}")], "doc_id bigint, text string")
    got = repeated_passages.drop_repeated_passages(rows.repartition(partitions)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (1, 0), (2, 30), (3, 60), (3, 60)]
    alone = repeated_passages.drop_repeated_passages(rows.where("doc_id = 3").repartition(partitions)).collect()
    assert [(r.n_removed, r.text) for r in alone] == [(30, text)] * 2


@pytest.mark.parametrize("at_once", [500_000, 200])
def test_benchmark_passages(spark, docs, at_once):
    items = [(i, TEXTS[-i]) for i in range(1, 30)] + [(50, "a b"), (51, "one"), (52, ""), (53, None), (54, "É é")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.find_passages(docs, benchmark, at_once=at_once).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == brute.passages(TEXTS, items)


def test_token_counts(docs):
    from sentencepiece import SentencePieceProcessor

    content = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=content)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, content, limit=100).collect()}
    assert got == {i: (len((t or "").encode()), n := len(library.encode(t or "")), n > 100) for i, t in enumerate(TEXTS)}


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), length=64).collect()
    ids = {i: b"" for i in range(len(TEXTS))}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids[p.doc_id]) // 4 and len(p.ids) == 4 * p.length
        ids[p.doc_id] += bytes(p.ids)
    for i, t in enumerate(TEXTS):
        assert list(memoryview(ids[i]).cast("I")) == [*library.encode(t or "", add_special_tokens=False).ids, 1]
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert sorted(filled) == list(range(len(filled))) and all(filled[s] == 64 for s in range(len(filled) - 1))
