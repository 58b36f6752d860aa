"""Quality model, neighbour search, page text and conversations."""

import math
import random

import numpy as np
import pytest

from ledgermatch.llm import neighbours, quality
from ledgermatch.llm.conversations import format_conversations
from ledgermatch.llm.page_text import extract_text, main_text


def test_quality_on_held_out_documents(spark, data_root):
    d = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{d}/labels.parquet")
    scored = quality.document_quality(spark, d).where("held_out").join(labels, "doc_id").collect()
    right = [r.predicted == r.quality for r in scored]
    assert len(right) > 500 and sum(right) / len(right) > 0.97
    assert all(0 <= r.score <= 1 for r in scored)


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "x" * 5000, "c"), (None, "words", "d")], "doc_id bigint, text string, score string")
    untrained = quality.fit_quality(docs, spark.createDataFrame([(9, 1), (1, None)], "doc_id bigint, quality int"))
    assert {r.score for r in quality.score_quality(docs, untrained).collect()} == {0.5}
    assert quality.keep_good(docs, untrained).collect() == docs.collect() and quality.keep_good(docs, untrained, 0.6).isEmpty()
    assert quality.score_quality(docs.limit(0), untrained).isEmpty()


def test_quality_learns_from_a_short_passage_of_a_long_text(spark):
    """What earned the label may be anywhere: here it is one passage of a hundred."""
    good = " ".join(f"plain words of text number {i}" for i in range(2200))
    bad = good[:40_000] + " " + "@#$% " * 128 + good[40_000:]
    docs = spark.createDataFrame([(i, bad if i % 2 else good) for i in range(40)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert scores[0] > scores[1]


def test_attention_gradients():
    random_values = np.random.default_rng(1)
    model, begins = quality.PassageAttention(), np.array([0, 3, 4, 9])
    features, labels = random_values.random((9, quality.FEATURES)).astype(np.float32), np.array([1.0, 0.0, 1.0])
    model.weights = {k: (v + random_values.normal(0, 0.1, v.shape)).astype(np.float64) for k, v in model.weights.items()}

    def loss() -> float:
        p = model.scores(features, begins)
        return float(-(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean())

    for name, gradient in model._gradients(features, begins, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept = model.weights[name][at]
        model.weights[name][at] = kept + 1e-5
        above = loss()
        model.weights[name][at] = kept - 1e-5
        assert (above - loss()) / 2e-5 == pytest.approx(gradient[at], rel=1e-3, abs=1e-7), name
        model.weights[name][at] = kept


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def recall(vectors, found, k=10):
    ids = np.array([i for i, _ in vectors])
    x = np.array([v for _, v in vectors], float)
    hits = total = 0
    for q, rows in found.items():
        distance = np.sqrt(((x - x[ids == q][0]) ** 2).sum(1))
        by_id = dict(zip(ids.tolist(), distance, strict=True))
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert all(r.score == pytest.approx(by_id[r.vec_id], abs=1e-12) and r.vec_id != q for r in rows)
        assert [(r.score, r.vec_id) for r in rows] == sorted((r.score, r.vec_id) for r in rows)
        distance[ids == q] = np.inf
        best = ids[np.lexsort((ids, distance))][:min(k, len(ids) - 1)]
        hits += len(set(best.tolist()) & {r.vec_id for r in rows})
        total += len(best)
    return hits / total


def by_query(result):
    found = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r)
    return found


def test_neighbours_reach_their_recall_without_clusters(spark):
    """Directions without any structure are the hardest case for a curve."""
    x = np.random.default_rng(3).normal(size=(30_000, 32)).astype(np.float32)
    vectors = [(i, v.tolist()) for i, v in enumerate(x)]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>").repartition(6)
    found = by_query(neighbours.nearest(df, df["vec_id"] % 300 == 0))
    assert len(found) == 100 and recall(vectors, found) >= 0.9


def test_neighbours_of_clustered_vectors_and_many_copies(spark):
    """A third of the vectors are equal, so one range of each curve is far larger than the others."""
    random = np.random.default_rng(4)
    x = random.normal(size=(60, 16))[random.integers(0, 60, 9000)] + 0.1 * random.normal(size=(9000, 16))
    x[:3000] = x[0]
    vectors = [(i, v.tolist()) for i, v in enumerate(x)]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>").repartition(5)
    found = by_query(neighbours.nearest(df, df["vec_id"] % 100 == 0, at_once=700))
    assert len(found) == 90 and recall(vectors, found) >= 0.9
    assert [r.vec_id for r in found[200]] == list(range(10))


def test_neighbours_of_odd_rows(spark):
    good = [(i, [float(i % 3), 1.0]) for i in range(8)]
    odd = [(100, None), (200, [0.0, 0.0]), (300, [math.nan, 1.0]), (400, [math.inf, 1.0]), (500, [None, 1.0]), (600, [1.0]), (None, [1.0, 1.0]), (0, [0.0, 1.0])]
    df = spark.createDataFrame([(*r, 7) for r in good + odd], "vec_id bigint, embedding array<float>, id int")
    for at_once in (20_000, 1):
        found = by_query(neighbours.nearest(df, df["vec_id"] % 100 == 0, at_once=at_once))
        assert list(found) == [0] and len(found[0]) == 7 and recall(good, found) == 1
    assert neighbours.nearest(df.limit(0), df["vec_id"] % 100 == 0).isEmpty()


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("<nav><a href=x>menu</a></nav>", ""), ("plain", "plain"),
    ("<![odd[x]]><p>a &amp;lt; b &copy;<p>c", "a &lt; b ©\nc"),
    ("<nav><ul><li><a>m</a></ul></nav><div class=ad>buy, now, cheap</div><article><h1>T</h1><p><b>one  two<br><p>three\xa0four</article><footer>f</footer>", "T\none two\nthree four"),
    ("<div id=page><div class='side-bar sidebar'><p>s, s, s, s, s, s</p></div><div><h2>H</h2><p>a, b<script>x()</script>, c</p><ul><li>i<li>j</ul></div>"
     "<div id=comments><p>c, c, c, c, c, c, c, c</p></div></div>", "H\na, b, c\ni\nj"),
    ("<h1 class='site-header'>Site</h1><article><h1 class='page-header'>T</h1><p>text, text</p><h2 class='related-header'>More</h2></article>", "T\ntext, text"),
    ("<article><header><h1>T</h1></header><p>text, text</p><form><input><p>mail</p></form><aside>x</aside></article>", "T\ntext, text"),
    ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep"),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article>{}</article><div class='sidebar'><p>Other</p></div></div>",
    "<div id='no-sidebar'><main>{}</main></div><div class='related'><article><p>Other</p></article></div>",
    "<main><div class='no-sidebar'>{}</div><div class='share'><p>Other</p></div></main>",
    "<div class='with-ads'>{}<div class='ads'><p>Other</p></div></div>",
])
def test_layout_names_keep_the_article(page):
    lines = ["The first paragraph, which is long enough.", "The second one, which ends the article."]
    assert main_text(page.format("".join(f"<p>{line}</p>" for line in lines))) == "\n".join(lines)


def test_long_comments_are_not_the_article():
    assert main_text(f"<main><article><p>Short text.</p></article><div class='comments'>{'<p>A long, long comment.</p>' * 9}</div></main>") == "Short text."


def test_extract_text_keeps_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (1, None, "old"), (None, "<p>x</p>", None)], "page_id bigint, html string, text string")
    assert sorted(r.text for r in extract_text(pages).collect()) == ["", "", "x"]
    assert extract_text(pages.limit(0)).columns == ["page_id", "text"]


def test_conversations(spark):
    """All turns are made up for this test."""
    rnd = random.Random(4)
    turns, whole = [], {}
    for c in range(60):
        said = [(rnd.choice(["user", "assistant"]), rnd.choice(["hi", "yes", "no", ""])) for _ in range(rnd.randint(1, 4))]
        whole[c] = tuple(said)
        turns += [(c, t * 2, r, s, "extra") for t, (r, s) in enumerate(said)]
    turns += turns[:9] + [(None, 0, "user", "lost", "extra"), (100, None, None, None, "extra")]
    whole[100] = (("", ""),)
    beginnings = {w[:i] for w in whole.values() for i in range(1, len(w))}
    want = {}
    for c, w in sorted(whole.items()):
        if w not in beginnings:
            want.setdefault(w, []).append(c)
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string, content string").repartition(4)
    got = {r.conv_id: (r.n_turns, r.n_logged, r.text) for r in format_conversations(df).collect()}
    assert got == {ids[0]: (len(w), len(ids), "".join(f"<|im_start|>{r}\n{s}<|im_end|>\n" for r, s in w)) for w, ids in want.items()}
    assert format_conversations(df.limit(0)).isEmpty()
