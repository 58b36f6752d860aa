"""Text quality, learned from document labels by attention over passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.words import split_words, text_blocks
from ledgermatch.sources.tables import read_table

PASSAGE_WORDS = 128
# The model is fitted on a sample of so many labelled documents, each with all its passages.
SAMPLE_DOCS = 4000
# Documents with a lower score are not worth keeping.
KEEP_SCORE = 0.3
FEATURES = 260


def passage_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Describe each passage of ``PASSAGE_WORDS`` words, and say where each text's passages begin.

    A passage is described by how often each byte occurs in it, how many of its words
    repeat the word before or any earlier one, the length of its words and their number.
    A text without words has one empty passage.
    """
    words = split_words(texts)
    n = np.diff(words.offsets)
    passages = np.maximum(-(-n // PASSAGE_WORDS), 1)
    begins = np.append(0, np.cumsum(passages))
    features = np.zeros((begins[-1], FEATURES), np.float32)
    if not len(words.hashes):
        return features, begins
    text = words.text_of()
    of = begins[text] + (np.arange(len(text)) - words.offsets[text]) // PASSAGE_WORDS
    size = np.bincount(of, minlength=begins[-1])
    data = np.frombuffer(words.data, np.uint8)[words.starts[0] : words.ends[-1]]
    per_byte = np.repeat(of, np.diff(words.starts, append=words.ends[-1]))
    bytes_of = np.bincount(per_byte * 256 + data, minlength=begins[-1] * 256).reshape(-1, 256)
    features[:, :256] = np.sqrt(bytes_of / np.maximum(bytes_of.sum(1, keepdims=True), 1))
    again = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
    order = np.lexsort((words.hashes, of))
    repeated = (words.hashes[order][1:] == words.hashes[order][:-1]) & (of[order][1:] == of[order][:-1])
    known = np.maximum(size, 1)
    features[:, 256] = np.bincount(of[1:], again, begins[-1]) / known
    features[:, 257] = np.bincount(of[order][1:], repeated, begins[-1]) / known
    features[:, 258] = np.bincount(of, words.ends - words.starts, begins[-1]) / known / 10
    features[:, 259] = np.log1p(size) / 5
    return features, begins


class PassageAttention:
    """Gated attention over the passages of a document.

    Passages are encoded by one layer; a second, gated one weighs them against each other,
    and the weighted mean of the encodings gives the document's score. Only documents
    have labels, so which passages matter is learned as well.
    """

    def __init__(self, hidden: int = 32, gate: int = 16, seed: int = 7):
        random = np.random.default_rng(seed)
        self.shift, self.scale = np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32)
        shapes = {"encode": (FEATURES, hidden), "attend": (hidden, gate), "open": (hidden, gate), "weigh": (gate, 1)}
        self.weights = {k: (random.standard_normal(s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
        self.weights |= {"bias": np.zeros((1, hidden), np.float32), "score": np.zeros((hidden, 1), np.float32), "base": np.zeros((1, 1), np.float32)}

    def _forward(self, features: np.ndarray, begins: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, np.diff(begins)
        x = (features - self.shift) / self.scale
        encoded = np.tanh(x @ w["encode"] + w["bias"])
        attended, opened = np.tanh(encoded @ w["attend"]), 1 / (1 + np.exp(-(encoded @ w["open"])))
        raw = (attended * opened) @ w["weigh"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, begins[:-1]), n, 0))
        share = raw / np.repeat(np.add.reduceat(raw, begins[:-1]), n, 0)
        document = np.add.reduceat(share * encoded, begins[:-1])
        logit = np.clip(document @ w["score"] + w["base"], -30, 30)
        return {"x": x, "encoded": encoded, "attended": attended, "opened": opened, "share": share, "document": document, "p": 1 / (1 + np.exp(-logit))}

    def scores(self, features: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each document."""
        return self._forward(features, begins)["p"][:, 0].astype(float)

    def _gradients(self, features: np.ndarray, begins: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        f, w, n = self._forward(features, begins), self.weights, np.diff(begins)
        error = (f["p"] - labels[:, None]) / len(labels)
        to_document = np.repeat(error @ w["score"].T, n, 0)
        to_share = (f["encoded"] * to_document).sum(1, keepdims=True)
        to_raw = f["share"] * (to_share - np.repeat(np.add.reduceat(f["share"] * to_share, begins[:-1]), n, 0))
        to_gated = to_raw @ w["weigh"].T
        to_attend = to_gated * f["opened"] * (1 - f["attended"] ** 2)
        to_open = to_gated * f["attended"] * f["opened"] * (1 - f["opened"])
        to_encoded = f["share"] * to_document + to_attend @ w["attend"].T + to_open @ w["open"].T
        to_layer = to_encoded * (1 - f["encoded"] ** 2)
        return {
            "encode": f["x"].T @ to_layer, "bias": to_layer.sum(0, keepdims=True), "attend": f["encoded"].T @ to_attend, "open": f["encoded"].T @ to_open,
            "weigh": (f["attended"] * f["opened"]).T @ to_raw, "score": f["document"].T @ error, "base": error.sum(0, keepdims=True),
        }

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 128, rate: float = 0.003, decay: float = 1e-4) -> PassageAttention:
        """Learn from the passages of labelled documents, by Adam on shuffled batches. Without documents, every score is 0.5."""
        if not documents:
            return self
        every = np.concatenate(documents)
        self.shift, self.scale = every.mean(0), every.std(0) + 0.01
        random, step = np.random.default_rng(11), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = random.permutation(len(documents))
            for chosen in np.split(order, range(batch, len(order), batch)):
                begins = np.append(0, np.cumsum([len(documents[i]) for i in chosen]))
                step += 1
                for k, g in self._gradients(np.concatenate([documents[i] for i in chosen]), begins, labels[chosen]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g**2
                    move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] = (self.weights[k] - rate * (move + decay * self.weights[k])).astype(np.float32)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> PassageAttention:
    """Fit the model on at most ``sample_docs`` labelled documents, chosen by a hash of their ids.

    Null labels and labels of absent documents are ignored.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64(id_col), id_col).limit(sample_docs)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            features, begins = passage_features(texts)
            chosen = [features[a:b].tobytes() for a, b in zip(begins, begins[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(chosen, pa.binary())], ["label", "passages"])

    # The sample's size is bounded, so it is sent to the documents rather than these to it.
    rows = docs.select(id_col, text_col).join(F.broadcast(sample), id_col).select("label", text_col).mapInArrow(describe, "label int, passages binary").collect()
    rows.sort()  # the order of arrival must not change the model
    return PassageAttention().fit([np.frombuffer(r.passages, np.float32).reshape(-1, FEATURES) for r in rows], np.array([r.label for r in rows], np.float32))


def score_quality(docs: DataFrame, model: PassageAttention, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``id_col`` and ``score`` (0 to 1) for each row.

    A null text scores as an empty one; repeated rows are scored each, a null id stays
    null, and other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.scores(*passage_features(texts)))], [id_col, "score"])

    chosen = docs.select(id_col, text_col)
    return chosen.mapInArrow(score, f"`{id_col}` {chosen.schema[id_col].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: PassageAttention, least: float = KEEP_SCORE, text_col: str = "text") -> DataFrame:
    """The rows whose text scores at least ``least``, with all their columns."""
    text_at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text_at):
            yield part.filter(pa.array(model.scores(*passage_features(texts)) >= least))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of the fit, to measure the model on it: a fifth of all."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, by a model fitted on four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~is_held_out()))
    return score_quality(docs, model).select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
