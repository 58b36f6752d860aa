"""Compression of vectors to a few bytes: each part of a vector becomes the number of a codebook entry."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.session import materialize
from ledgermatch.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
# Components are whole numbers of steps, so that every sum and distance is exact.
STEPS_PER_UNIT = 1024
# Components further from 0 count as this many steps; squared distances then fit in 64 bits.
MOST_STEPS = 1 << 27
ROWS_AT_ONCE = 4096


def whole_steps(vectors: np.ndarray) -> np.ndarray:
    """Components as whole steps, rounded down."""
    steps = np.floor(vectors.astype(np.float64) * STEPS_PER_UNIT)
    return np.clip(steps, -MOST_STEPS, MOST_STEPS).astype(np.int64)


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each part (row) to each entry (column)."""
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    if 4 * parts.shape[1] * largest**2 < 1 << 53:  # every term and sum is a whole number that a double holds
        a, b = parts.astype(np.float64), entries.astype(np.float64)
        return ((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T).astype(np.int64)
    return np.stack([((parts - e) ** 2).sum(1) for e in entries], 1)


class Codebook:
    """All states of one part's entries, round by round, and how far each has moved since any of them."""

    def __init__(self, history: list[np.ndarray]):
        self.history, self.entries = history, history[-1]
        # A hair is added to moves, and taken from bounds, for what their square roots round off.
        self.moved = np.stack([np.sqrt(((self.entries - old) ** 2).sum(1, dtype=np.float64)) for old in history]) * (1 + 1e-9)
        order = np.argsort(self.moved, axis=1)
        rounds = np.arange(len(history))
        self.farthest = order[:, -1]
        self.most = self.moved[rounds, self.farthest]
        self.next_most = self.moved[rounds, order[:, -2]] if len(self.entries) > 1 else np.zeros(len(history))

    def assign(self, parts: np.ndarray, code: np.ndarray, bound: np.ndarray, stamp: np.ndarray) -> np.ndarray:
        """Give each part its nearest entry (ties: the first); returns squared distances.

        ``bound`` says how far all other entries were, at least, in the round ``stamp``. The
        net way that any of them has come since then is all that can have brought one
        nearer; where the part's own entry is nearer still, nothing is compared. ``code``,
        ``bound`` and ``stamp`` are updated; a stamp of -1 marks a part without a bound.
        """
        own = ((parts - self.entries[code]) ** 2).sum(1)
        way = np.where(self.farthest[stamp] == code, self.next_most[stamp], self.most[stamp])
        scan = np.flatnonzero((stamp < 0) | (np.sqrt(own.astype(np.float64)) * (1 + 1e-9) >= bound - way))
        for rows in np.split(scan, range(ROWS_AT_ONCE, len(scan), ROWS_AT_ONCE)):
            squares = squared_distances(parts[rows], self.entries)
            best = squares.argmin(1)
            own[rows], code[rows] = squares[np.arange(len(rows)), best], best
            squares[np.arange(len(rows)), best] = np.iinfo(np.int64).max
            bound[rows] = np.sqrt(squares.min(1).astype(np.float64)) * (1 - 1e-9)
            stamp[rows] = len(self.history) - 1
        return own


def usable_vectors(vector: Column) -> Column:
    """Whether a vector is neither null nor holds a null or non-finite component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _lists(column: pa.ListArray, size: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, size)


def _list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, list[np.ndarray]]:
    """Learn a codebook for each part of the vectors, and write each vector as entry numbers.

    The codebooks start as the parts of the first ``entries`` vectors by id. In each round
    every part joins its nearest entry, and each entry moves to the middle of its parts,
    rounded down. Between rounds, codes and bounds stay with their rows in a written table,
    and only the codebooks, whose size doesn't depend on the data, pass the driver.

    Returns the vectors' other columns with ``code`` (a byte for each part) and ``error``
    (squared distance to the entries, in steps), and the codebooks (entry, component).
    Vectors that are null, hold a null or non-finite component or have another length than
    most are left out; a length that ``parts`` doesn't divide is filled up with zeros.
    Null ids come last in the order; of repeated ids the smaller vector comes first. Columns
    already named ``code`` or ``error`` are replaced. Without vectors, codebooks are empty.
    """
    others = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    kept = vectors.where(usable_vectors(F.col(vector_col)))
    most = kept.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), "size").first()
    length = most["size"] if most else parts
    width = -(-length // parts)
    kept = kept.where(F.size(vector_col) == length).select(F.struct(*others).alias("row"), F.col(vector_col).cast("array<double>").alias("vector"))
    first = kept.orderBy(F.col(f"row.{id_col}").asc_nulls_last(), "vector").select("vector").limit(entries).toArrow()["vector"].combine_chunks()

    def steps(values: np.ndarray) -> np.ndarray:
        return np.pad(whole_steps(values), ((0, 0), (0, parts * width - values.shape[1])))

    start = steps(_lists(first, length, np.float64)) if len(first) else np.zeros((0, parts * width), np.int64)
    history = [[start[:, p * width : (p + 1) * width]] for p in range(parts)]
    state = kept.select("row", "vector", *(F.lit(None).cast(t).alias(c) for c, t in _STATE.items()))
    if len(first):
        for _ in range(rounds):
            state = materialize(_assigned(state, history, length, steps), "vector_codes")
            _move(history, state)
        state = _assigned(state, history, length, steps)
    coded = state.where("sums is null").select("row.*", F.col("codes").alias("code"), "error")
    return coded, [h[-1] for h in history]


# What stays with a row between rounds. Rows with ``sums`` are no vectors but what a task adds up for an entry.
_STATE = {"codes": "binary", "bounds": "array<double>", "stamps": "binary", "error": "bigint", "part": "int", "entry": "int", "sums": "array<bigint>", "n": "bigint"}


def _assigned(state: DataFrame, history: list[list[np.ndarray]], length: int, steps) -> DataFrame:
    """One round: each vector's codes and bounds, and at each task's end its sums by part and entry."""
    parts, width, entries = len(history), history[0][0].shape[1], len(history[0][0])
    ints = {"codes": pa.binary(), "bounds": pa.list_(pa.float64()), "stamps": pa.binary(), "error": pa.int64(), "part": pa.int32(), "entry": pa.int32(), "sums": pa.list_(pa.int64()), "n": pa.int64()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(h) for h in history]
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        schema = None
        for batch in batches:
            schema = batch.schema
            n = batch.num_rows
            vectors = steps(_lists(batch.column(1), length, np.float64))
            if batch.column(2).null_count:
                codes, bounds, stamps = np.zeros((n, parts), np.int64), np.zeros((n, parts)), np.full((n, parts), -1)
            else:
                codes, stamps = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(n, parts).astype(np.int64) for i in (2, 4))
                bounds = _lists(batch.column(3), parts, np.float64)
            error = np.zeros(n, np.int64)
            for p, book in enumerate(books):
                own = vectors[:, p * width : (p + 1) * width]
                code, bound, stamp = codes[:, p].copy(), bounds[:, p].copy(), stamps[:, p].copy()
                error += book.assign(own, code, bound, stamp)
                codes[:, p], bounds[:, p], stamps[:, p] = code, bound, stamp
                np.add.at(sums[p], code, own)
                counts[p] += np.bincount(code, minlength=entries)
            state = [pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()), _list_array(bounds), pa.array([row.tobytes() for row in stamps.astype(np.uint8)], pa.binary()), pa.array(error)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *state, *(pa.nulls(n, ints[c]) for c in ("part", "entry", "sums", "n"))], ["row", "vector", *ints])
        if schema is not None:
            part, entry = np.nonzero(counts)
            n = len(part)
            empty = [pa.nulls(n, schema.field(i).type) for i in (0, 1)] + [pa.nulls(n, ints[c]) for c in ("codes", "bounds", "stamps", "error")]
            yield pa.RecordBatch.from_arrays([*empty, pa.array(part, pa.int32()), pa.array(entry, pa.int32()), _list_array(sums[part, entry]), pa.array(counts[part, entry])], ["row", "vector", *ints])

    row_type = state.schema["row"].dataType.simpleString()
    return state.where("sums is null").mapInArrow(assign, f"row {row_type}, vector array<double>, " + ", ".join(f"{c} {t}" for c, t in _STATE.items()))


def _move(history: list[list[np.ndarray]], state: DataFrame) -> None:
    """Add the codebooks' next state: each entry in the middle of its parts; unused ones stay."""
    sums = state.where("sums is not null").select("part", "entry", "n", F.posexplode("sums").alias("place", "total"))
    middles = [h[-1].copy() for h in history]
    for r in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        middles[r.part][r.entry, r.place] = r.total // r.n
    for h, middle in zip(history, middles, strict=True):
        h.append(middle)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four bytes for each embedding, how much they lose, and how much each label loses in all."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    coded = materialize(coded.select("vec_id", "label", "code", "error"), "compressed_embeddings")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    text = ",".join(str(x) for book in codebooks for x in book.ravel())
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["of"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(F.lit(text), 256).alias("codebooks_sha256"))
