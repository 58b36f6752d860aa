"""Nearest neighbours of vectors, searched along several Hilbert curves."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.session import materialize
from ledgermatch.sources.tables import read_table

NEIGHBOURS = 10
CURVES = 8
# Each curve runs through so many directions, each cut into 2**4 steps: keys of 60 bits.
DIRECTIONS, BITS = 15, 4
# A curve is cut into ranges of about so many vectors, and into no more ranges than MOST_RANGES.
RANGE_ROWS, MOST_RANGES = 1000, 10_000
# So many queries are first compared with every vector, to learn how far along the curves this
# share of their neighbours lies.
SAMPLE_QUERIES, SAMPLE_RECALL = 200, 0.95
# Vectors, and queries, that meet in one group at most; larger ranges are split.
ROWS_AT_ONCE = 4000
# Numbers that are held at once while distances are measured.
NUMBERS_AT_ONCE = 1 << 22


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of grid cells (a row each, ``bits`` bits a coordinate).

    From the highest bit down, each coordinate with the bit set turns the curve's first
    direction around and every other one swaps places with it; what is left, read as a
    Gray code over all coordinates, is the place.
    """
    axes = [a.astype(np.int64) for a in cells.T]
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for i, axis in enumerate(axes):
            is_set = axis >> bit & 1 == 1
            swapped = np.where(is_set, 0, (axes[0] ^ axis) & lower)
            axes[0] = axes[0] ^ np.where(is_set, lower, swapped)
            if i:
                axes[i] = axis ^ swapped
    interleaved = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            interleaved = interleaved << 1 | axis >> bit & 1
    shift = 1
    while shift < bits * len(axes):
        interleaved ^= interleaved >> shift
        shift *= 2
    return interleaved


@dataclass
class Curves:
    """Random directions, shifted grids along them, and the keys that cut each curve into ranges."""

    directions: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    shift: np.ndarray
    cuts: list[np.ndarray] | None = None

    def keys(self, vectors: np.ndarray) -> list[np.ndarray]:
        steps = (vectors - self.middle) @ self.directions / self.spread  # (curve, row, direction)
        cells = np.clip((steps / 4 + 0.5 + self.shift) * (1 << BITS), 0, (1 << BITS) - 1)
        return [hilbert_keys(c.astype(np.int64), BITS) for c in cells]

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        """The range of each vector (row) on each curve (column)."""
        return np.stack([np.searchsorted(c, k, side="right") for c, k in zip(self.cuts, self.keys(vectors), strict=True)], 1).astype(np.int32)


def _usable(vector: Column, size: int | None = None) -> Column:
    """Whether a vector takes part: neither null, zero, nor with a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(vector, lambda x: x != 0)
    return F.coalesce(finite & (F.size(vector) == size if size else F.lit(True)), F.lit(False))


def _vectors(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def lay_curves(vectors: DataFrame, size: int, curves: int = CURVES) -> Curves:
    """Fit the grids and ranges to all of ``vectors`` (id, vector, ...)."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _vectors(batch.column(1), size)
            yield pa.RecordBatch.from_arrays([pa.array(range(size)), pa.array(x.sum(0)), pa.array((x**2).sum(0)), pa.array([len(x)] * size)], ["i", "total", "squares", "n"])

    rows = vectors.mapInArrow(moments, "i bigint, total double, squares double, n bigint").groupBy("i").agg(F.sum("total"), F.sum("squares"), F.sum("n")).orderBy("i").collect()
    total, squares, n = np.array([r[1:] for r in rows]).T
    random = np.random.default_rng(5)
    width = min(DIRECTIONS, size)
    directions = np.stack([np.linalg.qr(random.standard_normal((size, size)))[0][:, :width] for _ in range(curves)])
    variance = np.maximum(squares / n - (total / n) ** 2, 1e-30)
    spread = np.sqrt(np.einsum("i,cij->cj", variance, directions**2))[:, None]
    found = Curves(directions, total / n, spread, random.uniform(-0.1, 0.1, (curves, 1, width)))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(k) for k in found.keys(_vectors(batch.column(1), size))], [f"k{c}" for c in range(curves)])

    ranges = int(min(MOST_RANGES, max(1, n[0] // RANGE_ROWS)))
    parts = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = vectors.mapInArrow(keys, ", ".join(f"k{c} bigint" for c in range(curves))).agg(*(F.percentile_approx(f"k{c}", parts, max(2000, 20 * ranges)) for c in range(curves))).first()
    found.cuts = [np.array(c if ranges > 1 else [], np.int64) for c in cuts]
    return found


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Row of the query, row of the vector, and distance, for the ``k`` nearest others of each query."""
    found = []
    squares, last = (vectors**2).sum(1), min(k, len(ids) - 1)
    step = max(1, NUMBERS_AT_ONCE // vectors.size)
    for at in range(0, len(queries), step):
        some = queries[at : at + step]
        # A rough distance first; what can be among the best is measured exactly.
        both = (some**2).sum(1)[:, None] + squares
        rough, slack = both - 2 * some @ vectors.T, 1e-9 * both
        enough = np.partition(rough + slack, last, axis=1)[:, last, None]  # one more than k: a query may meet itself
        q, v = np.nonzero((rough - slack <= enough) & (query_ids[at : at + step, None] != ids))
        score = np.sqrt(((vectors[v] - some[q]) ** 2).sum(1))
        order = np.lexsort((ids[v], score, q))
        q, v, score = q[order], v[order], score[order]
        first = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((q[first] + at, v[first], score[first]))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _reach(placed: DataFrame, size: int, k: int) -> int | None:
    """How many ranges away neighbours lie on the curve that brings them closest; None without queries.

    A sample of the queries is compared with every vector for this.
    """
    sample = placed.where("query").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_QUERIES).select("id", "vector", "ranges").toArrow().combine_chunks()
    if not sample.num_rows:
        return None
    query_ids, queries = sample["id"].to_numpy(), _vectors(sample["vector"].combine_chunks(), size)
    places = np.array(sample["ranges"].to_pylist())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, ranges = batch.column(0).to_numpy(), batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1)
                q, v, score = _best(query_ids, queries, ids, _vectors(batch.column(1), size), k)
                away = np.abs(places[q] - ranges[v]).min(1)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(ids[v]), pa.array(score), pa.array(away.astype(np.int32))], ["query_id", "id", "score", "away"])

    near = placed.select("id", "vector", "ranges").mapInArrow(search, "query_id bigint, id bigint, score double, away int")
    best = near.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))).where(F.col("rank") <= k)
    return int(best.agg(F.ceil(F.coalesce(F.percentile("away", F.lit(SAMPLE_RECALL)), F.lit(0.0)))).first()[0])


def _meetings(placed: DataFrame, reach: int, at_once: int) -> tuple[DataFrame, DataFrame]:
    """Vectors and queries, each with the groups (``curve``, ``range``, ``part``, ``query_part``) where they meet.

    A vector goes to its range of each curve, a query also to those up to ``reach`` away.
    Where more than ``at_once`` of either would meet, as copies of one vector do, both are
    dealt out to parts, and every part of one side meets every part of the other.
    """
    along = placed.select("id", "vector", "query", F.posexplode("ranges").alias("curve", "range"))
    in_reach = Window.partitionBy("curve").orderBy("range").rangeBetween(-reach, reach)
    counts = along.groupBy("curve", "range").agg(F.count("*").alias("n"), F.count_if("query").alias("queries")).withColumn("queries", F.sum("queries").over(in_reach))
    parts = counts.where("queries > 0").select("curve", "range", F.ceil(F.col("n") / at_once).alias("parts"), F.ceil(F.col("queries") / at_once).alias("query_parts"))
    parts = F.broadcast(parts)  # at most CURVES * MOST_RANGES rows

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count))

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    stored = along.select("id", "vector", "curve", "range").join(parts, ["curve", "range"])
    visits = F.explode(F.sequence(F.col("range") - reach, F.col("range") + reach))
    asked = along.where("query").select("id", "vector", "curve", visits.alias("range")).join(parts, ["curve", "range"])
    return (stored.select("id", "vector", "curve", "range", dealt("parts").alias("part"), each("query_parts").alias("query_part")),
            asked.select("id", "vector", "curve", "range", each("parts"), dealt("query_parts")).toDF("query_id", "query_vector", "curve", "range", "part", "query_part"))


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding", at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """Find the ``k`` nearest other vectors (Euclidean) of each query row.

    Vectors are laid along several Hilbert curves, each through other random directions
    and on a shifted grid, and each curve is cut into ranges. Queries visit their own range
    of each curve and its neighbours, where they are compared in double precision; the best
    of all ranges and curves stay. How many neighbouring ranges that takes is learned from
    a sample of queries: few where vectors form clusters, many where they don't.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` (the distance), ties
    by smaller id. Null or zero vectors, those with null or non-finite components or of
    another length than most, and rows without an id take no part. Of rows with one id,
    that with the smallest vector counts; other columns are ignored.
    """
    usable = vectors.where(F.col(id_col).isNotNull() & _usable(F.col(vector_col)))
    sizes = usable.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), "size").first()
    nothing = vectors.sparkSession.createDataFrame([], f"query_id bigint, rank int, `{id_col}` bigint, score double")
    if sizes is None:
        return nothing
    size = sizes["size"]
    chosen = usable.where(F.size(vector_col) == size).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    curves = lay_curves(chosen, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = pa.array(list(curves.ranges(_vectors(batch.column(1), size))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ranges], ["id", "vector", "query", "ranges"])

    kind = chosen.schema["vector"].dataType.simpleString()
    once = chosen.groupBy("id").agg(F.min("vector").alias("vector"), F.max("query").alias("query"))
    placed = materialize(once.mapInArrow(place, f"id bigint, vector {kind}, query boolean, ranges array<int>"), "vectors_on_curves")
    reach = _reach(placed, size, k)
    if reach is None:
        return nothing

    def compare(stored: pa.Table, asked: pa.Table) -> pa.Table:
        ids, query_ids = stored["id"].to_numpy(), asked["query_id"].to_numpy()
        q = v = np.zeros(0, np.int64)
        score = np.zeros(0)
        if len(ids) and len(query_ids):
            q, v, score = _best(query_ids, _vectors(asked["query_vector"].combine_chunks(), size), ids, _vectors(stored["vector"].combine_chunks(), size), k)
        return pa.table({"query_id": query_ids[q], "id": ids[v], "score": score})

    group = ["curve", "range", "part", "query_part"]
    stored, asked = _meetings(placed, reach, at_once)
    found = stored.groupBy(*group).cogroup(asked.groupBy(*group)).applyInArrow(compare, "query_id bigint, id bigint, score double")
    best = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
