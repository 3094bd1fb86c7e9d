"""Exact search for the vectors with the highest inner product, by distance to pivots.

A few vectors serve as pivots. Every vector is filed under its nearest pivot, in order of its
distance to it. For a query q, a vector v at distance r from pivot p, and D the distance between q
and p, the triangle inequality gives |q - v| >= |D - r|, and so
    q.v = (|q|^2 + |v|^2 - |q - v|^2) / 2 <= (|q|^2 + |v|^2 - (D - r)^2) / 2.
Only vectors in the ring around p where this bound reaches the query's k-th best score so far are
compared. The scores of the pivots themselves give the first such limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardlens.llm.tables import stored

PIVOTS = 64
#: Vectors in one block of a pivot's ring, and queries that are compared with it at once.
BLOCK = 1024
#: Blocks of queries whose best results a task remembers before it hands them on.
REMEMBERED = 64

_RESULT = "query_id long, vec_id long, score double"


def _scaled(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """floor(256 * x) of every component, shorter vectors filled up with 0, and which rows count."""
    rows, valid = np.zeros((len(column), width)), np.zeros(len(column), bool)
    for i, vector in enumerate(column):
        if vector.is_valid and not vector.values.null_count:
            own = np.asarray(vector.values.to_numpy(zero_copy_only=False), np.float64)
            valid[i] = np.isfinite(own).all()
            if valid[i]:
                rows[i, :len(own)] = np.floor(256 * own)
    return rows, valid


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = _squares(vectors)[:, None] + _squares(pivots) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _binary(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def _prepared(embeddings: DataFrame, wanted: Column, width: int) -> DataFrame:
    """Usable vectors as packed whole numbers, with a flag for the queries."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, valid = _scaled(batch.column("embedding"), width)
            yield pa.record_batch([batch.column("vec_id"), batch.column("wanted"),
                                   _binary(list(vectors))],
                                  ["vec_id", "wanted", "vector"]).filter(pa.array(valid))

    return embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.coalesce(wanted, F.lit(False)).alias("wanted"), "embedding").mapInArrow(
        read, "vec_id long, wanted boolean, vector binary")


def _rings(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Blocks of vectors of one pivot that follow each other in distance to it."""
    width = pivots.shape[1]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.frombuffer(b"".join(batch.column("vector").to_pylist())).reshape(-1, width)
            far = _distances(own, pivots)
            yield pa.record_batch([batch.column("vec_id"), pa.array(far.argmin(1), pa.int32()),
                                   pa.array(far.min(1)), batch.column("vector")],
                                  ["vec_id", "pivot", "distance", "vector"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot = batch.column("pivot").to_numpy()
            cuts = np.union1d(np.flatnonzero(np.diff(pivot)) + 1, np.arange(0, len(pivot), BLOCK))
            for a, b in zip(cuts, [*cuts[1:], len(pivot)]):
                part = batch.slice(a, b - a)
                packed = b"".join(part.column("vector").to_pylist())
                yield pa.record_batch([
                    pa.array(pivot[a:a + 1]), _binary([part.column("vec_id").to_numpy()]),
                    _binary([part.column("distance").to_numpy()]), pa.array([packed], pa.binary())],
                    ["pivot", "ids", "distances", "vectors"])

    order = ["pivot", "distance", "vec_id"]
    return (vectors.select("vec_id", "vector")
            .mapInArrow(file, "vec_id long, pivot int, distance double, vector binary")
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(block, "pivot int, ids binary, distances binary, vectors binary"))


def _query_blocks(vectors: DataFrame, pivots: np.ndarray, pivot_ids: np.ndarray,
                  k: int) -> DataFrame:
    """The queries in blocks, each with the k-th best score it has among the pivots."""
    width = pivots.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK):
                part = batch.slice(a, BLOCK)
                ids = part.column("vec_id").to_numpy()
                packed = b"".join(part.column("vector").to_pylist())
                scores = np.frombuffer(packed).reshape(-1, width) @ pivots.T
                scores[ids[:, None] == pivot_ids] = -np.inf
                least = (np.sort(scores, 1)[:, -k] if len(pivots) >= k
                         else np.full(len(ids), -np.inf))
                yield pa.record_batch([_binary([ids]), _binary([least]),
                                       pa.array([packed], pa.binary())],
                                      ["query_ids", "least", "queries"])

    return vectors.where("wanted").select("vec_id", "vector").coalesce(8).mapInArrow(
        run, "query_ids binary, least binary, queries binary")


class _Best:
    """The k best results so far of each query of a block."""

    def __init__(self, row: dict, pivots: np.ndarray, k: int):
        self.ids = np.frombuffer(row["query_ids"], np.int64)
        self.vectors = np.frombuffer(row["queries"]).reshape(-1, pivots.shape[1])
        self.least = np.frombuffer(row["least"]).copy()
        self.squares = _squares(self.vectors)
        self.far = _distances(self.vectors, pivots)
        self.scores = np.full((len(self.ids), k), -np.inf)
        self.found = np.full((len(self.ids), k), np.iinfo(np.int64).max)

    def compare(self, row: dict) -> None:
        distances = np.frombuffer(row["distances"])
        vectors = np.frombuffer(row["vectors"]).reshape(len(distances), -1)
        reach = np.sqrt(np.maximum(
            self.squares + _squares(vectors).max() - 2 * self.least, 0)) * (1 + 1e-9) + 1e-3
        middle = self.far[:, row["pivot"]]
        first = np.searchsorted(distances, middle - reach)
        last = np.searchsorted(distances, middle + reach, "right")
        open_ = np.flatnonzero(first < last)
        if not len(open_):
            return
        ring = slice(first[open_].min(), last[open_].max())
        ids = np.frombuffer(row["ids"], np.int64)[ring]
        scores = self.vectors[open_] @ vectors[ring].T
        scores[self.ids[open_][:, None] == ids] = -np.inf
        scores = np.concatenate([self.scores[open_], scores], 1)
        ids = np.concatenate([self.found[open_], np.broadcast_to(ids, (len(open_), len(ids)))], 1)
        order = np.lexsort((ids, -scores))[:, :self.scores.shape[1]]
        self.scores[open_] = np.take_along_axis(scores, order, 1)
        self.found[open_] = np.take_along_axis(ids, order, 1)
        self.least = np.maximum(self.least, self.scores[:, -1])

    def rows(self) -> pa.RecordBatch:
        known = np.isfinite(self.scores)
        return pa.record_batch([
            pa.array(np.broadcast_to(self.ids[:, None], known.shape)[known]),
            pa.array(self.found[known]), pa.array(self.scores[known])],
            ["query_id", "vec_id", "score"])


def top_inner_products(embeddings: DataFrame, wanted: Column, k: int) -> DataFrame:
    """The k rows with the highest inner product for every row that `wanted` selects.

    Takes vec_id and embedding; other columns are ignored. Components count as floor(256 * x).
    Returns query_id, rank from 1, vec_id and score; equal scores go by vec_id, and a query has
    fewer rows if there are fewer others. Vectors that are null or hold null or non-finite
    components take no part, shorter ones are filled up with 0, and rows with the query's own
    vec_id are no results of it.
    """
    spark = embeddings.sparkSession
    width = embeddings.agg(F.max(F.size("embedding"))).first()[0] or 0
    vectors = stored(_prepared(embeddings, wanted, max(1, width)), "vectors")
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    if not chosen:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = np.frombuffer(b"".join(r.vector for r in chosen)).reshape(len(chosen), -1)
    pivot_ids = np.array([r.vec_id for r in chosen])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, _Best] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if row["query_ids"] not in best:
                    if len(best) >= REMEMBERED:
                        yield best.pop(next(iter(best))).rows()
                    best[row["query_ids"]] = _Best(row, pivots, k)
                best[row["query_ids"]].compare(row)
        for own in best.values():
            yield own.rows()

    # Every block of queries goes to every part; each ring is in one part.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    queries = _query_blocks(vectors, pivots, pivot_ids, k).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    rings = _rings(vectors, pivots).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))
    found = rings.join(queries, "part").drop("part").mapInArrow(search, _RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
