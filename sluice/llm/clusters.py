"""Clusters of vectors around moving centroids, with few exact distances.

Every vector is stored with an approximation: per component the number of the cell, one of
``CELLS`` between the smallest and the largest value there.  For each centroid a table
gives the least and the greatest distance of every cell, so a vector's distance to a centroid lies
between two sums of table entries.  A centroid is out of the question if its least distance
exceeds another's greatest.  Only where several remain is the full vector fetched and compared.

A cluster's sum changes only by vectors that move, so full vectors of the others are not
fetched for the new centroids either.

Components are whole numbers and so are centroids: all sums are exact, and the result does not
depend on how Spark splits the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import quoted, store

CLUSTERS = 40
ROUNDS = 5
SCALE = 256
CELLS = 32
LARGEST = 2 ** 27
"""Scaled components of this size or more are out of range: squared distances would not fit 64 bits."""
ROWS_AT_ONCE = 4096


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``id, vector`` of the usable rows, with components as whole numbers: floor(scale * x)."""
    vector = F.col(quoted(vector_col)).cast("array<double>")
    scaled = F.transform(vector, lambda x: F.floor(x * F.lit(float(scale))))
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x * scale) < LARGEST))
    return (vectors.where(F.coalesce(usable, F.lit(False)))
            .select(F.col(quoted(id_col)).alias("id"), scaled.cast("array<int>").alias("vector")))


class Cells:
    """The cells of each component: equal parts of its range."""

    def __init__(self, low: np.ndarray, high: np.ndarray) -> None:
        self.width = np.maximum((high - low) // CELLS + 1, 1)
        self.low = low

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.low) // self.width).astype(np.uint8)

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance by component, cell and centroid."""
        start = self.low[:, None] + self.width[:, None] * np.arange(CELLS)
        before = start[:, :, None] - centroids.T[:, None, :]
        after = before + (self.width - 1)[:, None, None]
        inside = (before <= 0) & (after >= 0)
        before, after = before ** 2, after ** 2
        return np.where(inside, 0, np.minimum(before, after)), np.maximum(before, after)


def _matrix(column: pa.Array, dtype, size: int) -> np.ndarray:
    """The rows of a binary column of equal lengths as a matrix, without a copy."""
    width = size * np.dtype(dtype).itemsize
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[0] + len(column) * width].view(dtype).reshape(-1, size)


def nearest(cells: np.ndarray, vectors: np.ndarray, tables: tuple[np.ndarray, np.ndarray], centroids: np.ndarray) -> np.ndarray:
    """The number of the nearest centroid of each vector, the smaller one on a tie."""
    least = np.zeros((len(cells), len(centroids)), np.int64)
    greatest = least.copy()
    for i in range(cells.shape[1]):
        least += tables[0][i][cells[:, i]]
        greatest += tables[1][i][cells[:, i]]
    possible = least <= greatest.min(axis=1)[:, None]
    best = possible.argmax(axis=1)
    open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
    row, centroid = np.nonzero(possible[open_rows])
    exact = np.full((len(open_rows), len(centroids)), np.iinfo(np.int64).max)
    difference = vectors[open_rows[row]].astype(np.int64) - centroids[centroid]
    exact[row, centroid] = np.einsum("ij,ij->i", difference, difference)
    best[open_rows] = exact.argmin(axis=1)
    return best


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part, _matrix(part.column(1), np.uint8, size), _matrix(part.column(2), np.int32, size)


def _approximate(cells: Cells, size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.asarray(batch.column(1).flatten(), np.int64).reshape(-1, size)
            pack = lambda x: pa.array([r.tobytes() for r in x], pa.binary())
            yield pa.record_batch([batch.column(0), pack(cells.of(vectors)), pack(vectors.astype(np.int32))], ["id", "cells", "vector"])

    return rows


def _moves(cells: Cells, before: np.ndarray | None, after: np.ndarray, size: int):
    """What each task's moving vectors add to the clusters' counts and sums, or take away."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(after), np.int64), np.zeros(after.shape, np.int64)
        old_tables, new_tables = before is not None and cells.tables(before), cells.tables(after)
        for _, codes, vectors in _blocks(batches, size):
            new = nearest(codes, vectors, new_tables, after)
            old = nearest(codes, vectors, old_tables, before) if old_tables else np.full(len(new), -1)
            moved = np.flatnonzero(new != old)
            full = vectors[moved].astype(np.int64)
            for at, sign in ((new[moved], 1), (old[moved], -1)):
                there = at >= 0
                np.add.at(count, at[there], sign)
                np.add.at(total, at[there], sign * full[there])
        used = np.flatnonzero(count.astype(bool) | total.any(axis=1))
        yield pa.record_batch([pa.array(used, pa.int32()), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
                              ["cluster", "n", "total"])

    return rows


def _distances(cells: Cells, centroids: np.ndarray, size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = cells.tables(centroids)
        for part, codes, vectors in _blocks(batches, size):
            best = nearest(codes, vectors, tables, centroids)
            difference = vectors.astype(np.int64) - centroids[best]
            yield pa.record_batch([part.column(0), pa.array(best, pa.int32()), pa.array(np.einsum("ij,ij->i", difference, difference))],
                                  ["id", "cluster", "distance"])

    return rows


def cluster_vectors(vectors: DataFrame, first: Column, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64,
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, list[list[int]]]:
    """``id, cluster, distance`` of every usable vector, and the final centroids by cluster number.

    ``distance`` is squared.  Centroids start as the vectors with the smallest ``first``, an expression over
    ``id``, in that order; there are fewer if there are fewer vectors.  In each of ``rounds`` rounds every
    vector joins its nearest centroid (the smaller number on a tie), then each cluster that is not empty
    moves to the mean of its vectors, rounded down.

    Vectors of another size, and those that are null or hold null, non-finite or out-of-range
    components, are left out.  Rows that repeat an id count one by one.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, id_col, vector_col, size, scale)
    start = whole.orderBy(first, "vector").limit(clusters).select("vector").collect()
    out = "id {}, cluster int, distance long".format(whole.schema["id"].dataType.simpleString())
    if not start:
        return spark.createDataFrame([], out), []
    ends = whole.agg(*[f(F.col("vector")[i]) for f in (F.min, F.max) for i in range(size)]).first()
    cells = Cells(np.array(ends[:size], np.int64), np.array(ends[size:], np.int64))
    schema = out.split(",")[0] + ", cells binary, vector binary"
    table = store(whole.mapInArrow(_approximate(cells, size), schema), "vector-cells")

    before, centroids = None, np.array([r.vector for r in start], np.int64)
    count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for _ in range(rounds):
        moves = table.mapInArrow(_moves(cells, before, centroids, size), "cluster int, n long, total array<long>")
        for r in moves.groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(size)]).collect():
            count[r[0]] += r[1]
            total[r[0]] += np.array(r[2:], np.int64)
        before, some = centroids, np.maximum(count, 1)[:, None]
        centroids = np.where(count[:, None] > 0, total // some, centroids)
    return table.mapInArrow(_distances(cells, centroids, size), out), centroids.tolist()
