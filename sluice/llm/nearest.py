"""Approximate search for the largest inner products, by multi-index hashing.

Vectors get binary codes: centred, rotated by learned rotations that lose little when only
signs are kept, and cut to signs.  The codes are split into short substrings.  Two codes that
differ in at most r bits differ in at most r / m bits in one of m substrings, so looking up
the near values of each substring finds every code within the radius.  Queries with too few
rows within it look further.  What is found is ranked by exact inner products of the original
vectors.

Rows are dealt to blocks and queries visit every block, so each task holds one block and
one block of queries whatever the input.  The rotations and the radius are fitted on a
bounded sample; every row is indexed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.tables import quoted, store

SAMPLE_ROWS = 4000
"""Rows that rotations and radius are fitted on."""
ROTATIONS = 4
"""Independent codes per vector, each with as many bits as there are dimensions."""
RECALL = 0.98
"""Share of the sample's true neighbours that the radius has to reach."""
BLOCK_ROWS = (1024, 65_536)
"""Fewest and most rows in a block."""
TASKS = 24
BITS = np.array([i.bit_count() for i in range(256)], np.uint8)


class Codes:
    """Learned binary codes for vectors, longer vectors counting as nearer."""

    def __init__(self, sample: np.ndarray, longest: float, nearest: int, rounds: int = 20, seed: int = 7) -> None:
        self.longest = longest
        x = self.level(sample)
        self.mean = x.mean(axis=0)
        x = x - self.mean
        random = np.random.default_rng(seed)
        axes = np.linalg.eigh(x.T @ x)[1]
        self.turns = []
        for _ in range(ROTATIONS):
            turn = np.linalg.qr(random.normal(size=(x.shape[1],) * 2))[0]
            for _ in range(rounds):
                # The rotation that brings the vectors closest to their own signs.
                left, _, right = np.linalg.svd(np.sign(x @ axes @ turn).T @ (x @ axes))
                turn = (left @ right).T
            self.turns.append(axes @ turn)
        self.turn = np.hstack(self.turns)
        self.radius = self._radius(sample, nearest)

    def level(self, x: np.ndarray) -> np.ndarray:
        """Vectors made equally long by one more dimension, which leaves inner products with queries as they are."""
        rest = np.sqrt(np.maximum(self.longest**2 - (x * x).sum(axis=1), 0))
        return np.column_stack([x, rest]) / self.longest

    def of(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """Codes as rows of bytes."""
        if query:
            x = np.column_stack([x / np.linalg.norm(x, axis=1)[:, None], np.zeros(len(x))])
        else:
            x = self.level(x)
        return np.packbits((x - self.mean) @ self.turn > 0, axis=1)

    def _radius(self, sample: np.ndarray, nearest: int) -> int:
        """The distance within which the codes of the sample's true neighbours lie."""
        queries = sample[:500]
        product = queries @ sample.T
        product[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
        near = np.argsort(-product, axis=1)[:, :nearest]
        codes, asked = self.of(sample), self.of(queries, True)
        return int(np.quantile(BITS[codes[near] ^ asked[:, None]].sum(axis=2, dtype=np.int64), RECALL))


def as_words(codes: np.ndarray) -> np.ndarray:
    """Codes as rows of 64-bit numbers, filled up with zeros."""
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


class Buckets:
    """The codes of a block's rows, found by the values of their substrings."""

    def __init__(self, codes: np.ndarray, bits: int) -> None:
        self.codes, self.bits, self.words = codes, bits, as_words(codes)
        # As many values for a substring as there are rows, so that most buckets hold few.
        self.parts = max(1, round(bits / max(1, np.log2(max(2, len(codes))))))
        self.width = -(-bits // self.parts)
        # What each bit adds to the number of its substring.
        part = np.arange(bits) * self.parts // bits
        self.weights = np.zeros((bits, self.parts))
        self.weights[np.arange(bits), part] = 2.0 ** (np.arange(bits) - np.searchsorted(part, part))
        values = self._values(codes).ravel()
        self.rows = (np.argsort(values, kind="stable") // self.parts).astype(np.int32)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(values, minlength=self.parts << self.width))])
        changes = np.arange(1 << self.width)
        apart = np.bitwise_count(changes)
        self.changes = changes[np.argsort(apart, kind="stable")]
        self.within = np.cumsum(np.bincount(apart))

    def _values(self, codes: np.ndarray) -> np.ndarray:
        """Each code's substrings as numbers, those of different substrings apart."""
        values = np.unpackbits(codes, axis=1, count=self.bits) @ self.weights
        return values.astype(np.int64) + (np.arange(self.parts) << self.width)

    def looked_up(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows that share a near value of some substring: all within the radius, and some beyond it.

        Where there are more near values than rows, that is every row.
        """
        near = self.changes[:self.within[min(radius // self.parts, self.width)]]
        if len(near) * self.parts >= len(self.codes):
            return np.arange(len(self.codes))
        buckets = (self._values(code[None])[0][:, None] ^ near).ravel()
        first, size = self.starts[buckets], self.starts[buckets + 1] - self.starts[buckets]
        at = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
        found = np.zeros(len(self.codes), bool)
        found[self.rows[at]] = True
        return np.flatnonzero(found)

    def within_radius(self, code: np.ndarray, radius: int, least: int) -> np.ndarray:
        """Rows whose codes differ in at most ``radius`` bits, or in more if fewer than ``least`` do."""
        words = as_words(code[None])[0]
        while True:
            rows = self.looked_up(code, radius)
            rows = rows[np.bitwise_count(self.words[rows] ^ words) @ np.ones(len(words), np.float32) <= radius]
            if len(rows) >= least or radius >= self.bits:
                return rows
            radius += self.parts


def search_block(codes: Codes, ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, row id and inner product of the ``k`` best found rows of a block for each query.

    Each query finds at least ``least`` rows, if the block has as many.
    """
    index, asked = Buckets(codes.of(x), codes.turn.shape[1]), codes.of(queries, True)
    out = []
    for name, query, code in zip(query_ids, queries, asked):
        # One more, as a query may find itself.
        rows = index.within_radius(code, codes.radius, least + 1)
        rows = rows[ids[rows] != name]
        score = (x[rows] * query).sum(axis=1)
        best = np.lexsort((ids[rows], -score))[:k]
        out.append((np.full(len(best), name), ids[rows[best]], score[best]))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.empty(0, int), np.empty(0, int), np.empty(0))


def nearest_vectors(vectors: DataFrame, queries: str, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: up to ``k`` rows with the largest inner products for each query.

    ``queries`` is a condition on ``id`` that picks the rows to search for; a row does not
    find itself.  Ties go to the smaller id.  Ids are unique integers.  Rows take no part if
    their id or vector is null, if the vector is zero or has a null or non-finite component,
    or if it is not as long as most are.
    """
    value = F.col("vector")
    rows = (vectors.select(F.col(quoted(id_col)).cast("long").alias("id"),
                           F.col(quoted(vector_col)).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & F.coalesce(
                F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
                & F.exists(value, lambda v: v != 0)))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if not width:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    rows = store(rows.where(F.size("vector") == width["width"]), "vectors")
    total, longest = rows.agg(F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)))).first()
    sample = np.array([r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()])
    codes = Codes(sample, longest, max(1, min(k, round(k * len(sample) / total), len(sample) - 1)))

    size = min(max(total // TASKS, BLOCK_ROWS[0]), BLOCK_ROWS[1])
    asked = rows.where(queries)
    blocks, turns = -(-total // size), -(-asked.count() // size)
    # Twice an even share of k from every block makes k in all, also where blocks are uneven.
    least = 2 * -(-k // max(1, blocks))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(max(1, n))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))
    left = rows.withColumn("block", deal(blocks)).withColumn("turn", every(turns))
    right = asked.withColumn("turn", deal(turns)).withColumn("block", every(blocks))

    def search(base: pa.Table, looking: pa.Table) -> pa.Table:
        def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return table["id"].to_numpy(), flat.reshape(len(table), -1)

        found = search_block(codes, *unpack(base), *unpack(looking), k, least) if len(base) and len(looking) else ([], [], [])
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], pa.float64())})

    found = (left.groupBy("block", "turn").cogroup(right.groupBy("block", "turn"))
             .applyInArrow(search, "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
