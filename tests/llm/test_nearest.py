"""Nearest vectors: recall against brute force, ties, repeated and odd vectors."""

import numpy as np

from sluice.llm.nearest import BITS, Buckets, Codes, nearest_vectors
from tests.oracle import data_dir


def brute(ids, x, query, k):
    score = (x * x[ids == query]).sum(axis=1)
    order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:k]
    return [(int(ids[i]), float(score[i])) for i in order]


def test_recall_on_documents(spark):
    df = spark.read.parquet(data_dir("sf0.1") + "/embeddings.parquet")
    rows = df.collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    got = {}
    for r in nearest_vectors(df, "id % 20 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    hits = [len(set(got[q]) & set(brute(ids, x, q, 20))) for q in ids[ids % 20 == 0]]
    assert len(hits) == len(got) and np.mean(hits) >= 0.9 * 20


def test_lengths_ties_and_odd_vectors(spark):
    random = np.random.default_rng(1)
    x = random.normal(size=(400, 6)) * random.uniform(0.1, 5, (400, 1))
    x[100:160] = x[40]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, [0.0] * 6), (1002, [1.0, None] + [0.0] * 4), (1003, [float("nan")] * 6),
           (1004, [float("inf")] + [0.0] * 5), (1005, [1.0]), (None, [9.0] * 6), (1006, [])]
    df = spark.createDataFrame(rows + [(*r, 0) for r in odd], "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in nearest_vectors(df, "id % 20 = 0", k=10).orderBy("query_id", "rank").collect():
        assert r.rank == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append((r.id, r.score))
    ids = np.arange(400)
    assert set(got) == set(range(0, 400, 20)) and all(len(v) == 10 for v in got.values())
    assert np.mean([len(set(got[q]) & set(brute(ids, x, q, 10))) for q in got]) >= 9
    assert [i for i, _ in got[40]] == [i for i, _ in brute(ids, x, 40, 10)]
    few = nearest_vectors(df.where("vec_id < 5"), "id = 0").collect()
    assert sorted(r.id for r in few) == [1, 2, 3, 4]
    assert nearest_vectors(df.limit(0), "id = 0").count() == 0


def test_buckets_find_every_code_within_the_radius():
    random = np.random.default_rng(2)
    for rows, bits in ((1, 28), (300, 28), (3000, 100)):
        codes = np.packbits(random.integers(0, 2, (rows, bits), np.uint8), axis=1)
        index = Buckets(codes, bits)
        for code in codes[:20]:
            distance = BITS[codes ^ code].sum(axis=1, dtype=int)
            for radius in (0, 7, bits // 3, bits):
                assert set(np.flatnonzero(distance <= radius)) == set(index.within_radius(code, radius, 1))
            assert len(index.within_radius(code, 0, 25)) >= min(25, rows)


def test_clustered_vectors_leave_most_rows_untouched(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(300, 32))
    x = centres[np.arange(12_000) % 300] + random.normal(size=(12_000, 32)) * 0.15
    codes = Codes(x[:4000], np.linalg.norm(x, axis=1).max(), 10)
    index = Buckets(codes.of(x), codes.turn.shape[1])
    touched = [len(index.looked_up(code, codes.radius)) for code in codes.of(x[:50], True)]
    assert np.mean(touched) < 0.3 * len(x)
    ids = np.arange(len(x))
    got = {}
    for r in nearest_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"),
                             "id < 60").collect():
        got.setdefault(r.query_id, set()).add(r.id)
    hits = [len(got[q] & {i for i, _ in brute(ids, x, q, 20)}) for q in range(60)]
    assert all(len(v) == 20 for v in got.values()) and np.mean(hits) >= 0.9 * 20
