"""Vector clusters, dataset manifests and leaked test items against brute force."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import clusters, decontamination, manifest
from sluice.llm.jobs import document_manifest, leaked_benchmarks, vector_clusters
from tests.oracle import data_dir


def nearest(x, centroids):
    far = ((x[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    return far.argmin(axis=1), far.min(axis=1)


def brute_clusters(x, centroids, rounds):
    for _ in range(rounds):
        best, _ = nearest(x, centroids)
        centroids = np.array([x[best == k].sum(axis=0) // (best == k).sum() if (best == k).any() else c
                              for k, c in enumerate(centroids)])
    return *nearest(x, centroids), centroids


def test_clusters_of_embeddings(spark):
    rows = spark.read.parquet(data_dir("sf0.01") + "/embeddings.parquet").collect()
    rows = [r for r in rows if r.embedding and len(r.embedding) == 64]
    x = np.floor(256 * np.array([r.embedding for r in rows], np.float64)).astype(np.int64)
    first = sorted(range(len(rows)), key=lambda i: sha256(f"2:{rows[i].vec_id}".encode()).hexdigest())[:40]
    best, far, centroids = brute_clusters(x, x[first], 5)
    got = {r.vec_id: r for r in vector_clusters(spark, data_dir("sf0.01")).collect()}
    assert len(got) == len(rows)
    for i, r in enumerate(rows):
        digest = sha256(",".join(map(str, centroids[best[i]].tolist())).encode()).hexdigest()
        assert tuple(got[r.vec_id]) == (r.vec_id, best[i], far[i], far[best == best[i]].sum(), far.sum(), digest)


def test_clusters_with_ties_and_odd_vectors(spark):
    pick = np.random.default_rng(3)
    x = np.concatenate([pick.normal(c, 0.3, (60, 3)) for c in (-5, 0, 4)] + [np.ones((30, 3))])
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 2.0]), (903, [float("nan")] * 3), (904, [float("inf")] * 3), (905, [1e300] * 3)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    whole = np.floor(x * 256).astype(np.int64)
    for k in (1, 5, 300):
        got, centroids = clusters.cluster_vectors(df.repartition(3), F.col("id"), size=3, clusters=k, rounds=4)
        best, far, want = brute_clusters(whole, whole[:k], 4)
        assert centroids == want.tolist()
        assert {r.id: (r.cluster, r.distance) for r in got.collect()} == {i: (best[i], far[i]) for i in range(len(x))}
    none, centroids = clusters.cluster_vectors(df.limit(0), F.col("id"))
    assert none.count() == 0 and centroids == []


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def grow(nodes):
    """All levels of a tree of digests."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([H(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def proof(levels, at):
    out = []
    for level in levels[:-1]:
        first = at // 3 * 3
        out.append((level[first:at], level[at + 1:first + 3]))
        at //= 3
    return out


def leaf(values):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


@pytest.mark.parametrize("height", [1, 7])
def test_manifest_of_documents(spark, height):
    """Low blocks give trees of many levels of blocks even for few documents."""
    rows = [(i * 7 % 1000, None if i % 31 == 0 else "", ["de", None][i % 2], i, f"line {i}\nö\n" if i % 4 else None) for i in range(75)]
    rows += [(2000 + i, "hot", "en", None, "a\nb" * (i % 3)) for i in range(200)] + [(1, "ünique", "en", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(3)
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = {(r.group, r.id): r for r in manifest.check_manifest(docs, docs.columns, {"text": changed}, height=height).collect()}
    assert len(got) == len(rows)
    groups = {}
    for r in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grow([leaf(r) for r in groups[s]]) for s in names}
    top = grow([trees[s][-1][0] for s in names])
    for at, s in enumerate(names):
        for i, r in enumerate(groups[s]):
            path = proof(trees[s], i) + proof(top, at)
            found = leaf((*r[:4], r[4].replace("\n", "") if r[4] and r[0] % 2 == 0 else r[4]))
            same = found == leaf(r)
            for left, right in path:
                found = H(*left, found, *right)
            row = got[s, r[0]]
            assert (row.leaf, row.subroot, row.root) == (leaf(r), trees[s][-1][0], top[-1][0])
            assert row.proof == "".join("".join(a + b) for a, b in path)
            assert row.found_root == found and (found == row.root) == same
    assert manifest.check_manifest(docs.limit(0), docs.columns).count() == 0


def test_manifest_keeps_repeated_and_null_ids(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", "y"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = manifest.check_manifest(docs, docs.columns).collect()
    assert len(got) == 4 and all(r.found_root == r.root for r in got)


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_leaks(text, items, size):
    words, hit, names = plain(text), set(), set()
    for name, item in items:
        item = plain(item)
        n = min(size, len(item))
        passages = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in passages:
                hit |= set(range(i, i + n))
                names.add(str(name))
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("item_words", [500_000, 60, 7])
def test_leaks_match_brute_force(spark, item_words):
    pick = random.Random(8)
    text = lambda n: " ".join(pick.choice("a b c é 1 Über".split()) for _ in range(n))
    items = [(i, text(pick.choice([1, 2, 3, 5, 9, 30]) if i > 3 else 40)) for i in range(12)]
    items = [(i, x) for i, x in items if len(plain(x)) != 1] + [(50, None), (51, "..."), (None, text(20)), (52, items[0][1]), (53, "zz")]
    texts = [None, "", "!!", "zz", "a"] + [text(pick.choice([3, 20, 200])) for _ in range(40)]
    texts += [f"new words, {items[0][1].upper()}; more new words" + " and on" * 40, items[1][1].replace(" ", "-\n")]
    docs = spark.createDataFrame([(i % 30, x, "kept", 5) for i, x in enumerate(texts)], "doc_id long, text string, items string, other int")
    known = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.remove_leaks(docs.repartition(2), known, size=6, item_words=item_words, most_leaked=0.9).collect()
    named = [x for x in items if None not in x]
    want = sorted((i % 30, *brute_leaks(x, named, 6)) for i, x in enumerate(texts))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == want
    cleaned = [r.text for r in got if r.text and r.text.startswith("new words,")]
    assert len(cleaned) == 1 and cleaned[0].endswith("and on") and "more new words" in cleaned[0]
    assert {r.text for r in got if r.n_hit == 0} <= set(texts)
    assert decontamination.remove_leaks(docs.limit(0), known).count() == 0
    assert {r.n_hit for r in decontamination.remove_leaks(docs, known.limit(0)).collect()} == {0}


def test_leaks_in_documents(spark):
    root = data_dir("sf0.01")
    items = [tuple(r) for r in spark.read.parquet(root + "/benchmark.parquet").select("item_id", "text").collect()]
    grams = {}
    for name, item in items:
        words = plain(item)
        for i in range(len(words) - 9):
            grams.setdefault(tuple(words[i:i + 10]), set()).add(str(name))
    got = {r.doc_id: r for r in leaked_benchmarks(spark, root).collect()}
    docs = spark.read.parquet(root + "/documents.parquet").collect()
    for r in docs:
        words, hit, names = plain(r.text), set(), set()
        for i in range(len(words) - 9):
            found = grams.get(tuple(words[i:i + 10]))
            if found:
                hit |= set(range(i, i + 10))
                names |= found
        assert tuple(got[r.doc_id])[1:] == (len(words), len(hit), len(names), H(",".join(sorted(names))), bool(hit))
    assert len(got) == len(docs) and any(r.contaminated for r in got.values())


def test_verified_documents_are_the_unchanged_ones(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()}
    from zlib import crc32
    for r in document_manifest(spark, data_dir("sf0.001")).collect():
        assert r.verified == (crc32(str(r.doc_id).encode()) % 2 == 1 or "\n" not in (texts[r.doc_id] or ""))
