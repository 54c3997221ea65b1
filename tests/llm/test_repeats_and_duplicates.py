"""Repeated passages and near duplicates against brute force, on texts built here."""

import random
from itertools import combinations

from sluice.llm.components import connected_components
from sluice.llm.near_duplicates import near_duplicate_groups
from sluice.llm.repeats import remove_repeats

ODD = [None, "", " \n\t", "one", "ONE", "a b c d", "a b c d e", "A b c d e", "same " * 300, "same " * 200]


def corpus(seed=5):
    """Random texts, copies with changed words at several rates, and a passage that many share."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    text = lambda n: [pick.choice(vocabulary) for _ in range(n)]
    shared, base, out = text(70), text(200), list(ODD)
    for i in range(60):
        words = text(pick.choice([8, 30, 60, 150, 400]))
        if i % 3 == 0:
            at = pick.randrange(len(words))
            words[at:at] = shared[pick.randrange(15):]
        out.append(" ".join(words))
        changed = [w if pick.random() > pick.choice([0, 0.01, 0.03, 0.06]) else "new" + w for w in (words, base)[i % 2]]
        out.append("\n".join(changed).upper() if i % 5 == 0 else "  ".join(changed))
    pick.shuffle(out)
    return out


def frame(spark, texts):
    return spark.createDataFrame([(3 * i + 1, x, "x", 0) for i, x in enumerate(texts)],
                                 "doc_id long, text string, spans string, n_words int").repartition(3)


def test_repeated_windows_are_cut(spark):
    texts = corpus()
    got = {r.doc_id: r for r in remove_repeats(frame(spark, texts)).collect()}
    seen = {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        cut = {k + j for k, w in enumerate(windows) if seen.get(w, i) < i for j in range(50)}
        for w in windows:
            seen.setdefault(w, i)
        row = got[3 * i + 1]
        assert (row.n_words, row.n_removed, row.spans) == (len(words), len(cut), "x")
        assert (row.text or "").split() == [w for k, w in enumerate(words) if k not in cut]
        assert cut or row.text == text
    assert remove_repeats(frame(spark, texts).limit(0)).count() == 0


def test_rows_that_share_an_id_keep_their_own_words(spark):
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("a", 80)), (2, text("a", 80)), (2, " " + text("b", 90)), (2, text("c", 10)), (2, text("d", 60)), (2, text("d", 60)),
            (3, text("b", 90) + " end"), (None, text("a", 80))]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    expected = [(1, rows[0][1], 0), (2, "", 80), (2, rows[2][1], 0), (2, rows[3][1], 0), (2, rows[4][1], 0), (2, rows[5][1], 0),
                (3, "end", 90), (None, rows[7][1], 0)]
    assert sorted(map(str, ((r.doc_id, r.text, r.n_removed) for r in got))) == sorted(map(str, expected))


def test_groups_match_all_pairs(spark):
    texts = corpus(6)
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))

    def find(x):
        return x if root[x] == x else find(root[x])

    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = {r.doc: (r.n_shingles, r.component) for r in near_duplicate_groups(frame(spark, texts)).collect()}
    assert got == {3 * i + 1: (len(s), 3 * find(i) + 1) for i, s in enumerate(sets)}
    assert len({c for _, c in got.values()}) < len(texts) - 20


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (50, 50)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}
