"""Packing: every token once, no gaps, little padding, ids equal to those of the whole text."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from sluice.llm.packing import fill, pack_documents
from tests.oracle import data_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_differencing_fills_evenly():
    sizes = [int(x) for x in np.random.default_rng(3).integers(1, 512, 900)]
    dealt = fill(sizes, 2048)
    assert sorted(i for w in dealt for i in w) == list(range(900))
    sums = [sum(sizes[i] for i in w) for w in dealt]
    assert max(sums) <= 2048 and sum(sums) / (len(sums) * 2048) > 0.98
    assert fill([], 2048) == [] and fill([2048, 1], 2048) == [[0], [1]] or fill([2048, 1], 2048) == [[1], [0]]


def check(df, rows, capacity=2048):
    library = Tokenizer.from_file(FILE)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(df, FILE).collect():
        assert len(r.ids) == 4 * r.length > 0
        pieces[r.doc].append((r.start, bytes(r.ids), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in rows:
        found = sorted(pieces[doc])
        ids = np.frombuffer(b"".join(x for _, x, _ in found), "<u4")
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [s for s, _, _ in found] == np.cumsum([0] + [len(x) // 4 for _, x, _ in found])[:-1].tolist()
        assert all(n == len(ids) for _, _, n in found)
    for found in sequences.values():
        ends = np.cumsum([n for _, n in sorted(found)])
        assert [o for o, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= capacity
    return sum(n for f in sequences.values() for _, n in f) / (len(sequences) * capacity)


def test_documents_come_back_whole(spark):
    df = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    assert check(df, [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]) > 0.95


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "A<|endoftext|>b <|ENDOFTEXT|> x"), (4, "don't. it's, I'LL!! é́. İ. ΣΣ a.b"),
            (5, "   x\u0085y \x1c z"), (6, "word. " * 5000), (7, "x,,, 12.5% $$a a$ \U0001F600."), (8, "one")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string")
    check(df, rows)
    assert pack_documents(df.limit(0), FILE).count() == 0
