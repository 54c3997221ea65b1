"""Token counts against the tokenizer library itself."""

import os

from tokenizers import Tokenizer, models

from sluice.llm.token_counts import SPACE, PieceCounts, count_tokens, read_vocabulary
from tests.oracle import data_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_match_the_library(spark):
    vocabulary = read_vocabulary(MODEL)
    pieces = [("<unk>", min(vocabulary.values()))] + [(f"<0x{i:02X}>", min(vocabulary.values())) for i in range(256)]
    library = Tokenizer(models.Unigram(pieces + list(vocabulary.items()), unk_id=0, byte_fallback=True))
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").limit(60).collect()]
    texts += [(-1, "ᚠᛇᚻ x\U0001F600\U0001F9FFy  aaaaaaaaaaaa\tzzzz\n\n"), (-2, ""), (-3, None), (-4, "word " * 3000),
              (-5, "a\n\n\nb"), (-6, "def f():\r\n\tif x:\r\n        return  1\n" + " " * 40), (-7, " \n "), (-8, "▁a\0\v\f\x85 b▁▁"),
              (-9, "x" * 500 + "\u3000\xa0" * 3)]
    df = spark.createDataFrame([(*x, 1) for x in texts], "doc_id long, text string, n_tokens int")
    got = {r.doc: (r.n_words, r.n_tokens) for r in count_tokens(df, MODEL).collect()}
    for doc, text in texts:
        whole = library.encode(SPACE + text.replace(" ", SPACE)).ids if text else []
        assert got[doc] == (len((text or "").encode().split()), len(whole)), doc
    assert got[-5] == (2, 5)
    assert count_tokens(df.limit(0), MODEL).count() == 0


def test_pieces_across_words_and_lines():
    counts = PieceCounts({SPACE: -5.0, "a": -5.0, "b": -5.0, "\n": -5.0, "a" + SPACE + "b": -1.0, "b\na": -1.0})
    assert [counts.of(x) for x in (b"a b", b"b\na", b"a b\na", b"a\tb")] == [1, 1, 3, 3]
