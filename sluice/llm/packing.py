"""Packing of tokenized documents into fixed-size training sequences.

Documents are cut into full sequences and a tail.  Tails are cut into pieces and dealt to
windows by Karmarkar-Karp differencing: every piece starts as a partition of its own, and
the two partitions that are least even are merged with their sums opposed, until one near
even partition is left.  The number of windows starts at the least possible and rises while
any window exceeds the capacity.  Each task packs what it reads, a bounded group at a time,
so nothing is shuffled and memory does not depend on the input.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm.tables import quoted

CAPACITY = 2048
END_OF_TEXT = 1
PIECE_TOKENS = 512
"""Longest piece of a tail; shorter pieces pack closer and tear documents more."""
GROUP_WINDOWS = 128
"""Windows filled at once."""
WORD_END = "</w>"
"""How the last token of a run of letters ends in vocabularies that tell word ends."""
MARKS = b".,;:!?#$%&*|"
MAX_CACHED_WORDS = 1_000_000
TEXT_BYTES = 2_000_000
"""Bytes of text that are encoded together."""


class TokenIds(dict):
    """Words' token ids as little-endian 32-bit bytes, kept in a bounded cache.

    Tokenizers that drop white space and never join across it give a text the ids of its
    words in turn, so each distinct word has to be encoded only once.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.folds_case = self._ids("WORD") == self._ids("word")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def words(self, text: bytes) -> list[bytes]:
        """The words of a text, in lower case if the tokenizer ignores case.

        Texts with ``<|`` stay as they are, as special tokens are told apart by case.
        """
        return (text.lower() if self.folds_case and b"<|" not in text else text).split()

    def learn(self, texts: list[list[bytes]]) -> None:
        """Put the words that are not in the cache into it."""
        new = set().union(*texts).difference(self)
        if len(self) + len(new) > MAX_CACHED_WORDS:
            self.clear()
            new = set().union(*texts)
        # Marks after a word are tokens of their own, so "word", "word," and "word." share one encoding.
        marked = [(w, core, w[len(core):]) for w in new if len(core := w.rstrip(MARKS)) < len(w) and core[-1:].isalpha()]
        new.difference_update([w for w, _, _ in marked])
        new.update([core for _, core, _ in marked if core not in self], [mark for _, _, mark in marked if mark not in self])
        words = {w: w.decode() for w in new}
        letters = [w for w, text in words.items() if text.isalpha()]
        if self._encode_letters(letters, " ".join([words[w] for w in letters])):
            new.difference_update(letters)
        self._encode(list(new))
        self.update([(w, self[core] + self[mark]) for w, core, mark in marked])

    def _encode_letters(self, new: list[bytes], text: str) -> bool:
        """Encode distinct words of letters; False if their ids do not show where words end.

        This is faster than ``_encode``, which needs to know where in the text each token stands.
        """
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(new):
            return False
        data, ends = ids.tobytes(), (4 * ends).tolist()
        self.update([(w, data[a:b]) for w, a, b in zip(new, [0, *ends], ends)])
        return True

    def _encode(self, new: list[bytes]) -> None:
        """Encode distinct words as one text and cut its ids at their bounds."""
        if not new:
            return
        words = [w.decode() for w in new]
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids, at = np.array(found.ids, "<u4"), np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
        starts = np.cumsum([0] + [len(w) + 1 for w in words])
        bounds = (4 * np.searchsorted(at, starts)).tolist()
        data = ids.tobytes()
        self.update((w, data[a:b]) for w, a, b in zip(new, bounds, bounds[1:]))

    def of(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text."""
        words = [self.words(x) for x in texts]
        self.learn(words)
        return [b"".join(map(self.__getitem__, w)) for w in words]


@cache
def token_ids(path: str) -> TokenIds:
    """One cache for all tasks of a Python worker."""
    return TokenIds(path)


def spread(sizes: list[int], windows: int) -> list[list[int]]:
    """Positions of ``sizes`` in each of ``windows`` lists whose sums are nearly equal."""
    left, right = list(range(len(sizes))), [-1] * len(sizes)
    heap = []
    for i, size in enumerate(sizes):
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[-1], nodes[-1] = size, i
        heap.append((-size if windows > 1 else 0, i, sums, nodes))
    heapify(heap)
    while len(heap) > 1:
        _, _, sums, nodes = heappop(heap)
        _, order, more, others = heappop(heap)
        sums, more, others = sums + more[::-1], None, others[::-1]
        both = np.flatnonzero((nodes >= 0) & (others >= 0))
        left.extend(nodes[both].tolist())
        right.extend(others[both].tolist())
        nodes = np.maximum(nodes, others)
        nodes[both] = np.arange(len(left) - len(both), len(left))
        by_sum = np.argsort(sums, kind="stable")
        sums = sums[by_sum]
        heappush(heap, (int(sums[0] - sums[-1]), order, sums - sums[0], nodes[by_sum]))
    out = []
    for node in heap[0][3].tolist() if heap else []:
        found, stack = [], [node] if node >= 0 else []
        while stack:
            at = stack.pop()
            if right[at] < 0:
                found.append(at)
            else:
                stack += [left[at], right[at]]
        out.append(found)
    return out


def fill(sizes: list[int], capacity: int) -> list[list[int]]:
    """Deal sizes to the fewest near-equal windows, by differencing, that hold them."""
    windows = -(-sum(sizes) // capacity)
    while True:
        dealt = spread(sizes, windows)
        if all(sum(sizes[i] for i in w) <= capacity for w in dealt):
            return [w for w in dealt if w]
        windows += 1


def _encoded(batches: Iterator[pa.RecordBatch], ids_of: TokenIds) -> Iterator[tuple[tuple[int, int], bytes]]:
    """Document ids with their places, and token ids, a few texts at a time."""
    docs, texts, held = [], [], 0
    for batch in batches:
        for doc, place, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(1)):
            docs.append((doc, place))
            texts.append(text.as_py() or b"")
            held += len(texts[-1])
            if held >= TEXT_BYTES:
                yield from zip(docs, ids_of.of(texts))
                docs, texts, held = [], [], 0
    yield from zip(docs, ids_of.of(texts))


PIECES = "doc long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _pack(path: str, capacity: int, piece: int, end: int):
    """Pieces of the documents of one task, in whole groups of sequences."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        closing = np.array([end], "<u4").tobytes()
        sequence, at_place = None, None
        full, tails, held = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence, full, tails, held
            out = []
            for window in [[x] for x in full] + [[tails[i] for i in w] for w in fill([len(x[2]) // 4 for x in tails],
                                                                                      capacity)]:
                offset = 0
                for doc, start, ids, total in window:
                    out.append((doc, start, len(ids) // 4, ids, total, sequence, offset))
                    offset += len(ids) // 4
                sequence += 1
            full, tails, held = [], [], 0
            return pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*out), [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3)],
                ["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for (doc, place), ids in _encoded(batches, token_ids(path)):
            if place != at_place or sequence is None:
                if full or tails:
                    yield flush()
                sequence, at_place = (TaskContext.get().partitionId() if place is None else place) << 28, place
            ids += closing
            total = len(ids) // 4
            tail = total - total % capacity
            full += [(doc, at, ids[4 * at:4 * (at + capacity)], total) for at in range(0, tail, capacity)]
            tails += [(doc, at, ids[4 * at:4 * min(at + piece, total)], total) for at in range(tail, total, piece)]
            held += total - tail
            if held >= GROUP_WINDOWS * capacity or len(full) >= GROUP_WINDOWS:
                yield flush()
        if full or tails:
            yield flush()

    return rows


def stored_place(docs: DataFrame) -> Column | None:
    """For rows read from files that Spark wrote: a number that follows the order of the files, and of large stretches in one.

    None for rows that are worked out from others, which have no such place.
    """
    try:
        docs.select("_metadata.file_name")
    except AnalysisException:
        return None
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    return F.coalesce(number, F.lit(0)) * 2 ** 14 + F.floor(F.col("_metadata.file_block_start") / 2 ** 24)


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, piece: int = PIECE_TOKENS, end: int = END_OF_TEXT,
                   place: Column | None = None) -> DataFrame:
    """Pieces of tokenized documents and their places in sequences of up to ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file, on every machine, for which white space
    always ends a token.  A document's tokens are those of its text, then ``end``; a null
    or empty text has only ``end``.  One row per piece: ``doc, start, length, ids,
    doc_tokens, sequence_id, offset``, with ids as little-endian 32-bit numbers.  Every
    token lies in exactly one piece, and the pieces of a sequence leave no gaps.  Repeated
    rows are packed again.

    Sequences are numbered as documents are read.  If these lie in files in an order that is to
    last, ``place`` gives each file (or stretch of one) its number, see ``stored_place``.
    """
    return docs.select(F.col(quoted(id_col)).cast("long").alias("doc"),
                       F.col(quoted(text_col)).cast("binary").alias("data"),
                       (F.lit(None) if place is None else place).cast("long").alias("place")).mapInArrow(
        _pack(tokenizer, capacity, piece, end), PIECES)
