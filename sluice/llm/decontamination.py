"""Removal of test questions that have leaked into training text.

The words of all test items go into one suffix automaton, whose states stand for every
run of words that some item has.  Training text is streamed through it word by word; the
automaton keeps the length of the longest item passage that ends at each word.  Where it
reaches the window size, or a whole shorter item, the passage is a leak.

Most text shares nothing with the items, so only stretches whose every ``GRAM`` words in a
row occur in some item are streamed.  No leak lies outside of them.

Words are runs of letters and digits, and of characters beyond ASCII; case does not count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.tables import quoted, store, without
from sluice.llm.words import text_bytes, windows, word_ids

WINDOW_WORDS = 10
GRAM = 4
ITEM_WORDS = 500_000
"""Words of test items in one automaton; more items take more passes over the text."""


def _plain_bytes() -> np.ndarray:
    """For every byte the one it counts as: small letters for capitals, a space for punctuation."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    word = (table >= 128) | (table >= 48) & (table < 58) | (table >= 97) & (table < 123)
    return np.where(word, table, 32).astype(np.uint8)


PLAIN = _plain_bytes()


class Automaton:
    """The runs of words that occur in a set of items, and the items that have each window."""

    def __init__(self, items: list[tuple[str, np.ndarray]], size: int) -> None:
        """``items`` are names and word ids; ``size`` is the length of a window."""
        self.size, self.steps, self.link, self.length = size, [{}], [-1], [0]
        self.whole: dict[int, list[tuple[int, str]]] = {}
        self.names: dict[int, set[str]] = {}
        self.grams: dict[int, np.ndarray] = {}
        for _, words in items:
            state = 0
            for word in words.tolist():
                state = self._extend(state, word)
        grams: dict[int, list[np.ndarray]] = {}
        for name, words in items:
            self._name(name, words.tolist())
            n = min(GRAM, len(words))
            grams.setdefault(n, []).append(windows(words, n))
        self.grams = {n: np.unique(np.concatenate(x)) for n, x in grams.items() if n}

    def _new(self, length: int, like: int | None = None) -> int:
        self.steps.append({} if like is None else dict(self.steps[like]))
        self.link.append(0 if like is None else self.link[like])
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state that ``word`` leads to, parted from longer runs that end alike."""
        target = self.steps[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._new(self.length[state] + 1, target)
        self.link[target] = part
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, state: int, word: int) -> int:
        if word in self.steps[state]:
            return self._split(state, word)
        new = self._new(self.length[state] + 1)
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.link[state]
        self.link[new] = self._split(state, word) if state >= 0 else 0
        return new

    def _window(self, state: int) -> int:
        """The state of the last ``size`` words of a run of at least that length."""
        while self.length[self.link[state]] >= self.size:
            state = self.link[state]
        return state

    def _name(self, name: str, words: list[int]) -> None:
        """Note at each window, or at the end of a shorter item, that ``name`` has it."""
        state = 0
        for i, word in enumerate(words, 1):
            state = self.steps[state][word]
            if i >= self.size:
                self.names.setdefault(self._window(state), set()).add(name)
        if 0 < len(words) < self.size:
            self.whole.setdefault(state, []).append((len(words), name))

    def stretches(self, words: np.ndarray) -> list[tuple[int, int]]:
        """Runs of words that are covered by known grams."""
        depth = np.zeros(len(words) + 1, np.int64)
        for n, known in self.grams.items():
            found = windows(words, n)
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            hits = np.flatnonzero(known[at] == found)
            depth[hits] += 1
            depth[hits + n] -= 1
        covered = np.concatenate([[False], np.cumsum(depth[:-1]) > 0, [False]])
        edge = np.flatnonzero(covered[1:] != covered[:-1])
        return list(zip(edge[::2].tolist(), edge[1::2].tolist()))

    def leaks(self, words: np.ndarray) -> tuple[list[int], set[str]]:
        """Flat list of starts and ends of the leaked spans, and the names of their items."""
        spans, names = [], set()
        for start, end in self.stretches(words):
            state = length = 0
            for i, word in enumerate(words[start:end].tolist(), start + 1):
                while state and word not in self.steps[state]:
                    state = self.link[state]
                    length = self.length[state]
                state = self.steps[state].get(word, 0)
                length = length + 1 if state else 0
                if length >= self.size:
                    spans += i - length, i
                    names |= self.names[self._window(state)]
                at = state if self.whole else 0
                while at:
                    for n, name in self.whole.get(at, ()):
                        if n <= length:
                            spans += i - n, i
                            names.add(name)
                    at = self.link[at]
        return spans, names


def automata(items: DataFrame, size: int, most: int = ITEM_WORDS) -> Iterator[Automaton]:
    """Automata of at most ``most`` words each (and a window) that together hold all items.

    ``items`` has ``name, text``.  Only one of its partitions and one automaton are held at a time.
    """
    held, total = [], 0
    for name, text in items.toLocalIterator():
        words = word_ids(PLAIN[np.frombuffer(text.encode(), np.uint8)])[0]
        for start in range(0, max(1, len(words) - size + 1), most):
            part = words[start:start + most + size - 1]
            if held and total + len(part) > most:
                yield Automaton(held, size)
                held, total = [], 0
            held.append((name, part))
            total += len(part)
    yield Automaton(held, size)


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, clean: np.ndarray) -> bytes:
    """The stretches of a text whose words are clean, one per line, with the text before and after them."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], clean, [False]])))
    return b"\n".join(data[starts[a] if a else 0:ends[b - 1] if b < len(clean) else len(data)].tobytes()
                      for a, b in zip(edge[::2], edge[1::2]))


def _scan(shared, last: bool, most_leaked: float):
    """Add the leaks that one automaton finds; the last pass also cuts them out of the text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            texts, spans, names, counts, hits = [], [], [], [], []
            there = batch.column(1).is_valid().to_pylist()
            for i, data in enumerate(text_bytes(batch.column(1))):
                words, starts, ends = word_ids(PLAIN[data])
                found, of = automaton.leaks(words)
                found += batch.column(2)[i].as_py()
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, found[::2], 1)
                np.add.at(depth, found[1::2], -1)
                clean = np.cumsum(depth[:-1]) == 0
                hit = len(words) - int(clean.sum())
                if last and hit:
                    data = b"" if hit > most_leaked * len(words) else _cut(data, starts, ends, clean)
                texts.append((data if isinstance(data, bytes) else data.tobytes()) if there[i] else None)
                spans.append([] if last else found)
                names.append(sorted(of | set(batch.column(3)[i].as_py())))
                counts.append(len(words))
                hits.append(hit)
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.binary()), pa.array(spans, pa.list_(pa.int32())),
                                   pa.array(names, pa.list_(pa.string())), pa.array(counts, pa.int64()),
                                   pa.array(hits, pa.int64())], ["row", "data", "spans", "items", "n_words", "n_hit"])

    return rows


def remove_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                 item_text: str = "text", size: int = WINDOW_WORDS, most_leaked: float = 0.5,
                 item_words: int = ITEM_WORDS) -> DataFrame:
    """``docs`` without passages of test items, plus ``n_words, n_hit, items``.

    A passage is ``size`` words in a row of an item, or a whole item of fewer words.
    ``n_hit`` counts the words in passages, ``items`` lists the ids of their items as sorted
    text.  A text with leaks keeps the stretches between them, one per line, or nothing if
    more than the share ``most_leaked`` of its words is leaked.

    Every row stays, repeated ones too.  Null and empty texts have no words and stay as they
    are, items without an id, a text or words match nothing.  Input columns named like the
    three new ones are replaced.
    """
    new = ["n_words", "n_hit", "items"]
    rest = without(docs, [text_col, *new])
    row = F.struct(*[F.col(quoted(c)) for c in rest]) if rest else F.struct(F.lit(0).alias("none"))
    rows = docs.select(row.alias("row"), F.col(quoted(text_col)).cast("binary").alias("data"),
                       F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"))
    schema = (T.StructType().add("row", rows.schema["row"].dataType).add("data", "binary").add("spans", T.ArrayType(T.IntegerType()))
              .add("items", T.ArrayType(T.StringType())).add("n_words", "long").add("n_hit", "long"))
    named = items.select(F.col(quoted(item_id)).cast("string").alias("name"), F.col(quoted(item_text)).alias("text")).dropna()
    passes = automata(named, size, item_words)
    automaton = next(passes)
    while automaton:
        following = next(passes, None)
        shared = docs.sparkSession.sparkContext.broadcast(automaton)
        rows = rows.select("row", "data", "spans", "items").mapInArrow(_scan(shared, following is None, most_leaked), schema)
        if following:
            rows = store(rows, "leaks")
        automaton = following
    named = {c: F.col("row")[c] for c in rest} | {text_col: F.col("data").cast("string")}
    return rows.select(*[named[c].alias(c) for c in docs.columns if c in named], *new)
