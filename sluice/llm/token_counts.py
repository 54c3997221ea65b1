"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the pieces that end at each character of a word.  Dynamic
programming keeps only the best score and its number of pieces per character.  As in the
usual unigram tokenizers, a later piece replaces an earlier one only if its score is higher,
and characters without a piece are spelled as bytes.  White space counts as the model file
says: texts go through its own normalization.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sluice.llm.tables import quoted

SPACE = "▁"
UNKNOWN_PENALTY = 10
MAX_CACHED_WORDS = 1_000_000
LONGEST_CACHED = 200
"""Bytes of the longest stretch that is cached."""


def read_vocabulary(path: str) -> dict[str, float]:
    """Pieces and their scores in a sentencepiece model file, without control and byte pieces."""
    model = SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


class PieceCounts(dict):
    """The number of pieces of a stretch of text, kept in a bounded cache.

    Texts are cut only where no piece of the vocabulary reaches across, so the pieces of a
    text are those of its stretches.  Spaces stand for the space mark in stretches.
    """

    def __init__(self, vocabulary: dict[str, float]) -> None:
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        joined = set().union(*(piece for piece in vocabulary if len(piece) > 1))
        alone = "".join(c for c in "\0\n\t\v\f\r" if c not in joined)
        across = any(SPACE in piece.lstrip(SPACE) for piece in vocabulary)
        words = f"[^{alone}]+" if across else f" *[^ {alone}]+| +"
        self.stretches = re.compile(f"{words}|[{alone}]".encode())

    def __missing__(self, stretch: bytes) -> int:
        found = self.count(stretch.decode().replace(" ", SPACE))
        if len(stretch) <= LONGEST_CACHED:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[stretch] = found
        return found

    def of(self, text: bytes) -> int:
        """The number of pieces of a normalized text."""
        return sum(map(self.__getitem__, self.stretches.findall(text.replace(SPACE.encode(), b" "))))

    def count(self, text: str) -> int:
        score, count, done = [0.0] + [None] * len(text), [0] * (len(text) + 1), 0

        def spell(until: int) -> None:
            """Characters up to ``until`` that no piece of their own covers."""
            nonlocal done
            for at in range(done, until):
                other = score[at] + self.unknown
                if score[at + 1] is None or other > score[at + 1]:
                    score[at + 1], count[at + 1] = other, count[at] + len(text[at].encode())
            done = max(done, until)

        for end, (length, value) in self.pieces.iter(text):
            # Matches come by their end, longest first.
            spell(end)
            start = end + 1 - length
            total = score[start] + value
            if score[end + 1] is None or total > score[end + 1]:
                score[end + 1], count[end + 1] = total, count[start] + 1
            if length == 1:
                done = end + 1
        spell(len(text))
        return count[-1]


@cache
def piece_counts(path: str) -> tuple[SentencePieceProcessor, PieceCounts]:
    """The model, which normalizes texts, and one cache for all tasks of a Python worker."""
    return SentencePieceProcessor(model_file=path), PieceCounts(read_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, n_words, n_tokens`` for every row; null and empty texts have none.

    ``vocabulary`` is the path of a sentencepiece model file, on every machine.  Tokens
    are those of the whole text, white space included; words are separated by ASCII white space.
    """
    schema = pa.schema([("doc", pa.int64()), ("n_words", pa.int64()), ("n_tokens", pa.int64())])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = piece_counts(vocabulary)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                text = text.as_py() or b""
                words.append(len(text.split()))
                tokens.append(known.of(model.normalize(text)))
            yield pa.record_batch([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], schema)

    return docs.select(F.col(quoted(id_col)).cast("long").alias("doc"),
                       F.col(quoted(text_col)).cast("binary").alias("data")).mapInArrow(
        counts, "doc long, n_words long, n_tokens long")
