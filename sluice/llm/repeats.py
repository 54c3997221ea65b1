"""Removal of long word sequences that an earlier document already has.

A window is ``size`` consecutive words of one document.  Every word covered by a window
that also occurs in a document with a smaller id is removed.  Windows are the edges of a
De Bruijn graph over the corpus.  Writing out and grouping all of them would multiply
the corpus, so paths of edges are compacted before anything is shuffled:

* In every window the smallest hash of ``ANCHOR_WORDS`` consecutive words is its anchor.
  Equal windows have equal anchors, wherever they occur.  Consecutive windows with the
  same anchor form a path, stored as one row (about one for every 18 words).
* Equal paths meet in one aggregate that keeps the smallest id.  Later occurrences of a
  path repeat all of it, and that settles every path whose anchor leads into no other.
* Where an anchor has different paths (a branch, as at the ends of a shared passage), the
  first source of each path is looked up in its document, and only these windows are
  compared one by one.

Paths and windows are compared by 128 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.tables import quoted, store, without
from sluice.llm.words import span_hashes, text_bytes, windows, word_bounds, word_ids

WINDOW_WORDS = 50
ANCHOR_WORDS = 16
ROWS_PER_BATCH = 200_000


def _smallest(x: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` consecutive values."""
    n, width = len(x) - size + 1, 1
    while 2 * width <= size:
        x, width = np.minimum(x[:-width], x[width:]), 2 * width
    return np.minimum(x[:n], x[size - width:size - width + n])


def paths(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, content hash, first window and number of windows of each path of a text."""
    width = min(ANCHOR_WORDS, size)
    anchors = _smallest(windows(ids, width), size - width + 1)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    count = np.diff(np.append(first, len(anchors)))
    return anchors[first], span_hashes(ids, first, first + count + size - 1), first, count


def _rows(parts: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """One batch of the columns gathered from several texts."""
    columns = [np.concatenate(c) if parts else np.empty(0, np.int64) for c in zip(*parts)] or [[]] * len(schema)
    return pa.record_batch([pa.array(c.view(np.int64) if isinstance(c, np.ndarray) and c.dtype == np.uint64 else c, t)
                            for c, t in zip(columns, schema.types)], schema)


def _per_text(batches: Iterator[pa.RecordBatch], schema: pa.Schema, rows_of) -> Iterator[pa.RecordBatch]:
    """Rows that ``rows_of(id, text bytes, position in the batch, batch)`` gives, in bounded batches."""
    for batch in batches:
        parts, held = [], 0
        ids = batch.column(0).to_pylist()
        for i, data in enumerate(text_bytes(batch.column(1))):
            part = rows_of(ids[i], data, i, batch)
            if part is not None and len(part[0]):
                parts.append(part)
                held += len(part[0])
            if held >= ROWS_PER_BATCH:
                yield _rows(parts, schema)
                parts, held = [], 0
        if parts:
            yield _rows(parts, schema)


PATHS = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()),
                   ("n", pa.int32())])
EDGES = pa.schema([("edge", pa.int64()), ("check", pa.int64()), ("doc", pa.int64()), ("start", pa.int32())])


def _find_paths(size: int):
    def rows(doc, data, _, __):
        ids = word_ids(data)[0]
        if doc is None or len(ids) < size:
            return None
        anchor, content, start, n = paths(ids, size)
        return anchor, content, np.full(len(n), doc, np.int64), start, n

    return lambda batches: _per_text(batches, PATHS, rows)


def _find_edges(size: int):
    """Windows of the listed paths of each document."""
    def rows(doc, data, i, batch):
        ids = word_ids(data)[0]
        if len(ids) < size:
            return None
        _, content, start, n = paths(ids, size)
        wanted = np.isin(content, np.array(batch.column(2)[i].as_py(), np.int64).view(np.uint64))
        at = np.flatnonzero(np.repeat(wanted, n))
        return (windows(ids, size)[at], span_hashes(ids, at, at + size), np.full(len(at), doc, np.int64), at)

    return lambda batches: _per_text(batches, EDGES, rows)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   size: int = WINDOW_WORDS) -> DataFrame:
    """Word spans that repeat an earlier document: ``doc, start, n_words, content``.

    ``start`` counts words from 0, and ``content`` is a hash of the words.  Spans of a document
    may overlap.  Ids are integers; of rows that share one, none is earlier than the other, and
    ``content`` tells whose spans are whose.  Rows with a null id are compared with nothing.
    Null, empty and short texts have no spans.
    """
    texts = docs.select(F.col(quoted(id_col)).cast("long").alias("doc"),
                        F.col(quoted(text_col)).cast("binary").alias("data"))
    found = store(texts.mapInArrow(_find_paths(size), "anchor long, content long, doc long, start int, n int"), "paths")
    distinct = found.groupBy("anchor", "content").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    later = (found.join(distinct.where("first < last"), ["anchor", "content"]).where("doc > first")
             .select("doc", "start", (F.col("n") + size - 1).alias("n_words"), "content"))
    branches = distinct.groupBy("anchor").agg(F.count("*").alias("paths")).where("paths > 1").select("anchor")
    sources = (distinct.join(branches, "anchor").groupBy(F.col("first").alias("doc"))
               .agg(F.collect_list("content").alias("contents")))
    edges = store(texts.join(sources, "doc").select("doc", "data", "contents")
                  .mapInArrow(_find_edges(size), "edge long, check long, doc long, start int"), "edges")
    first = (edges.groupBy("edge", "check").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
             .where("first < last"))
    branched = (edges.join(first, ["edge", "check"]).where("doc > first")
                .select("doc", "start", F.lit(size).alias("n_words"), F.col("check").alias("content")))
    return later.unionAll(branched)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words in the spans of each row; count its words before that and the dropped ones.

    A span counts only if the row has the span's words there, as rows may share an id.
    """
    for batch in batches:
        kept, total, removed = [], [], []
        for data, spans, there in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist(),
                                      batch.column(1).is_valid().to_pylist()):
            starts, ends = word_bounds(data)
            total.append(len(starts))
            if spans:
                first, size, content = np.array([(x["start"], x["n_words"], x["content"]) for x in spans], np.int64).T
                fits = first + size <= len(starts)
                first, last, content = first[fits], (first + size)[fits], content[fits]
                same = span_hashes(word_ids(data)[0], first, last).view(np.int64) == content
                first, last = first[same], last[same]
            if not spans or not len(first):
                removed.append(0)
                kept.append(data.tobytes() if there else None)
                continue
            depth = np.zeros(len(starts) + 1, np.int64)
            np.add.at(depth, first, 1)
            np.add.at(depth, last, -1)
            keep = np.concatenate([[False], np.cumsum(depth)[:-1] == 0, [False]])
            edge = np.flatnonzero(keep[1:] != keep[:-1])
            removed.append(len(starts) - int(keep.sum()))
            kept.append(b"\n".join(data[starts[a]:ends[b - 1]].tobytes() for a, b in zip(edge[::2], edge[1::2])))
        yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()),
                               pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                              ["row", "text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without words that repeat an earlier document, plus ``n_words, n_removed``.

    Every row stays.  Texts without repeats, null texts included, stay as they are; of the
    others the kept stretches stay as they are, one per line, and a text that repeats
    throughout becomes empty.  Rows that share an id are each compared with smaller ids only.
    Input columns named like the two counts are replaced.
    """
    spans = repeated_spans(docs, id_col, text_col, size).groupBy("doc").agg(
        F.collect_list(F.struct("start", "n_words", "content")).alias("spans"))
    rest = without(docs, [text_col, "n_words", "n_removed"])
    rows = docs.select(F.struct(*[F.col(quoted(c)) for c in rest]).alias("row"),
                       F.col(quoted(text_col)).cast("binary").alias("data"),
                       F.col(quoted(id_col)).cast("long").alias("doc"))
    schema = (T.StructType().add("row", rows.schema["row"].dataType).add("text", "string")
              .add("n_words", "long").add("n_removed", "long"))
    cut = rows.join(spans, "doc", "left").select("row", "data", "spans").mapInArrow(_cut, schema)
    named = {c: F.col("row")[c] for c in rest} | {text_col: F.col("text")}
    return cut.select(*[named[c].alias(c) for c in docs.columns if c in named], "n_words", "n_removed")
