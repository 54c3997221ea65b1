"""Exact similarity join of texts on word n-grams, by partitioning the universe of n-grams.

Texts link when the Jaccard similarity of their sets of ``SHINGLE_WORDS``-word shingles
reaches a threshold.  Sets whose sizes lie in one band can differ in at most H shingles.
Hashing shingles into more than H segments therefore leaves two linked sets with an equal
segment (the pigeonhole principle), so equal segments find every linked pair:

* Segments earn credits.  An equal segment is worth one; a segment that may differ by one
  shingle, found through its one-deletion neighbourhood, is worth two.  H + 1 credits are
  needed.  ``allocate`` chooses how many segments of either kind a band gets by what they
  cost in rows and chance matches: small sets get neighbourhoods, large ones plain segments.
* Larger bands get spare credits.  Linked sets then share several segments, which rules out
  most sets that share one by chance.  Each set also leaves out as many of its most frequent
  segments, such as those within a passage that many texts share.
* Segments too empty to tell texts apart are written only by sets that have no other hits
  to offer.

Sets that share a segment are first compared with one central set of their group.  Whatever
is linked by then needs no more comparing, so a large group of near copies costs a number
of comparisons in proportion to its size.  Only groups that are not connected by then, such
as those of texts that are a little less similar than asked for, are compared in full, block
by block in separate tasks.  Every comparison intersects whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import exp

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.tables import quoted, store
from sluice.llm.words import FOLDED, mix, text_bytes, windows, word_ids

SHINGLE_WORDS = 5
SIMILARITY = 80
"""Linked from this percentage on."""
SPARE = 0.3
"""Spare credits as a share of the largest difference."""
CHANCE_MATCH_COST = 6
"""Cost of a segment so small that unrelated sets may share it, in rows."""
ROWS_PER_BATCH = 200_000
BLOCK_SETS = 400
"""Sets per block when what is left of a group is compared."""


def shingles(data: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of a text, ignoring the case of A-Z; a shorter text is one shingle."""
    ids = word_ids(data, FOLDED)[0]
    return np.unique(windows(ids, min(size, len(ids)))) if len(ids) else np.empty(0, np.uint64)


@cache
def band_starts(similarity: int) -> np.ndarray:
    """Smallest set size of each band; a set links only within its band and to the next ones."""
    starts = [1]
    while starts[-1] < 2**40 and len(starts) < 128:
        starts.append(max(starts[-1] + 1, -(-starts[-1] * 100 // similarity)))
    return np.array(starts)


@cache
def allocate(band: int, similarity: int) -> tuple[int, int, int]:
    """Plain segments, segments with neighbourhoods, and H, for pairs whose smaller set is in ``band``."""
    largest = int(band_starts(similarity)[band + 1]) - 1
    apart = largest * (100 - similarity) // similarity
    credits = apart + 1 + int(apart * SPARE)

    def cost(near: int) -> float:
        plain = credits - 2 * near
        mean = largest / (plain + near)
        thin = exp(-mean) * (1 + mean)
        return (plain * (1 + CHANCE_MATCH_COST * thin)
                + near * (1 + mean + CHANCE_MATCH_COST * (thin + exp(-mean) * mean**2 / 2)))

    near = min(range(credits // 2 + 1), key=cost)
    return credits - 2 * near, near, apart


def segment_keys(found: np.ndarray, band: int, similarity: int) -> tuple[np.ndarray, int]:
    """Keys under which a set meets the sets it may link with, and how many plain ones it may leave out.

    The low byte of a key holds the band and whether it may be left out.
    """
    plain, near, apart = allocate(band, similarity)
    count = plain + near
    segment = ((found >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
    bounds = np.searchsorted(segment, np.arange(count + 1))
    codes = mix(found)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes)])
    whole, sizes = sums[bounds[1:]] - sums[bounds[:-1]], np.diff(bounds)
    label = mix(np.arange(count, dtype=np.uint64) + np.uint64(band << 40))
    weak = int((sizes[:plain] == 0).sum() + 2 * (sizes[plain:] <= 1).sum())
    spare = plain + 2 * near - apart - 1 - weak
    inner = segment >= plain
    dropped = (whole[segment] - codes)[inner]
    keys = np.concatenate([mix(whole + label), mix(dropped + label[segment[inner]])])
    empty = np.concatenate([sizes == 0, sizes[segment[inner]] == 1])
    fixed = np.concatenate([np.arange(count) >= plain, np.ones(len(dropped), bool)])
    if spare >= 0:
        keys, fixed = keys[~empty], fixed[~empty]
    low = np.uint64(2 * band) + fixed.astype(np.uint64)
    return keys & ~np.uint64(255) | low, max(spare, 0)


def _batch(columns: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c.view(np.int64) if isinstance(c, np.ndarray) and c.dtype == np.uint64 else c, t)
                            for c, t in zip(columns, schema.types)], schema)


def _set_id(found: np.ndarray) -> int:
    return int(np.array(xxhash.xxh3_64_intdigest(found.tobytes()), np.uint64).view(np.int64))


SETS = pa.schema([("doc", pa.int64()), ("n", pa.int64()), ("item", pa.int64())])
KEYS = pa.schema([("key", pa.int64()), ("item", pa.int64()), ("spare", pa.int32())])
SHINGLES = pa.schema([("item", pa.int64()), ("shingles", pa.list_(pa.int64()))])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and id of each text's set; texts without words have no set."""
    for batch in batches:
        found = [shingles(x) for x in text_bytes(batch.column(1))]
        yield _batch([batch.column(0), [len(x) for x in found], [_set_id(x) if len(x) else None for x in found]], SETS)


def _write_keys(found: Iterator[tuple[int, np.ndarray]], similarity: int) -> Iterator[pa.RecordBatch]:
    """Keys of sets, given with their ids, in bounded batches."""
    starts, parts, held = band_starts(similarity), [], 0
    for item, values in found:
        band = int(np.searchsorted(starts, len(values), "right")) - 1
        below = band > 0 and len(values) * similarity <= (int(starts[band]) - 1) * 100
        for b in (band, band - 1)[:1 + below]:
            keys, spare = segment_keys(values, b, similarity)
            parts.append((keys, np.full(len(keys), item), np.full(len(keys), spare, np.int32)))
            held += len(keys)
        if held >= ROWS_PER_BATCH:
            yield _batch([np.concatenate(c) for c in zip(*parts)], KEYS)
            parts, held = [], 0
    if parts:
        yield _batch([np.concatenate(c) for c in zip(*parts)], KEYS)


def _keys_of_texts(similarity: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for data in text_bytes(batch.column(0)):
                if len(found := shingles(data)):
                    yield _set_id(found), found

    return lambda batches: _write_keys(sets(batches), similarity)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and item: distinct ones whose key another item has too.

    Only the last row is held between batches, so a key may have any number of rows.
    """
    last, written = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        key, item, spare = (batch.column(i).to_numpy() for i in range(3))
        if last:
            key, item, spare = (np.concatenate([[x], y]).astype(y.dtype) for x, y in zip(last, (key, item, spare)))
        fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (item[1:] != item[:-1])])
        key, item, spare = key[fresh], item[fresh], spare[fresh]
        same = np.concatenate([[False], key[1:] == key[:-1], [False]])
        shared = same[1:] | same[:-1]
        out = shared.copy()
        out[0] &= not (last and written)
        written = bool(shared[-1]) or (len(key) == 1 and written)
        last = (key[-1], item[-1], spare[-1])
        yield _batch([key[out], item[out], spare[out]], KEYS)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _batch([batch.column(0), [shingles(x).view(np.int64) for x in text_bytes(batch.column(1))]], SHINGLES)


def _linked(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``a, b`` of items whose sets are similar enough."""
    left = sets.select(F.col("item").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("item").alias("b"), F.col("shingles").alias("y"))
    both, total = F.size(F.array_intersect("x", "y")), F.size("x") + F.size("y")
    return pairs.join(left, "a").join(right, "b").where(both * 100 >= (total - both) * similarity).select("a", "b")


def _groups(keys: DataFrame) -> DataFrame:
    """``key, item, low``: sets that may link, with one set of each group to compare the others with."""
    shared = store(keys.repartition("key").sortWithinPartitions("key", "item")
                   .mapInArrow(_shared, "key long, item long, spare int"), "shared")
    # Linked sets share more credits than either may spare, so a set with fewer in all links with none.
    # Of the others, each set leaves out its most frequent plain segments, as many as it may spare.
    own = Window.partitionBy("item", F.col("key").bitwiseAND(254))
    sizes = shared.groupBy("key").agg(F.count("*").alias("size"))
    kept = (shared.join(sizes, "key")
            .withColumn("credits", F.sum(1 + F.col("key").bitwiseAND(1)).over(own))
            .withColumn("weight", F.sum("size").over(own))
            .withColumn("rank", F.row_number().over(own.orderBy(F.col("key").bitwiseAND(1), F.desc("size"), "key")))
            .where("credits > spare and (rank > spare or key & 1 = 1)").select("key", "item", "weight"))
    # The set with the most company is the likeliest to link with the others.
    first = (kept.groupBy("key").agg(F.max(F.struct("weight", "item"))["item"].alias("low"), F.count("*").alias("n"))
             .where("n > 1").select("key", "low"))
    return store(kept.select("key", "item").join(first, "key"), "groups")


def _compare(similarity: int):
    """Links between unconnected parts in one pair of blocks; sets with side 0 and 2, or 1 throughout."""
    def links(table: pa.Table) -> pa.Table:
        item, part, side = (table[c].to_numpy() for c in ("item", "part", "side"))
        values = table["shingles"].combine_chunks()
        size = np.diff(values.offsets.to_numpy())
        _, code, seen = np.unique(values.flatten().to_numpy(), return_inverse=True, return_counts=True)
        column = np.cumsum(seen > 1) - 1
        row, common = np.repeat(np.arange(len(item)), size), seen[code] > 1
        row, code = row[common], column[code[common]]
        both = np.zeros((len(item), len(item)), np.float32)
        for start in range(0, int((seen > 1).sum()), 4096):
            at = (code >= start) & (code < start + 4096)
            member = np.zeros((len(item), 4096), np.float32)
            member[row[at], code[at] - start] = 1
            both += member @ member.T
        total = size[:, None] + size[None, :] - both
        close = (both * 100 >= total * similarity) & (part[:, None] != part[None, :]) & (side[:, None] + side[None, :] == 2)
        a, b = np.nonzero(np.triu(close))
        return pa.table({"a": item[a], "b": item[b]})

    return links


def _links_left(groups: DataFrame, joined: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links between sets that share a group but are not connected yet."""
    placed = store(groups.select("low", "item").distinct().join(joined.withColumnRenamed("node", "item"), "item", "left")
                   .select("low", "item", F.coalesce("component", "item").alias("part")), "placed")
    still_open = (placed.groupBy("low").agg(F.min("part").alias("x"), F.max("part").alias("y"), F.count("*").alias("n"))
                  .where("x < y").select("low", F.ceil(F.col("n") / BLOCK_SETS).cast("int").alias("blocks")))
    own, other = F.col("own"), F.col("other")
    dealt = (placed.join(still_open, "low").withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("low", "item", "part", F.least(own, other).alias("i"), F.greatest(own, other).alias("j"),
                     F.when(own == other, 1).when(own < other, 0).otherwise(2).alias("side")))
    return dealt.join(sets, "item").groupBy("low", "i", "j").applyInArrow(_compare(similarity), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          similarity: int = SIMILARITY) -> DataFrame:
    """``doc, n_shingles, component`` for every row: the group of texts that links connect.

    ``component`` is the smallest id in the group.  Null and empty texts have no shingles
    and are groups of their own, as is every text that links with nothing.  Ids are unique
    integers.  Texts with equal sets are handled as one set.
    """
    texts = docs.select(F.col(quoted(id_col)).cast("long").alias("doc"),
                        F.col(quoted(text_col)).cast("binary").alias("data"))
    members = store(texts.mapInArrow(_describe, "doc long, n long, item long"), "sets")
    groups = _groups(texts.select("data").mapInArrow(_keys_of_texts(similarity), "key long, item long, spare int"))
    wanted = groups.select("item").distinct().join(
        members.where("item is not null").groupBy("item").agg(F.min("doc").alias("doc")), "item")
    sets = store(texts.join(wanted, "doc").select("item", "data").mapInArrow(_gather, "item long, shingles array<long>"),
                 "shingles")
    near = _linked(groups.where("item != low").select(F.col("low").alias("a"), F.col("item").alias("b")).distinct(),
                   sets, similarity)
    joined = connected_components(near)

    linked = connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                  .unionAll(_links_left(groups, joined, sets, similarity)))

    grouped = (members.join(linked.withColumnRenamed("node", "item"), "item", "left")
               .select("doc", "n", F.coalesce("component", "item").alias("part")))
    first = grouped.where("part is not null").groupBy("part").agg(F.min("doc").alias("first"))
    return grouped.join(first, "part", "left").select(
        "doc", F.col("n").alias("n_shingles"), F.coalesce("first", "doc").alias("component"))
