"""Interleaving of sources in the proportions of their target weights.

Documents of a source form blocks.  The schedule is proportionally fair: of two sources that
share slots, with part p for one, its k-th block (from 0) is released at slot k / p and due by slot
(k + 1) / p.  The block whose time is due first goes first, measured at the middle of that
time, so its slot is (k + 1/2) / p rounded down.  Both stay within half a block of their share.

More sources are paired: the two lightest share slots, and together they count as one source
from then on.  So the slot of every block follows from its number by a few divisions,
without working out the slots before it, and weights are exact however long the mix is.  The
pairs of a source can add up to a deviation of about one block.

A source that runs out leaves its slots empty; the others close up, which keeps their
proportions among each other.  No document is dropped or repeated.

Apart from the pairing of the sources, everything is a DataFrame expression.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.tables import quoted, store

BLOCK_DOCUMENTS = 8
PARTS = 1 << 27
"""Parts that a pair's slots are divided into; mixes of up to 10**11 documents fit 64-bit numbers."""
TEMPERATURE = 0.7
ROWS_PER_LANE = 20_000
"""Rows of a source that are numbered in one task."""


def pair_sources(weights: dict[str, float]) -> list[tuple[str, list[tuple[int, bool]]]]:
    """For each source its share in every pair it belongs to, from the inside out.

    A share is a number of ``PARTS`` and whether the source is the first of the pair.
    """
    shares = {name: [] for name in weights}
    heap = [(weight, i, [name]) for i, (name, weight) in enumerate(sorted(weights.items()))]
    heapify(heap)
    while len(heap) > 1:
        (light, i, first), (heavy, _, second) = heappop(heap), heappop(heap)
        part = min(max(round(light / (light + heavy) * PARTS), 1), PARTS - 1)
        for names, share in ((first, (part, True)), (second, (PARTS - part, False))):
            for name in names:
                shares[name].append(share)
        heappush(heap, (light + heavy, i, first + second))
    return list(shares.items())


def slot_of(block: str, shares: str) -> str:
    """SQL for the slot of a source's ``block``, from pair to pair; on a tie the first of a pair goes first."""
    return (f"aggregate({shares}, {block}, (k, x) -> if(x.first, ((2 * k + 1) * {PARTS} - 1) div (2 * x.part), "
            f"(2 * k + 1) * {PARTS} div (2 * x.part)))")


def mixing_order(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", source_col: str = "source",
                 block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``doc, source, ordinal, position`` for every row; the mix is the order of ``position``.

    ``weights`` has ``source, weight`` with weights of any scale; the default is the number
    of documents to the power ``TEMPERATURE``, which favours small sources.  Sources that it
    leaves out, or gives no positive weight, share a thousandth of the mix.  A null source counts
    as the source ''.  Within a source, documents come in a pseudo-random order that depends
    on their ids alone.  Positions are distinct; a source that has run out leaves gaps.
    Names and weights of all sources have to fit on the driver.
    """
    rows = docs.select(F.col(quoted(id_col)).alias("doc"), F.coalesce(F.col(quoted(source_col)), F.lit("")).alias("source"))
    lanes = rows.count() // ROWS_PER_LANE + 1
    rows = rows.withColumn("lane", F.pmod(F.xxhash64("doc"), F.lit(lanes)))
    before = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    counts = store(rows.groupBy("source", "lane").agg(F.count("*").alias("n")), "lanes")
    starts = counts.select("source", "lane", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    sizes = counts.groupBy("source").agg(F.pow(F.sum("n"), F.lit(TEMPERATURE)).alias("weight"))
    if weights is not None:
        given = weights.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.max("weight").alias("weight"))
        sizes = sizes.select("source").join(given, "source", "left")
    found = {r.source: r.weight for r in sizes.collect()}
    given = {name: weight for name, weight in found.items() if weight and weight > 0}
    rest = sum(given.values()) / 1000 / max(len(found) - len(given), 1) or 1
    shares = docs.sparkSession.createDataFrame(pair_sources({name: given.get(name, rest) for name in found}),
                                               "source string, shares array<struct<part: bigint, first: boolean>>")

    within = Window.partitionBy("source", "lane").orderBy(F.xxhash64("doc"), "doc")
    ordered = (rows.withColumn("row", F.row_number().over(within) - 1).join(starts, ["source", "lane"])
               .select("doc", "source", (F.col("start") + F.col("row")).alias("ordinal")))
    slot = slot_of(f"ordinal div {block}", "shares")
    return ordered.join(shares, "source").select("doc", "source", "ordinal",
                                                 F.expr(f"({slot}) * {block} + ordinal % {block}").alias("position"))


def in_mixing_order(docs: DataFrame, order: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` in the order of the mix: each partition holds a range of it, and so does each file once written.

    ``order`` is what ``mixing_order`` returned for ``docs``; ids are unique and not null.
    """
    at = "position of the mix"
    placed = docs.join(order.select(F.col("doc").alias("id of the mix"), F.col("position").alias(at)),
                       F.col(quoted(id_col)) == F.col("`id of the mix`"))
    return placed.repartitionByRange(quoted(at)).sortWithinPartitions(quoted(at)).select(*[quoted(c) for c in docs.columns])
