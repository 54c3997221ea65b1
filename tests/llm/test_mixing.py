"""Mixing order: shares at every point of the order, skew and odd rows."""

from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from sluice.llm.mixing import in_mixing_order, mixing_order, pair_sources, slot_of


def slots(spark, weights, blocks):
    """The sources in the order of their slots, of which the first ``blocks`` are complete."""
    most = {s: int(blocks * w / sum(weights.values())) + 3 for s, w in weights.items()}
    pairs = spark.createDataFrame([(s, x, most[s]) for s, x in pair_sources(weights)],
                                  "source string, shares array<struct<part: bigint, first: boolean>>, most int")
    rows = pairs.select("source", "shares", F.explode(F.sequence(F.lit(0), F.col("most"))).alias("k")).select(
        "source", F.expr(slot_of("bigint(k)", "shares")).alias("slot")).where(F.col("slot") < blocks).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(blocks))
    return [r.source for r in rows]


def test_schedule_stays_within_one_block(spark):
    weights, seen = {"a": 7, "b": 3, "c": 1, "d": 1, "e": 11}, Counter()
    for at, source in enumerate(slots(spark, weights, 2300), 1):
        seen[source] += 1
        assert all(abs(seen[s] - Fraction(n * at, 23)) < 1 for s, n in weights.items())


def test_many_small_sources_do_not_crowd_out_a_large_one(spark):
    weights = {"large": 0.4} | {f"s{i}": 0.6 / 5000 for i in range(5000)}
    order = slots(spark, weights, 10_000)
    large = [at for at, source in enumerate(order, 1) if source == "large"]
    assert all(abs(n - 0.4 * at) <= 1.5 for n, at in enumerate(large, 1)) and len(large) in (3999, 4000, 4001)
    assert max(Counter(order[:5000]).most_common()[1:], key=lambda x: x[1])[1] <= 2


def test_mix_follows_the_weights_until_a_source_runs_out(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "big").when(
        F.col("id") % 7 == 0, None).otherwise("other").alias("source"), F.lit("x").alias("position"))
    weights = spark.createDataFrame([("big", 2.0), ("other", 1.0), (None, 1.0)], "source string, weight double")
    order = mixing_order(docs, weights, block=4)
    rows = sorted((r.position, r.source, r.doc) for r in order.collect())
    assert len(rows) == 3000 == len({r[0] for r in rows}) == len({r[2] for r in rows})
    seen, left = Counter(), Counter(r[1] for r in rows)
    for _, source, _ in rows:
        seen[source] += 1
        n = sum(seen.values())
        if all(seen[s] < left[s] for s in left):
            assert abs(seen["big"] - n / 2) < 8 and abs(seen[""] - n / 4) < 8
    mixed = in_mixing_order(docs, order)
    assert mixed.columns == docs.columns and mixed.count() == 3000
    assert mixing_order(docs.limit(0)).count() == 0


def test_order_holds_across_files(spark, tmp_path):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"))
    order = mixing_order(docs)
    position = {r.doc: r.position for r in order.collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        in_mixing_order(docs, order).write.parquet(f"{tmp_path}/mixed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = spark.read.parquet(f"{tmp_path}/mixed").select("doc_id", "_metadata.file_name", F.monotonically_increasing_id().alias("row"))
    found = [position[r.doc_id] for r in sorted(rows.collect(), key=lambda r: (r.file_name, r.row))]
    assert rows.select("file_name").distinct().count() > 3 and found == sorted(found)
