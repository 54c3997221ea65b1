"""Replays, exports and comparisons of stored tables."""

import json

import pytest
from pyspark.sql import functions as F

from sluice.functions.sql import register_document_types
from sluice.operators.comparison import differences
from sluice.operators.exports import export_pages, export_parts, progress
from sluice.operators.stored import replace_rows
from sluice.plans import document_jobs, ingest_jobs
from tests.oracle import spark_rows


def test_replay_replaces_the_rows_of_its_batches(spark, sf01, tmp_path):
    stored = f"{tmp_path}/tables"
    first = ingest_jobs.replay_ingest(spark, sf01, stored, until="2026-11-03 00:00:00").count()
    whole = spark.read.parquet(stored)
    before = spark_rows(whole)
    outcomes = {r.target: r["count"] for r in whole.groupBy("target").count().collect()}
    assert set(outcomes) == {"op_log", "meter_log", "_rejects"} and outcomes["op_log"] == first
    assert whole.select("topic", "partition", "offset").distinct().count() == sum(outcomes.values())

    # Made up: a corrected code table, which gives every operation of one feed the same type.
    changed = tmp_path / "changed"
    changed.mkdir()
    for name in ("messages", "offset_ledger", "topic_bindings", "column_specs"):
        (changed / f"{name}.parquet").symlink_to(f"{sf01}/{name}.parquet")
    codes = spark.read.parquet(f"{sf01}/code_map.parquet")
    codes.withColumn("target_code", F.lit("new")).write.parquet(f"{changed}/code_map.parquet")
    again = {tuple(r)[:3]: r.op_type for r in ingest_jobs.replay_ingest(spark, str(changed), stored).collect()}
    assert 0 < len(again) < first and "new" in again.values()
    after = spark.read.parquet(stored)
    assert after.groupBy("target").count().collect() and {r.target: r["count"] for r in after.groupBy("target").count().collect()} == outcomes
    for r in after.where("target = 'op_log' and op_log__op_type = 'new'").collect():
        assert again[r.topic, r.partition, r.offset] == "new"
    ingest_jobs.replay_ingest(spark, sf01, stored)
    assert spark_rows(spark.read.parquet(stored)) == before


def test_rows_are_replaced_by_key(spark, tmp_path):
    path, folder = f"{tmp_path}/t", {"part": F.col("k") % 2}
    frame = lambda rows: spark.createDataFrame(rows, "k int, v string")
    replace_rows(frame([(1, "a"), (2, "b"), (3, "c")]), path, ["k"], folder)
    for _ in range(2):
        replace_rows(frame([(3, None), (5, "e")]), path, ["k"], folder)
    assert sorted(spark.read.parquet(path).select("k", "v").collect()) == [(1, "a"), (2, "b"), (3, None), (5, "e")]


def test_ledger_holds_only_what_was_written(spark, sf01, tmp_path):
    """A message that arrives after the write is not marked as consumed."""
    records = spark.read.parquet(f"{sf01}/messages.parquet").where("topic = 'ops_csv' and partition = 0")
    end = records.agg(F.max("offset")).first()[0]
    spec = ingest_jobs._spec_for(spark, sf01, topics=["ops_csv"])
    records.limit(50).write.parquet(f"{tmp_path}/in")
    source = spark.read.schema(records.schema).parquet(f"{tmp_path}/in")
    out = ingest_jobs.run_ingest(source, spec, f"{tmp_path}/out")
    seen = source.agg(F.max("offset")).first()[0]
    records.where(F.col("offset") == end).write.mode("append").parquet(f"{tmp_path}/in")
    assert out.ledger().first().until_offset == seen + 1


@pytest.mark.parametrize("at_once", [1, 2, None])
def test_stopped_export_goes_on_with_the_next_page(spark, tmp_path, at_once):
    rows = spark.createDataFrame([(f"{i:03}",) for i in range(95)], "_id string").repartition(4)
    sent, fail = [], [True]

    def publish(pages, first):
        if first >= 3 and fail:
            fail.pop()
            raise IOError("the connection is lost")
        sent.extend((r.page, r._id) for r in pages.collect())

    with pytest.raises(IOError):
        export_pages(rows, str(tmp_path), publish, 10, at_once=at_once)
    assert 0 < len(sent) < 95 and progress(spark, str(tmp_path)).count() == len(sent) // 10
    export_pages(rows, str(tmp_path), publish, 10, at_once=at_once)
    assert sorted(sent) == [(i // 10, f"{i:03}") for i in range(95)]
    export_pages(rows, str(tmp_path), publish, 10)
    assert len(sent) == 95


def test_a_finished_export_sends_nothing_again(spark, sf01, tmp_path):
    first = spark_rows(document_jobs.paged_export(spark, sf01, str(tmp_path)))
    assert spark_rows(document_jobs.paged_export(spark, sf01, str(tmp_path))) == first


def test_parts_are_of_equal_size(spark, sf01, tmp_path):
    docs = {r._id: r.doc for r in spark.read.parquet(f"{sf01}/profiles.parquet").collect()}
    sizes = {i: len(d.encode()) for i, d in docs.items()}
    manifest = sorted(document_jobs.sized_export(spark, sf01).collect())
    assert [r.part for r in manifest] == list(range(16))
    last = ""
    for r in manifest:
        inside = [i for i in docs if r.min_id <= i <= r.max_id]
        assert last < r.min_id and (r.documents, r.bytes) == (len(inside), sum(sizes[i] for i in inside))
        assert abs(r.bytes - sum(sizes.values()) / 16) < max(sizes.values())
        last = r.max_id
    assert sum(r.documents for r in manifest) == len(docs)
    # One row holds nearly everything, or there is none.
    rows = spark.createDataFrame([("a", "x"), ("b", "y" * 1000), ("c", "z")], "_id string, doc string")
    some = export_parts(rows, f"{tmp_path}/some", 4, F.octet_length("doc")).collect()
    assert sum(r.documents for r in some) == 3 and sum(r.bytes for r in some) == 1002
    assert spark.read.parquet(f"{tmp_path}/some/parts").select("_id", "doc").count() == 3
    assert export_parts(rows.limit(0), f"{tmp_path}/none", 4, F.octet_length("doc")).count() == 0


def test_differences_name_the_changed_columns(spark):
    a = spark.createDataFrame([(1, "x", None), (2, "x", 1), (3, "", 1), (None, "n", 0), (5, "same", None)], "k int, b string, a int")
    b = spark.createDataFrame([(1, "x", 0), (3, None, 2), (4, "x", 1), (None, "N", 0), (5, "same", None)], "k int, b string, a int")
    got = {r.k: (r.difference, r.changed_columns) for r in differences(a, b, ["k"]).collect()}
    assert got == {1: ("changed", ["a"]), 2: ("missing", []), 3: ("changed", ["a", "b"]), 4: ("extra", []), None: ("changed", ["b"])}


def test_document_types_in_sql(spark):
    names = register_document_types(spark)
    assert {"min_key", "max_key", "object_id", "symbol"} <= set(names)
    row = spark.sql("""SELECT binary_value('aGk=') AS b, typed_binary_value('aGk=', 5) AS t, db_pointer('c', '00000000000000000000000A') AS p,
        javascript('f') AS j, scoped_javascript('f', '{}') AS s, regular_expression('a+') AS r, flagged_regular_expression('a+', 'i') AS ri,
        symbol('x') = symbol('X') AS same, log_timestamp(5, 1) < log_timestamp(5, 2) AS earlier, min_key() AS low, max_key() AS high""").first()
    assert (bytes(row.b), row.t.subType, bytes(row.t.data), row.p.oid) == (b"hi", 5, b"hi", "0" * 23 + "a")
    assert (tuple(row.j), tuple(row.s), tuple(row.r), tuple(row.ri)) == (("f",), ("f", "{}"), ("a+", ""), ("a+", "i"))
    assert (row.same, row.earlier, row.low.minKey, row.high.maxKey) == (False, True, 1, 1)
    assert json.loads(spark.sql("SELECT to_json(symbol('x'))").first()[0]) == {"symbol": "x"}
