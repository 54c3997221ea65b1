"""The pipeline end to end: what each stage keeps, on the smallest tables."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.oracle import data_dir


def test_stages_keep_columns_and_drop_what_they_should(spark, tmp_path):
    root = data_dir("sf0.001")
    docs = spark.read.parquet(root + "/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    names = [name for name, _ in corpus_pipeline.STAGES]
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, root)
        if name != names[-1]:
            assert result.dtypes == docs.dtypes
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        counts[name] = docs.count()
    assert len(before) > counts["quality"] > counts["near_duplicates"] == counts["repeated_passages"] == counts["mixing"]
    rows = Counter()
    for r in docs.collect():
        rows[r.doc] += r.length
        assert before[r.doc] and r.doc_tokens >= r.length
    assert len(rows) == counts["mixing"]


def test_run(spark):
    pieces = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert pieces.columns == ["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    assert pieces.count() > 50


def test_null_and_repeated_ids(spark):
    root = data_dir("sf0.001")
    docs = spark.read.parquet(root + "/documents.parquet")
    kept = sorted((r.doc_id, r.text) for r in corpus_pipeline.good_documents(spark, docs, root).collect())
    (lost, text), (again, _) = kept[0], kept[1]
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id") != lost, F.col("doc_id")))
    odd = odd.unionByName(docs.where(F.col("doc_id") == again).crossJoin(spark.range(30).select()))
    good = corpus_pipeline.good_documents(spark, odd, root)
    assert good.dtypes == docs.dtypes
    mixed = corpus_pipeline.mixed_sources(spark, good, root).collect()
    assert sorted(r.text for r in mixed) == sorted(x for _, x in kept)
    assert len({r.doc_id for r in mixed}) == len(mixed) and None not in {r.doc_id for r in mixed}
    assert [r.doc_id >= 1 << 62 for r in mixed if r.text == text] == [True]


def test_no_text_is_lost_to_a_repeated_id(spark):
    rows = [(1, "a", "x"), (1, "b", "x"), (1, "b", "x"), (None, "c", None), (None, "d", None), (2, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.with_own_ids(docs).collect()
    assert sorted((r.text or "") for r in got) == ["", "a", "b", "c", "d"] and len({r.doc_id for r in got}) == 5
    assert {(r.doc_id, r.text) for r in got if r.doc_id < 100} == {(1, "a"), (2, None)}


def test_empty_tables_pass_through(spark, tmp_path):
    root = data_dir("sf0.001")
    docs = spark.read.parquet(root + "/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
        assert docs.count() == 0, name


def test_sequences_follow_the_stored_order(spark, tmp_path):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id")
    docs.write.parquet(f"{tmp_path}/docs")
    pieces = corpus_pipeline.packed(spark, spark.read.parquet(f"{tmp_path}/docs"), "").groupBy("sequence_id").agg(F.min("doc"), F.max("doc"))
    ends = {}
    for sequence, low, high in sorted(pieces.collect()):
        stretch = ends.setdefault(sequence >> 28, [low, high])
        stretch[:] = min(stretch[0], low), max(stretch[1], high)
    bounds = [x for _, stretch in sorted(ends.items()) for x in stretch]
    assert len(ends) > 1 and bounds == sorted(bounds)
