"""Data-quality and audit jobs against plain Python over the same tables."""

from collections import Counter, defaultdict

from sluice.plans import ingest_jobs, keyed_jobs


def test_value_checks_agree_with_the_ingest(spark, sf01):
    codes = {(r.topic_name, r.column_name, r.source_code) for r in spark.read.parquet(f"{sf01}/code_map.parquet").collect()}
    raw = ingest_jobs.bind_columns(spark, sf01).distinct().collect()
    typed = [r for r in ingest_jobs.ingest_op_log(spark, sf01).collect() if r.topic == "ops_csv"]
    got = {r.column_name: r for r in ingest_jobs.field_quality(spark, sf01).where("topic = 'ops_csv'").collect()}
    assert {r.records for r in got.values()} == {len(typed)} == {len(raw)}
    for column, r in got.items():
        assert r.mapped == sum(("ops_csv", column, x[column]) in codes for x in raw)
        nulls = sum(x[column] is None for x in typed)
        assert r.lost <= nulls <= r.lost + r.blank
    missing = Counter(x.op_type for x in raw if x.op_type and ("ops_csv", "op_type", x.op_type) not in codes)
    listed = ingest_jobs.unmapped_codes(spark, sf01).where("topic = 'ops_csv' and column_name = 'op_type'").collect()
    assert {r.raw_value: r.records for r in listed} == missing and all(r.first_ts <= r.last_ts for r in listed)


def test_hash_tables(spark, sf01):
    latest, names = {}, defaultdict(set)
    for r in spark.read.parquet(f"{sf01}/keyed_values.parquet").where("kind = 'hash'").collect():
        if ":" in r.key:
            name = r.key.split(":")[0]
            row = latest.setdefault((name, r.key[len(name) + 1:]), {})
            if r.field is not None:
                names[name].add(r.field)
                new = (r.written_at, r.value is not None, r.value or "", r.value)
                row[r.field] = max(row.get(r.field, new), new)
    got = {(r.table_name, r._id): dict(zip(r.column_names, r.column_values)) for r in
           keyed_jobs.infer_hash_tables(spark, sf01).collect()}
    assert got == {k: {n: row[n][3] if n in row else None for n in sorted(names[k[0]])} for k, row in latest.items()}


def test_spec_scan_lists_the_columns_of_bound_topics(spark, tmp_path):
    bindings = [("a", "t", "7C407C", "text", ""), ("b", "t", None, "json", ""), ("c", "none", "2c", "text", "")]
    specs = [("t", "y", " DateTime", 9, "yyyy"), ("t", "x", "INT ", 2, None), ("t", "z", "char", None, None)]
    spark.createDataFrame(bindings, "topic_name string, table_name string, field_split string, format string, topic_desc string") \
        .write.parquet(f"{tmp_path}/topic_bindings.parquet")
    spark.createDataFrame(specs, "table_name string, column_name string, column_type string, column_index int, column_data string") \
        .write.parquet(f"{tmp_path}/column_specs.parquet")
    got = sorted((tuple(r) for r in ingest_jobs.spec_scan(spark, str(tmp_path)).collect()), key=lambda r: (r[0], r[5]))
    columns = [(3, 1, "x", "int", None), (3, 2, "y", "datetime", "yyyy"), (3, 3, "z", "char", None)]
    assert got == [("a", "t", "text", "|@|", *c) for c in columns] + [("b", "t", "json", None, *c) for c in columns]
