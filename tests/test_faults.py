"""Large code tables, failed writes, empty results and exact texts, on rows made up for the tests."""

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import session
from sluice.functions.decimals import exact_ratio
from sluice.operators.schemas import infer_schema
from sluice.operators import ingest as ing
from sluice.operators.keyed import hashes_matching, keys_matching
from sluice.plans import keyed_jobs
from sluice.sources.envelope import ENVELOPE_SCHEMA
from sluice.sources.specs import load_ingest_spec

T0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def spec_with(spark, n_codes):
    bindings = spark.createDataFrame([("t", "log", "2C", "text")],
                                     "topic_name string, table_name string, field_split string, format string")
    columns = spark.createDataFrame([("log", "kind", "string", 1, None), ("log", "n", "int", 2, None)],
                                    "table_name string, column_name string, column_type string, column_index int, column_data string")
    codes = spark.range(n_codes).select(F.lit("t").alias("topic_name"), F.lit("kind").alias("column_name"),
                                        F.concat(F.lit("K"), "id").alias("source_code"),
                                        F.when(F.col("id") != 1, F.concat(F.lit("code "), "id")).alias("target_code"))
    return load_ingest_spec(bindings, columns, codes)


def records(spark, values, start=0):
    return spark.createDataFrame([("t", 0, start + i, None, v, T0) for i, v in enumerate(values)], ENVELOPE_SCHEMA)


@pytest.mark.parametrize("n_codes", [50, 50_000])
def test_codes_apply_at_every_table_size(spark, n_codes):
    rows = ing.ingest_table(records(spark, ["K0,1", "K1,2", "K49,3", "other,4", "K2,5\n"]), spec_with(spark, n_codes), "log")
    assert [(r.kind, r.n) for r in rows.orderBy("offset").collect()] == [
        ("code 0", 1), ("", 2), ("code 49", 3), ("other", 4), ("code 2", None)]


def dump(spark, rows):
    return spark.createDataFrame([(k, "hash", f, v, T0) for k, f, v in rows],
                                 "key string, kind string, field string, value string, written_at timestamp")


def test_every_hash_gives_a_row_and_keys_match_whole(spark):
    items = dump(spark, [("person:1", "name", "A"), ("person:2", "Nick", "x"), ("person:3\n", "name", "B")])
    assert {tuple(r) for r in hashes_matching(items, "person:*", ["name"]).collect()} == {("1", "A"), ("2", None), ("3\n", "B")}
    assert [r.key for r in keys_matching(items, "person:[0-9]").orderBy("key").collect()] == ["person:1", "person:2"]


def test_sql_insert_into_a_uri(spark, tmp_path, monkeypatch):
    dump(spark, [("person:1", "age", "61"), ("person:2", "age", "70\n")]).withColumn("pos", F.lit(0)).write.parquet(
        f"{tmp_path}/keyed_values.parquet")
    monkeypatch.setattr(session, "work_root", lambda _: f"file://{tmp_path}/work")
    assert [tuple(r) for r in keyed_jobs.sql_insert(spark, str(tmp_path)).collect()] == [(1, None, 61)]


def test_ratio_is_exact_over_the_whole_range(spark):
    rows = [("1200000000000000.1234", "1.23456789", 100), ("-999999999999999999.9999", "123.45678901", 1),
            ("0.0001", "0.00500000", 1), ("-0.0001", "0.00500000", 1), ("7.0000", "-1.50000000", 3), (None, "1.00000000", 1)]
    df = spark.createDataFrame([(v and Decimal(v), Decimal(n), d) for v, n, d in rows], "v decimal(22,4), n decimal(18,8), d int")
    got = [r[0] for r in df.select(exact_ratio(F.col("v"), F.col("n") * 100, F.col("d") * 100)).collect()]
    with localcontext(prec=80):
        want = [v and (Decimal(v) * Decimal(n) / d).quantize(Decimal("1e-6"), ROUND_HALF_UP) for v, n, d in rows]
    assert got == want


def test_maps_within_maps(spark):
    inner = {f"k{i}": {f"x{j}": j for j in range(5)} for i in range(5)}
    docs = spark.createDataFrame([("a", json.dumps({"prefs": inner}))], "_id string, doc string")
    assert infer_schema(docs, 4).simpleString() == "struct<prefs:map<string,map<string,int>>>"
