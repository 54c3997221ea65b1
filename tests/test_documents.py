"""Document profiling, inference and coercion against a brute-force Python walk."""

import json
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T
from sluice.operators import schemas as S
from sluice.plans import document_jobs as J
from tests.oracle import data_dir


def _kind(x):
    if x is None:
        return "null"
    if isinstance(x, bool):
        return "boolean"
    if isinstance(x, int):
        return "int" if -2**31 <= x < 2**31 else "bigint"
    if isinstance(x, float):
        return "double"
    if isinstance(x, str):
        return "string"
    return "array" if isinstance(x, list) else "object"


def _walk(x, path, out):
    if isinstance(x, dict):
        for k, v in x.items():
            out.append((path + (k,), _kind(v)))
            _walk(v, path + (k,), out)
    elif isinstance(x, list):
        for v in x:
            out.append((path + ("[]",), _kind(v)))
            _walk(v, path + ("[]",), out)


def _docs():
    t = pq.read_table(os.path.join(data_dir("sf0.01"), "profiles.parquet")).to_pylist()
    return [(r["_id"], json.loads(r["doc"])) for r in t]


def test_field_profile_matches_brute_force(spark, sf01):
    n, docs = Counter(), {}
    for _id, d in _docs():
        seen = []
        _walk(d, (), seen)
        for p, k in seen:
            n[(p, k)] += 1
            docs.setdefault((p, k), set()).add(_id)
    want = {(p, k): (c, len(docs[(p, k)])) for (p, k), c in n.items()}
    got = {(tuple(r.path), r.kind): (r.n, r.docs) for r in J.document_field_profile(spark, sf01).collect()}
    assert got == want


def _infer(spark, docs, threshold=S.MAP_KEYS):
    df = spark.createDataFrame([(str(i), d) for i, d in enumerate(docs)], "_id string, doc string")
    schema = S.infer_schema(df, threshold)
    return {f.name: f.dataType.simpleString() for f in schema.fields}


@pytest.mark.parametrize("values,expected", [
    (["1", "2"], "int"),
    (["1", "3000000000"], "bigint"),
    (["1", "1.5"], "double"),
    (["1", '"x"'], "string"),
    (["[]", "[1]"], "array<int>"),
    (["[]", "[]"], None),
    (["{}", "{}"], None),
    (['{"b":1}', '{"a":"x"}'], "struct<a:string,b:int>"),
    (["null", "null"], "void"),
    (["null", "2"], "int"),
    (['[1, "a"]', "[2.5]"], "array<string>"),
    (["[]", "5"], "int"),
    (["null", "[]"], None),
    (["{}", "5"], "string"),
    (["1", "12.0"], "double"),
    (["1e3"], "double"),
    (["5", '{"a":1}', "5"], "string"),
    (["[{}, {}]", "[null]"], None),
])
def test_type_merge_rules(spark, values, expected):
    got = _infer(spark, ['{"f":%s,"g":1}' % v for v in values])
    assert got.get("f") == expected


def test_wide_object_becomes_map(spark):
    got = _infer(spark, ['{"f":{"a":1,"b":2,"c":3}}', '{"f":{"d":4}}'], threshold=3)
    assert got["f"] == "map<string,int>"
    got = _infer(spark, ['{"f":{"a":1,"b":"x","c":3}}'], threshold=3)
    assert got["f"] == "struct<a:int,b:string,c:int>"


def test_duplicate_keys_and_empty_names(spark):
    got = _infer(spark, ['{"f":"x","f":2,"":1}'])
    assert got == {"f": "int"}


def test_inference_ignores_partitioning(spark):
    docs = [json.dumps(d) for _, d in _docs()[:300]]
    df = spark.createDataFrame([(str(i), d) for i, d in enumerate(docs)], "_id string, doc string")
    one = S.infer_schema(df.coalesce(1))
    many = S.infer_schema(df.repartition(7))
    assert one == many


def _conform(x, t):
    """Brute-force coercion: returns (ok, value)."""
    if x is None:
        return True, None
    if t == "string":
        return True, x if isinstance(x, str) else json.dumps(x, separators=(",", ":"), ensure_ascii=False)
    if t == "int":
        if isinstance(x, bool) or not isinstance(x, (int, float)):
            return False, None
        v = int(x)
        return (-2**31 <= v < 2**31), v
    if isinstance(t, tuple) and t[0] == "array":
        if not isinstance(x, list):
            return False, None
        parts = [_conform(e, t[1]) for e in x]
        return all(p[0] for p in parts), [p[1] for p in parts]
    if isinstance(t, dict):
        if not isinstance(x, dict):
            return False, None
        parts = {k: _conform(x.get(k), tt) for k, tt in t.items()}
        return all(p[0] for p in parts.values()), tuple(parts[k][1] for k in t)
    raise AssertionError(t)


def test_conform_matches_brute_force(spark, sf01):
    schema = {"name": "string", "age": "int", "sex": "string", "apps": ("array", "string"),
              "address": {"city": "string", "zip": "int"}}
    want = {}
    for _id, d in _docs():
        ok, v = _conform(d, schema)
        if ok:
            want[_id] = (v[0], v[1], v[2], tuple(v[3]) if v[3] is not None else None, v[4])
    got = {}
    for r in J.conform_documents(spark, sf01).collect():
        got[r["_id"]] = (r.name, r.age, r.sex, tuple(r.apps) if r.apps is not None else None,
                         tuple(r.address) if r.address is not None else None)
    assert set(got) == set(want)
    diffs = [k for k in want if got[k] != want[k]]
    assert not diffs, [(k, got[k], want[k]) for k in diffs[:3]]


def test_schema_drift_matches_brute_force(spark, sf01):
    from datetime import datetime, timezone
    kinds = {}
    docs = Counter()
    for _id, d in _docs():
        day = datetime.fromtimestamp(int(_id[:8], 16), timezone.utc).date()
        for k, v in d.items():
            kinds.setdefault(k, {}).setdefault(day, set()).add(_kind(v))
            docs[(k, day)] += 1
    want = {(k, day): (sorted(ks), docs[(k, day)])
            for k, by_day in kinds.items() if len({tuple(sorted(x)) for x in by_day.values()}) > 1
            for day, ks in by_day.items()}
    got = {(r.field, r.day): (r.kinds, r.docs) for r in J.schema_drift(spark, sf01).collect()}
    assert want
    assert got == want


def test_merging_does_not_depend_on_order_or_grouping():
    pick = random.Random(4)
    leaves = ["void", "boolean", "int", "bigint", "double", "string", "empty", ["decimal", 3, 2], ["decimal", 30, 1], ["decimal", 0, 9]]

    def kind(depth):
        which = pick.randrange(4) if depth else 0
        if which == 0:
            return pick.choice(leaves)
        if which == 3:
            return ["struct", {pick.choice("abc"): kind(depth - 1) for _ in range(pick.randrange(3))}]
        return [("array", "map")[which - 1], kind(depth - 1)]

    for _ in range(3000):
        types = [kind(2) for _ in range(pick.randrange(1, 6))]
        cut = pick.randrange(len(types) + 1)
        whole = S.spark_type(S.merge(types))
        pick.shuffle(types)
        assert whole == S.spark_type(S.merge([S.merge(types[:cut]), S.merge(types[cut:])])), types


def test_wide_maps_in_a_wide_map_leave_one_type(spark):
    """Made up: one object of 20,000 keys, each holding an object of 30 keys."""
    doc = json.dumps({"by_user": {f"u{i}": {f"d{j}": 1 for j in range(i % 7, 30 + i % 7)} for i in range(20_000)}})
    docs = spark.createDataFrame([("a", doc), ("b", '{"by_user": {"u1": {"d": 1.5}}}')], "_id string, doc string")
    assert S.infer_schema(docs.repartition(5), 30).simpleString() == "struct<by_user:map<string,map<string,double>>>"


def test_map_fields_match_brute_force(spark, sf01):
    got = {tuple(r.path): r for r in J.infer_map_fields(spark, sf01).collect()}
    keys, most, wide = {}, Counter(), Counter()

    def visit(x, path):
        if isinstance(x, dict) and path:
            keys.setdefault(path, set()).update(x)
            most[path] = max(most[path], len(x))
            kinds = {_kind(v) for v in x.values()} - {"null"}
            wide[path] += len(x) >= 250 and (len(kinds) <= 1 or kinds <= {"int", "bigint", "double"})
        for k, v in x.items() if isinstance(x, dict) else (("[]", v) for v in x) if isinstance(x, list) else ():
            visit(v, path + (k,))

    for _, d in _docs():
        visit(d, ())
    assert set(got) == set(keys)
    for path, r in got.items():
        assert (r.max_keys, r.distinct_keys, r.wide_objects, r.as_map) == (most[path], len(keys[path]), wide[path], wide[path] > 0)
        assert (r.value_type is None) == (not r.as_map)
    values = {_kind(v) for _, d in _docs() for v in (d.get("prefs") or {}).values()} - {"null"}
    assert got[("prefs",)].value_type == (values.pop() if len(values) == 1 else "string")


def test_sampled_schema_agrees_with_the_whole(spark, sf01):
    whole = {r.field: r.data_type for r in J.infer_schema(spark, sf01).collect()}
    sample = {r.field: r.data_type for r in J.infer_schema_sampled(spark, sf01).collect()}
    often = Counter(k for _, d in _docs() for k in d)
    assert set(sample) <= set(whole)
    assert {k for k in whole if often[k] >= 0.02 * len(_docs())} <= set(sample)


def test_collection_scan_keeps_every_number(spark, tmp_path):
    docs = ['{"a": 12.0, "b": 1, "c": "x"}', '{"a": 3, "b": "1.50", "c": null}', '{"c": [1.50, {"k": 1e3}]}']
    spark.createDataFrame([(str(i), d) for i, d in enumerate(docs)], "_id string, doc string").write.parquet(f"{tmp_path}/profiles.parquet")
    got = sorted(map(tuple, J.collection_scan(spark, str(tmp_path)).collect()))
    assert got == [("0", 12.0, "1", "x"), ("1", 3.0, "1.50", None), ("2", None, None, '[1.50,{"k":1e3}]')]
