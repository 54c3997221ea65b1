"""Keyed changes: small built cases with NULL keys and repeats, plus DuckDB statements."""

import pytest

from sluice.operators import changes as ch
from sluice.plans import change_jobs as C
from sluice.plans import change_sql as S
from tests.oracle import assert_same, spark_rows

TARGET = "k int, v string, w string, xs array<string>"


def _target(spark):
    return spark.createDataFrame([(1, "a", "p", ["x"]), (1, "b", "q", None), (2, "c", "r", [])], TARGET)


def test_upsert_sets_every_matching_row_and_inserts(spark):
    changes = spark.createDataFrame([(1, 1, "m"), (1, 2, None), (3, 1, "n")], "k int, seq int, v string")
    got = spark_rows(ch.upsert_set(_target(spark), changes, ["k"], ["v"], ["seq"]))
    assert got == spark_rows(spark.createDataFrame(
        [(1, None, "p", ["x"]), (1, None, "q", None), (2, "c", "r", []), (3, "n", None, None)], TARGET))


def test_upsert_is_idempotent(spark):
    changes = spark.createDataFrame([(1, 1, "m"), (3, 1, "n")], "k int, seq int, v string")
    once = ch.upsert_set(_target(spark), changes, ["k"], ["v"], ["seq"])
    twice = ch.upsert_set(once, changes, ["k"], ["v"], ["seq"])
    assert spark_rows(once) == spark_rows(twice)


def test_array_push_keeps_duplicates_and_drops_unmatched(spark):
    changes = spark.createDataFrame([(1, 1, ["y"]), (1, 2, ["y"]), (3, 1, ["z"])], "k int, seq int, xs array<string>")
    got = spark_rows(ch.array_push(_target(spark), changes, ["k"], ["xs"], ["seq"]))
    assert got == spark_rows(spark.createDataFrame(
        [(1, "a", "p", ["x", "y", "y"]), (1, "b", "q", ["y", "y"]), (2, "c", "r", [])], TARGET))


def test_null_safe_lookup(spark):
    t = spark.createDataFrame([(1, None), (2, "b"), (3, None)], "id int, b string")
    probe = spark.createDataFrame([(None,), (None,), ("z",)], "b string")
    assert sorted(r.id for r in ch.key_lookup(t, probe, ["b"]).collect()) == [1, 3]
    empty = spark.createDataFrame([], "b string")
    assert ch.key_lookup(t, empty, ["b"]).count() == 0


def _brute_bulk(target_rows, change_rows):
    """Apply changes one at a time, in order, per key."""
    rows = [dict(r) for r in target_rows]
    seen = set()
    for c in sorted(change_rows, key=lambda c: (c["seq"], c["change_id"])):
        if c["change_id"] in seen or c["op"] not in ("insert", "update", "replace", "delete"):
            continue
        seen.add(c["change_id"])
        match = [r for r in rows if r["k"] == c["k"]]
        if c["op"] == "insert":
            rows.append({"id": None, "k": c["k"], "v": c["v"], "xs": c["xs"]})
        elif c["op"] == "update":
            for r in match:
                r["v"] = c["v"]
        elif c["op"] == "replace":
            for r in match:
                r["v"], r["xs"] = c["v"], c["xs"]
        else:
            rows = [r for r in rows if r["k"] != c["k"]]
    return sorted((r["id"] or -1, r["k"] or "", r["v"] or "", tuple(r["xs"] or ())) for r in rows)


def test_bulk_apply_matches_brute_force(spark):
    target = [(1, "a", "t1", ["x"]), (2, "a", "t2", None), (3, "b", "t3", []), (4, None, "t4", ["n"])]
    changes = [  # (change_id, k, seq, op, v, xs)
        (1, "a", 1, "update", "u1", ["ignored"]), (2, "a", 2, "delete", None, None),
        (3, "a", 3, "insert", "i1", ["q"]), (4, "a", 4, "replace", "r1", ["r"]),
        (5, "a", 5, "insert", "i2", None), (6, "a", 6, "update", None, None),
        (7, "b", 1, "replace", "rb", ["rb"]), (8, "c", 1, "replace", "nothing", None),
        (9, "c", 2, "insert", "ic", ["c"]), (9, "c", 2, "insert", "ic", ["c"]),
        (10, None, 1, "update", "un", None), (11, "b", 2, "push", "p", ["p"]),
        (12, "d", 1, "insert", "id", None), (13, "d", 2, "delete", None, None)]
    tdf = spark.createDataFrame(target, "id int, k string, v string, xs array<string>")
    cdf = spark.createDataFrame(changes, "change_id int, k string, seq int, op string, v string, xs array<string>")
    got = ch.bulk_apply(tdf, cdf, ["k"], ["v", "xs"], ["v"], ["seq", "change_id"])
    got_rows = sorted((r.id or -1, r.k or "", r.v or "", tuple(r.xs or ())) for r in got.collect())
    trows = [dict(zip(["id", "k", "v", "xs"], t)) for t in target]
    crows = [dict(zip(["change_id", "k", "seq", "op", "v", "xs"], c)) for c in changes]
    assert got_rows == _brute_bulk(trows, crows)


CASES = [
    (C.upsert_set, S.UPSERT_SET_SQL),
    (C.key_lookup, S.KEY_LOOKUP_SQL),
    (C.collection_save, S.COLLECTION_SAVE_SQL),
    (C.array_push, S.ARRAY_PUSH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf01, con, job, sql):
    assert_same(job(spark, sf01), con, sql)


def test_bulk_apply_job_on_table_matches_brute_force(spark, sf01):
    from tests.oracle import duck
    con = duck(sf01)
    target = [dict(zip(["id", "k", "v", "xs"], (r[0], (r[1], r[2]), (r[3], r[4], r[5]), r[6])))
              for r in con.execute("select row_id, acct_no, branch, holder, level, city, labels from accounts").fetchall()]
    changes = [dict(zip(["change_id", "k", "seq", "op", "v", "xs"], (r[0], (r[1], r[2]), r[3], r[4], (r[5], r[6], r[7]), r[8])))
               for r in con.execute("select change_id, acct_no, branch, seq, op, holder, level, city, labels from account_changes").fetchall()]
    # A replace carries labels separately from the update columns.
    want = []
    rows = [dict(r) for r in target]
    seen = set()
    for c in sorted(changes, key=lambda c: (c["seq"], c["change_id"])):
        if c["change_id"] in seen or c["op"] not in ("insert", "update", "replace", "delete"):
            continue
        seen.add(c["change_id"])
        if c["op"] == "insert":
            rows.append({"id": None, "k": c["k"], "v": c["v"], "xs": c["xs"]})
        elif c["op"] in ("update", "replace"):
            for r in rows:
                if r["k"] == c["k"]:
                    r["v"] = c["v"]
                    if c["op"] == "replace":
                        r["xs"] = c["xs"]
        else:
            rows = [r for r in rows if r["k"] != c["k"]]
    want = sorted(repr((r["id"], r["k"], r["v"], tuple(r["xs"] or ()) if r["xs"] is not None else None)) for r in rows)
    got = sorted(repr((r.row_id, (r.acct_no, r.branch), (r.holder, r.level, r.city),
                       tuple(r.labels) if r.labels is not None else None)) for r in C.bulk_apply(spark, sf01).collect())
    assert got == want


def test_array_push_into_named_struct_array(spark):
    target = spark.createDataFrame([(1, None), (2, [("old", 0)])], "k int, log array<struct<v:string,n:int>>")
    changes = spark.createDataFrame([(1, 2, "b", 2), (1, 1, "a", 1), (2, 1, "c", 3), (9, 1, "z", 9)],
                                    "k int, seq int, v string, n int")
    got = {r.k: [tuple(x) for x in r.log] for r in
           ch.array_push(target, changes, ["k"], ["v", "n"], ["seq"], push_key="log").collect()}
    assert got == {1: [("a", 1), ("b", 2)], 2: [("old", 0), ("c", 3)]}
