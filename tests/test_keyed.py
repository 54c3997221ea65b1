"""Keyed-store jobs against DuckDB statements, and the glob translation."""

import re

import pytest

from sluice.operators.keyed import glob_to_regex
from sluice.plans import keyed_jobs as K
from sluice.plans import keyed_sql as S
from tests.oracle import assert_same


def test_glob_translation():
    rx = re.compile(glob_to_regex("seen:2026-11-0[1-3]"))
    assert rx.match("seen:2026-11-02") and not rx.match("seen:2026-11-04") and not rx.match("seen:2026-11-021")
    assert re.match(glob_to_regex("p*:?"), "person:1") and not re.match(glob_to_regex("p*:?"), "person:12")
    assert re.match(glob_to_regex("a[!b]c"), "axc") and not re.match(glob_to_regex("a[!b]c"), "abc")
    assert re.match(glob_to_regex("a.b"), "a.b") and not re.match(glob_to_regex("a.b"), "axb")


CASES = [
    (K.keyed_table_scan, S.KEYED_TABLE_SCAN_SQL),
    (K.hashes_to_table, S.HASHES_TO_TABLE_SQL),
    (K.keyed_members_scan, S.KEYED_MEMBERS_SCAN_SQL),
    (K.key_pattern_filter, S.KEY_PATTERN_FILTER_SQL),
    (K.score_range, S.SCORE_RANGE_SQL),
    (K.rank_range, S.RANK_RANGE_SQL),
    (K.capped_list, S.CAPPED_LIST_SQL),
    (K.set_add, S.SET_ADD_SQL),
    (K.expire_rows, S.EXPIRE_ROWS_SQL),
    (K.keyed_table_write, S.KEYED_TABLE_WRITE_SQL),
    (K.keyed_put, S.KEYED_PUT_SQL),
    (K.list_append, S.LIST_APPEND_SQL),
    (K.sql_insert, S.SQL_INSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf01, con, job, sql):
    assert_same(job(spark, sf01), con, sql)


def test_keyed_table_save_modes(spark, tmp_path):
    from sluice.operators import keyed as kv
    path = str(tmp_path / "t")
    first = spark.createDataFrame([("t:1", "a"), ("t:2", "b")], "key string, v string")
    kv.save_keyed_table(first, path, "errorifexists")
    with pytest.raises(FileExistsError):
        kv.save_keyed_table(first, path, "errorifexists")
    kv.save_keyed_table(spark.createDataFrame([("t:1", "z")], "key string, v string"), path, "ignore")
    kv.save_keyed_table(spark.createDataFrame([("t:1", "c")], "key string, v string"), path, "append")
    assert sorted(map(tuple, kv.read_keyed_table(spark, path).collect())) == [("t:1", "c"), ("t:2", "b")]
    kv.save_keyed_table(spark.createDataFrame([("t:3", "d")], "key string, v string"), path, "overwrite")
    assert sorted(map(tuple, kv.read_keyed_table(spark, path).collect())) == [("t:3", "d")]


def _dump(spark, rows):
    import datetime as dt
    t = dt.datetime(2026, 11, 1)
    return spark.createDataFrame([(k, kind, f, p, v, s, None, t) for k, kind, f, p, v, s in rows],
                                 "key string, kind string, field string, pos long, value string, score double, "
                                 "ttl long, written_at timestamp")


def test_hash_patterns_extract_ids_only_for_one_trailing_star(spark):
    from sluice.operators import keyed as kv
    d = _dump(spark, [("person:1", "hash", "name", None, "a", None), ("person:1", "hash", "age", None, "30", None),
                      ("person:2", "hash", "name", None, "b", None), ("pet:9", "hash", "name", None, "c", None)])
    assert sorted(r._id for r in kv.hashes_matching(d, "person:*", ["name", "age"]).collect()) == ["1", "2"]
    assert sorted(r._id for r in kv.hashes_matching(d, "p*:*", ["name"]).collect()) == ["person:1", "person:2", "pet:9"]


def test_rank_and_score_ranges(spark):
    from pyspark.sql import functions as F
    from sluice.operators import keyed as kv
    d = _dump(spark, [("z", "zset", "a", None, None, 1.0), ("z", "zset", "b", None, None, 1.0),
                      ("z", "zset", "c", None, None, 2.0), ("y", "zset", "q", None, None, -5.0)])
    zs = kv.members(d, "zset")
    first_two = sorted((r.key, r.member, r.rank) for r in kv.rank_range(zs, 0, 1).collect())
    assert first_two == [("y", "q", 0), ("z", "a", 0), ("z", "b", 1)]
    last = sorted((r.key, r.member, r.rank) for r in kv.rank_range(zs, -1, -1).collect())
    assert last == [("y", "q", 0), ("z", "c", 2)]
    middle = sorted((r.member, r.rank) for r in kv.rank_range(zs, 1, -1).collect())
    assert middle == [("b", 1), ("c", 2)]
    assert [r.member for r in zs.where(F.col("score").between(2, 2)).collect()] == ["c"]


def test_capped_list_keeps_newest(spark):
    from sluice.operators import keyed as kv
    d = _dump(spark, [("q", "list", None, p, f"v{p}", None) for p in range(0, 50, 2)])
    kept = sorted(r.pos for r in kv.capped(kv.list_items(d), 5).collect())
    assert kept == [40, 42, 44, 46, 48]
