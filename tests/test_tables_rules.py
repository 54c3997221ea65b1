"""Column functions, plain queries and rules against DuckDB and brute force."""

import base64
import os
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from sluice.plans import rule_jobs as RJ
from sluice.plans import table_jobs as T
from sluice.plans import table_sql as S
from tests.oracle import assert_same, data_dir

CASES = [
    (T.round_decimal, S.ROUND_DECIMAL_SQL),
    (T.bround_decimal, S.BROUND_DECIMAL_SQL),
    (T.sql_functions, S.SQL_FUNCTIONS_SQL),
    (T.fingerprint_columns, S.FINGERPRINT_COLUMNS_SQL),
    (T.group_max, S.GROUP_MAX_SQL),
    (T.left_join_aggregate, S.LEFT_JOIN_AGGREGATE_SQL),
    (T.sql_filter, S.SQL_FILTER_SQL),
    (T.replace_view, S.REPLACE_VIEW_SQL),
    (T.empty_filter, S.EMPTY_FILTER_SQL),
    (T.in_ignore_case_filter, S.IN_IGNORE_CASE_FILTER_SQL),
    (RJ.tag_users, S.TAG_USERS_SQL),
    (RJ.tag_counts, S.TAG_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf01, con, job, sql):
    assert_same(job(spark, sf01), con, sql)


def _accounts():
    return pq.read_table(os.path.join(data_dir("sf0.01"), "accounts.parquet")).to_pylist()


@pytest.mark.parametrize("job,mode", [(T.round_decimal, ROUND_HALF_UP), (T.bround_decimal, ROUND_HALF_EVEN)])
def test_rounding_agrees_with_python_decimal(spark, sf01, job, mode):
    want = {}
    for r in _accounts():
        b, s = r["balance"], r["ccy_digits"]
        want[r["row_id"]] = (Decimal(0) if b is None else None if s is None
                             else b.quantize(Decimal(1).scaleb(-s), rounding=mode))
    got = {r.row_id: r.rounded for r in job(spark, sf01).collect()}
    assert all((got[k] is None and v is None) or got[k] == v for k, v in want.items())


def test_decimal_ratio_is_exact(spark, sf01):
    got = {r.row_id: r.converted for r in T.decimal_ratio(spark, sf01).collect()}
    for r in _accounts():
        b = r["balance"]
        exp = None if b is None else (b * (r["fx_rate"] * 100) / (r["fx_units"] * 100)).quantize(
            Decimal("0.000001"), rounding=ROUND_HALF_UP)
        assert got[r["row_id"]] == exp


def test_ids_unique_positive_ordered(spark, sf01):
    rows = sorted(T.generate_id(spark, sf01).collect(), key=lambda r: r.row_id)
    ids = [int(r.gen_id) for r in rows]
    assert ids == sorted(ids) and len(set(ids)) == len(ids) and ids[0] > 0
    assert ids[0] == (T.ID_BASE_MS - 1288834974657) * 4194304


def test_protect_round_trip_and_randomised(spark, sf01):
    rows = T.protect_columns(spark, sf01).collect()
    holders = {r["row_id"]: r["holder"] for r in _accounts()}
    for r in rows:
        assert r.holder_back == holders[r.row_id]
        assert (r.holder_enc is None) == (holders[r.row_id] is None)
        if r.holder_enc is not None:
            assert "\n" not in r.holder_enc and base64.b64decode(r.holder_enc)
    same = [r.holder_enc for r in rows if holders[r.row_id] == "Ava Pell"]
    assert len(same) < 2 or len(set(same)) == len(same)


def _facts():
    rows = pq.read_table(os.path.join(data_dir("sf0.01"), "seat_facts.parquet")).to_pylist()
    groups = defaultdict(dict)
    for r in rows:
        groups[r["group_id"]][r["name"]] = [r["pos"], r["color"]]
    return groups


def _eliminate(g, i, domain):
    missing = [n for n, v in g.items() if v[i] is None]
    free = [d for d in domain if d not in {v[i] for v in g.values()}]
    if len(missing) == 1 and len(free) == 1:
        g[missing[0]][i] = free[0]


def _pair(g):
    amber = [v for v in g.values() if v[1] == "amber" and v[0] is not None and v[0] < 4]
    if len(amber) == 1:
        nxt = [v for v in g.values() if v[0] == amber[0][0] + 1]
        if len(nxt) == 1 and nxt[0][1] is None:
            nxt[0][1] = "teal"


def _result(groups):
    return {(gid, n): tuple(v) for gid, g in groups.items() for n, v in g.items()}


def test_fill_by_elimination_one_pass(spark, sf01):
    groups = _facts()
    for g in groups.values():
        snapshot = {n: list(v) for n, v in g.items()}
        _eliminate(snapshot, 0, RJ.SEATS)
        _eliminate(g, 1, RJ.COLORS)
        for n in g:
            g[n][0] = snapshot[n][0]
    got = {(r.group_id, r.name): (r.pos, r.color) for r in RJ.fill_by_elimination(spark, sf01).collect()}
    assert got == _result(groups)


def test_pair_rule_one_pass(spark, sf01):
    groups = _facts()
    for g in groups.values():
        _pair(g)
    got = {(r.group_id, r.name): (r.pos, r.color) for r in RJ.pair_rule(spark, sf01).collect()}
    assert got == _result(groups)


def test_rule_fixpoint(spark, sf01):
    groups = _facts()
    for g in groups.values():
        for _ in range(10):
            before = {n: tuple(v) for n, v in g.items()}
            _eliminate(g, 0, RJ.SEATS)
            _eliminate(g, 1, RJ.COLORS)
            _pair(g)
            if before == {n: tuple(v) for n, v in g.items()}:
                break
    got = {(r.group_id, r.name): (r.pos, r.color) for r in RJ.rule_fixpoint(spark, sf01).collect()}
    assert got == _result(groups)


def test_fixpoint_round_cap_raises(spark):
    from sluice.operators.rules import run_to_fixpoint
    from pyspark.sql import functions as F
    facts = spark.createDataFrame([(1, None), (2, None), (3, None)], "id int, x int")

    def one_at_a_time(f):
        first = f.where(F.col("x").isNull()).agg(F.min("id")).first()[0]
        return f.withColumn("x", F.when(F.col("id") == F.lit(first), F.lit(0)).otherwise(F.col("x")))

    with pytest.raises(RuntimeError):
        run_to_fixpoint(facts, [one_at_a_time], ["x"], max_rounds=2)
    assert run_to_fixpoint(facts, [one_at_a_time], ["x"], max_rounds=5).where("x is null").count() == 0


def test_extended_types_from_sql(spark):
    from sluice.functions.sql import register_functions
    register_functions(spark)
    row = spark.sql("SELECT object_id('6AE8000000000000000000FF') AS o, "
                    "object_id_time('6ae8007b00005a17c30000a9') AS t").first()
    assert row.o.oid == "6ae8000000000000000000ff"
    assert str(row.t) == "2026-11-02 03:16:11"
    with pytest.raises(Exception):
        spark.sql("SELECT object_id('xyz')").collect()


@pytest.mark.parametrize("apps,tags", [
    (["研究员", "宝宝"], ["母婴"]), (["大学", "书包"], ["大学生"]), (["育儿", "汽车"], ["母婴"]),
    (["老大", "四级"], ["大学生"]), (["宝宝", "六级"], ["大学生", "母婴"]), (["老大", "学习"], []),
    (None, []), ([], []), ([None, " 宝宝 "], ["母婴"]), (["大 学"], []),
])
def test_tag_rules(spark, apps, tags):
    from pyspark.sql import functions as F
    from sluice.operators.rules import joined_apps, tag_set
    df = spark.createDataFrame([(apps,)], "apps array<string>")
    assert df.select(tag_set(joined_apps(F.col("apps")), RJ.TAG_RULES).alias("t")).first().t == tags
