"""Customer jobs against DuckDB, and tags and actions in documents against plain Python."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.operators.timelines import day_sessions, nearest, periods, sessions
from sluice.plans import customer_jobs, document_jobs, rule_jobs
from sluice.sources.envelope import ENVELOPE_SCHEMA
from tests.oracle import data_dir, duck


NOON = dt.datetime(2026, 11, 1, 12)
# Made-up operations "time,customer,type" and log lines, with the message's offset: some come again, once with another
# text, and some have no customer, time, type or value.
OPERATIONS = [
    (0, "2026-11-01 12:10:00,ann,b"), (0, "2026-11-01 12:10:00,ann,b"), (0, "2026-11-01 12:10:00,ann,a"), (1, "2026-11-01 12:40:00, ann ,a"),
    (2, "2026-11-01 23:59:00,ann,b"), (3, "2026-11-02 00:20:00,ann,"), (4, "never,ann,a"), (5, "2026-11-01 12:00:00,,a"), (6, "2026-11-01 12:00:00,  ,a"),
    (7, None), (8, "short"), (9, "2026-11-01 12:00:00,bob,"), (None, "2026-11-01 12:30:00,Ann,c"), (10, "never,eve,")]
LINES = [(0, "payment_failed for ann code=5"), (0, "payment_failed for ann code=5"), (1, "user ann login ok"), (2, "payment_failed for bob code=5"),
         (3, None), (4, ""), (5, "user dan login ok"), (None, "payment_failed for eve code=1")]


def store_messages(spark, root, operations=OPERATIONS, lines=LINES):
    rows = [("ops", 0, i, None, v, NOON) for i, v in operations] + [("app_log", 0, i, None, v, NOON) for i, v in lines]
    columns = [("op_time", "timestamp", "yyyy-MM-dd HH:mm:ss"), ("op_source", "string", None), ("op_type", "string", None)]
    for name, data, schema in [
            ("messages", rows, ENVELOPE_SCHEMA),
            ("topic_bindings", [("ops", "op_log", "2C", "text")], "topic_name string, table_name string, field_split string, format string"),
            ("column_specs", [("op_log", n, t, i, d) for i, (n, t, d) in enumerate(columns)],
             "table_name string, column_name string, column_type string, column_index int, column_data string"),
            ("code_map", [], "topic_name string, column_name string, source_code string, target_code string")]:
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def clock(t):
    return t and f"{t:%d %H:%M}"


def test_profiles_of_odd_messages(spark, tmp_path):
    rows = customer_jobs.customer_profile(spark, store_messages(spark, tmp_path)).collect()
    assert {r.customer: (r.operations, clock(r.first_op), clock(r.last_op), r.active_days, r.main_type, r.logins, r.failed_payments) for r in rows} == {
        "ann": (6, "01 12:10", "02 00:20", 2, "a", 1, 1), "Ann": (1, "01 12:30", "01 12:30", 1, "c", 0, 0),
        "bob": (1, "01 12:00", "01 12:00", 1, None, 0, 1), "dan": (0, None, None, 0, None, 1, 0), "eve": (1, None, None, 0, None, 0, 1)}
    assert len(rows) == 5


def test_sessions_of_odd_messages(spark, tmp_path):
    rows = customer_jobs.customer_sessions(spark, store_messages(spark, tmp_path)).collect()
    assert sorted((r.customer, clock(r.started_at), clock(r.ended_at), r.operations, r.op_types) for r in rows) == [
        ("Ann", "01 12:30", "01 12:30", 1, ["c"]), ("ann", "01 12:10", "01 12:40", 3, ["a", "b"]),
        ("ann", "01 23:59", "02 00:20", 2, ["", "b"]), ("bob", "01 12:00", "01 12:00", 1, [""])]


def test_followups_of_odd_messages(spark, tmp_path):
    rows = customer_jobs.payment_followup(spark, store_messages(spark, tmp_path)).collect()
    assert sorted((r.offset, r.customer, clock(r.failed_at), clock(r.next_op_at), r.next_op_type) for r in rows) == [
        (0, "ann", "01 12:00", "01 12:10", "a"), (2, "bob", "01 12:00", None, None)]


# The follow-up plans two equal branches, which share their parsed operations when they run.
@pytest.mark.parametrize("job,branches", [(customer_jobs.customer_profile, 1), (customer_jobs.payment_followup, 2)])
def test_messages_are_parsed_once(spark, sf01, job, branches):
    plan = job(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == branches


AT = dt.datetime(2026, 11, 1, 23)


def times(spark, rows):
    """Rows of a key and minutes after 23:00, so that most of them are on the next day."""
    return spark.createDataFrame([(k, AT + dt.timedelta(minutes=m), v) for k, m, v in rows], "k string, at timestamp, v string")


def minutes(t):
    return t and (t - AT).total_seconds() / 60


def test_neighbours_are_found_across_days(spark):
    rows = times(spark, [("a", 0, "x"), ("a", 5, None), ("a", 90, None), ("a", 3000, "y"), ("a", 9000, None), ("b", 100, None), (None, 1, "z"), (None, 99, None)])
    find = lambda **how: {(r.k, minutes(r.at)): r.found for r in nearest(rows, ["k"], [F.col("at")], F.col("v"), "found", **how).collect()}
    assert find() == {("a", 0): None, ("a", 5): "x", ("a", 90): "x", ("a", 3000): "x", ("a", 9000): "y", ("b", 100): None,
                      (None, 1): None, (None, 99): "z"}
    assert find(later=True) == {("a", 0): "y", ("a", 5): "y", ("a", 90): "y", ("a", 3000): None, ("a", 9000): None, ("b", 100): None,
                                (None, 1): None, (None, 99): None}
    assert find(own=True)["a", 3000] == "y"


def test_sessions_run_past_midnight_and_end_after_the_gap(spark):
    rows = times(spark, [("a", m, "") for m in (0, 30, 60, 60, 90, 121, 5000)] + [("b", 45, "")])
    got = Counter((r.k, minutes(r.started_at)) for r in sessions(rows, "k", "at", "30 minutes").collect())
    assert got == {("a", 0): 5, ("a", 121): 1, ("a", 5000): 1, ("b", 45): 1}


def test_sessions_go_on_for_several_days_and_skip_unknown_rows(spark):
    day = 24 * 60
    starts = [0, 20 * 60, 2 * day, 2 * day, 3 * day, 5 * day, 8 * day, 8 * day + 90, 9 * day, 20 * day]
    rows = times(spark, [("a", m, "") for m in starts] + [("b", day, ""), (None, 5, "")]).unionByName(
        spark.sql("select 'a' k, timestamp(null) at, 'x' v"))
    got = sorted((r.k, minutes(r.at), minutes(r.started_at)) for r in sessions(rows, "k", "at", "2 days").collect())
    assert got == [("a", m, 0 if m <= 5 * day else 8 * day if m <= 9 * day else 20 * day) for m in starts] + [("b", day, day)]


def test_sessions_shuffle_rows_only_by_day(spark, tmp_path):
    times(spark, [("a", m, "") for m in range(0, 5000, 9)]).write.parquet(f"{tmp_path}/rows")
    plan = sessions(spark.read.parquet(f"{tmp_path}/rows"), "k", "at", "30 minutes")._jdf.queryExecution().executedPlan().toString()
    # The rows once with all columns and once to sum up the days, and the days twice.
    assert plan.count("Exchange") <= 4


def test_parts_of_a_day_join_to_the_same_sessions_in_one_reading(spark, tmp_path):
    times(spark, [("a", m, "") for m in (0, 30, 59, 60, 60, 90, 121, 5000)] + [("b", 45, ""), (None, 1, "")]).write.parquet(f"{tmp_path}/rows")
    parts = day_sessions(spark.read.parquet(f"{tmp_path}/rows"), "k", "at", "30 minutes", [F.count("*").alias("n")])
    assert parts._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert sorted((r.k, minutes(r["at"]), minutes(r.ended_at), r.n) for r in parts.where("k is not null").collect()) == [
        ("a", 0, 59, 3), ("a", 60, 90, 3), ("a", 121, 121, 1), ("a", 5000, 5000, 1), ("b", 45, 45, 1)]
    whole = sessions(parts, "k", "at", "30 minutes", until="ended_at").groupBy("k", "started_at").agg(F.sum("n").alias("n"))
    assert {(r.k, minutes(r.started_at)): r.n for r in whole.collect()} == {("a", 0): 6, ("a", 121): 1, ("a", 5000): 1, ("b", 45): 1}


def test_periods_join_equal_states(spark):
    rows = times(spark, [("a", 0, None), ("a", 1, "x"), ("a", 2000, "x"), ("a", 4000, "y"), ("a", 4001, None), ("a", 4002, None), ("a", 9000, "y")])
    got = sorted((minutes(r.valid_from), minutes(r.valid_to), r.state.v) for r in
                 periods(rows, "k", "at", F.when(F.col("v").isNotNull(), F.struct("v"))).collect())
    assert got == [(1, 4000, "x"), (4000, 4001, "y"), (9000, None, "y")]


def profiles(root):
    return {i: json.loads(d) for i, d in duck(root).execute("select _id, doc from profiles").fetchall()}


def brute_tags(doc):
    apps, own = doc.get("apps"), doc.get("tags")
    text = ",".join(x if isinstance(x, str) else json.dumps(x) for x in apps) if isinstance(apps, list) else ""
    found = {r.tag for r in rule_jobs.TAG_RULES if any(n in text for n in r.needles)}
    return found, sorted(found | {x for x in own if isinstance(x, str)} if isinstance(own, list) else found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tags_are_saved_in_documents(spark, tmp_path, scale):
    docs, tagged = profiles(data_dir(scale)), rule_jobs.tag_collection(spark, data_dir(scale))
    rows = tagged.collect()
    assert len(rows) == len(docs) and any(r.tags for r in rows)
    for r in rows:
        found, tags = brute_tags(docs[r._id])
        assert r.tags == tags and json.loads(r.doc) == (docs[r._id] | {"tags": tags} if found else docs[r._id])
    tagged.select("_id", "doc").write.parquet(f"{tmp_path}/profiles.parquet")
    assert sorted(map(tuple, rule_jobs.tag_collection(spark, str(tmp_path)).collect())) == sorted(map(tuple, rows))


def test_other_fields_keep_their_text(spark, tmp_path):
    docs = ['{"n": 1.50, "apps": ["宝宝", 5, null], "tags": ["x", 7, "x"], "e": {}, "": [1e3]}', '{"apps": "宝宝"}', '{"apps": ["a", "b"], "tags": 3}']
    spark.createDataFrame([(str(i), d) for i, d in enumerate(docs)], "_id string, doc string").write.parquet(f"{tmp_path}/profiles.parquet")
    rows = sorted(rule_jobs.tag_collection(spark, str(tmp_path)).collect())
    assert rows[0].tags == ["x", "母婴"] and "1.50" in rows[0].doc and "1e3" in rows[0].doc
    assert [(r.tags, r.doc) for r in rows[1:]] == [([], docs[1]), ([], docs[2])]


def test_actions_per_day(spark, sf01, tmp_path):
    acts, who = Counter(), defaultdict(set)
    for i, doc in profiles(sf01).items():
        for x in doc.get("history") or []:
            key = dt.datetime.fromtimestamp(x["ts"] / 1000, dt.timezone.utc).date(), x["action"]
            acts[key] += 1
            who[key].add(i)
    got = {(r.day, r.action): (r.actions, r.customers) for r in document_jobs.behaviour_summary(spark, sf01).collect()}
    assert got == {k: (n, len(who[k])) for k, n in acts.items()}
    odd = ['{"history": [{"ts": -1, "action": "a"}, {"ts": -1, "action": "a"}, {"ts": 1.0, "action": "a"}, {"ts": "5", "action": "a"}, 7]}',
           '{"history": [{"ts": 0, "action": 5}, {"ts": 253402300800000, "action": "a"}, {"action": "a"}, null]}', '{"history": {"ts": 0}}', "{}"]
    spark.createDataFrame([(str(i), d) for i, d in enumerate(odd)], "_id string, doc string").write.parquet(f"{tmp_path}/profiles.parquet")
    assert [tuple(r) for r in document_jobs.behaviour_summary(spark, str(tmp_path)).collect()] == [(dt.date(1969, 12, 31), "a", 2, 1)]


def brute_corrections(group):
    """``group`` holds [name, pos, color] lists, which are changed in place."""
    def eliminate(i, domain):
        missing, free = [f for f in group if f[i] is None], set(domain) - {f[i] for f in group}
        if len(missing) == 1 == len(free):
            missing[0][i] = free.pop()

    while True:
        before = [list(f) for f in group]
        eliminate(1, rule_jobs.SEATS)
        sand = [f[1] for f in group if f[2] == "sand" and f[1] is not None and f[1] < 4]
        right = [f for f in group if len(sand) == 1 and f[1] == sand[0] + 1]
        if len(right) == 1:
            for f in group:
                f[2] = "plum" if f is right[0] else None if f[2] == "plum" else f[2]
        eliminate(2, rule_jobs.COLORS)
        if before == group:
            return


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrected_facts(spark, scale):
    groups = defaultdict(list)
    for g, *fact in duck(data_dir(scale)).execute("select group_id, name, pos, color from seat_facts").fetchall():
        groups[g].append(fact)
    want = {}
    for g, facts in groups.items():
        known = [f[2] for f in facts]
        brute_corrections(facts)
        want |= {(g, f[0]): (f[1], f[2], k is not None and k != f[2]) for f, k in zip(facts, known)}
    got = {(r.group_id, r.name): (r.pos, r.color, r.corrected) for r in rule_jobs.correct_facts(spark, data_dir(scale)).collect()}
    assert got == want and any(c for *_, c in got.values())
