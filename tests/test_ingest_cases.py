"""Ingest edge cases on small built messages."""

import datetime as dt

import pytest

from sluice.operators import ingest as ing
from sluice.operators.routing import route
from sluice.sources.envelope import ENVELOPE_SCHEMA
from sluice.sources.specs import decode_hex_delimiter, load_ingest_spec

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
COLS = [("op_date", "date", "yyyy-MM-dd"), ("op_time", " DateTime", "yyyy-MM-dd HH:mm:ss"),
        ("op_source", "varchar", None), ("op_type", "string", None), ("op_count", "INT ", None),
        ("op_total", "int", None)]
P = "2024-03-01,2024-03-01 08:00:00"


def _spec(spark, split="2C", fmt="text"):
    b = spark.createDataFrame([("t", "op_log", split, fmt, None)],
                              "topic_name string, table_name string, field_split string, format string, topic_desc string")
    c = spark.createDataFrame([("op_log", n, t, (i + 1) * 10, d) for i, (n, t, d) in enumerate(COLS)],
                              "table_name string, column_name string, column_type string, column_index int, column_data string")
    m = spark.createDataFrame([("t", "op_type", "T1", "01"), ("t", "op_type", "01", "99"),
                               ("t", "op_type", "T2", None), ("t", "op_count", "none", "0")],
                              "topic_name string, column_name string, source_code string, target_code string")
    return load_ingest_spec(b, c, m)


def _ingest(spark, values, **kw):
    spec = _spec(spark, **kw)
    recs = spark.createDataFrame([("t", 0, i, None, v, T0) for i, v in enumerate(values)], ENVELOPE_SCHEMA)
    parsed = ing.parse(ing.dispatch(recs, spec), spec)
    rows = {r.offset: r for r in ing.table_rows(parsed, spec, "op_log").collect()}
    rejected = {r.offset: r.reason for r in ing.rejects(parsed).collect()}
    return [rows.get(i) or rejected.get(i) for i in range(len(values))]


def test_text_cases(spark):
    out = _ingest(spark, [f"{P},s,T1,5,50,", f"{P},s,T7,5,50", f"{P},s,T2,5,50", f"{P},s,T1,none,50",
                          f"{P},s,T1,5", f"{P},s,T1,5,", f"{P},s,T1,1.5,2147483648", f"{P},s,T1, 5,+7",
                          "2024-02-30,x,s,T1,5,50", None])
    assert out[0].op_type == "01" and out[0].op_total == 50
    assert out[1].op_type == "T7"
    assert out[2].op_type == ""
    assert out[3].op_count == 0
    assert out[4] == "short"
    assert out[5].op_total is None
    assert out[6].op_count is None and out[6].op_total is None
    assert out[7].op_count is None and out[7].op_total == 7
    assert out[8].op_date is None and out[8].op_time is None and out[8].op_count == 5
    assert out[9] == "no_value"
    assert out[0].op_date == dt.date(2024, 3, 1)
    assert out[0].op_time == dt.datetime(2024, 3, 1, 8, 0)


def test_json_cases(spark):
    out = _ingest(spark, ['{"op_type":"T1","x":"x"}', '{"op_count":5}', "{bad", "",
                          '{"op_type":"T7","op_type":"T1","OP_COUNT":"9"}'], split=None, fmt="json")
    assert out[0].op_type == "01" and out[0].op_source == "" and out[0].op_count is None
    assert out[1].op_count == 5
    assert out[2].op_type == "" and out[2].op_date is None
    assert out[3].op_type == ""
    assert out[4].op_type == "01" and out[4].op_count is None


def test_kv_cases(spark):
    out = _ingest(spark, ["op_type=T7; op_count =5;noise;op_type=T1;op_total=a=b", ""], split="3B", fmt="kv")
    assert out[0].op_type == "01" and out[0].op_count == 5 and out[0].op_total is None
    assert out[1].op_type == "" and out[1].op_count is None


@pytest.mark.parametrize("split,delim", [("01", "\x01"), ("09", "\t"), ("7C407C", "|@|"), ("5B", "["),
                                         ("5C45", "\\E"), ("2c", ",")])
def test_literal_delimiters(spark, split, delim):
    assert decode_hex_delimiter(split) == delim
    value = delim.join([*P.split(","), "s", "T9", "1", "2"]) + delim
    out = _ingest(spark, [value, delim.join(["a", "b"])], split=split)
    assert out[0].op_type == "T9" and out[0].op_total == 2 and out[1] == "short"


@pytest.mark.parametrize("bad", ["C", "ZZ", "2C3"])
def test_bad_hex_is_an_error(spark, bad):
    with pytest.raises(ValueError):
        decode_hex_delimiter(bad)


def test_unknown_format_is_an_error(spark):
    with pytest.raises(ValueError):
        ing.check_formats(_spec(spark, fmt="xml"))


def test_registered_format(spark):
    from pyspark.sql import functions as F

    def fixed_width(value, binding):
        return F.array(*[F.substring(value, i * 3 + 1, 3) for i in range(len(binding.columns))]), F.lit(False)

    ing.register_format("fixed3", fixed_width)
    try:
        spec = _spec(spark, split=None, fmt="fixed3")
        recs = spark.createDataFrame([("t", 0, 0, None, "abcdefghiT1 012345", T0)], ENVELOPE_SCHEMA)
        rows = ing.table_rows(ing.parse(ing.dispatch(recs, spec), spec), spec, "op_log").collect()
        assert rows[0].op_source == "ghi" and rows[0].op_count == 12
    finally:
        ing.FORMATS.pop("fixed3")


def test_routes_match_anywhere_and_twice(spark):
    recs = spark.createDataFrame([("a", 0, 0, None, "a-to2-b", T0), ("a", 0, 1, None, "TO2", T0),
                                  ("a", 0, 2, None, None, T0), ("b", 0, 3, None, "x-to2", T0)], ENVELOPE_SCHEMA)
    routes = [{"route": "r1", "source_topic": "a", "regex": "(.*)to2(.*)", "target_topic": "z"},
              {"route": "r2", "source_topic": "a", "regex": "to2", "target_topic": "y"}]
    got = sorted((r.route, r.offset) for r in route(recs, routes).collect())
    assert got == [("r1", 0), ("r2", 0)]
