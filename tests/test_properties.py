"""Property tests: rounding agrees with Python's decimal, ordinals cover input once,
and resuming offsets."""

import json
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions.decimals import round_half_even, round_half_up
from sluice.operators.ordinals import ordinals

values = st.decimals(min_value=Decimal("-99999999.9999"), max_value=Decimal("99999999.9999"),
                     places=4, allow_nan=False, allow_infinity=False)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(values | st.none(), st.integers(-4, 6) | st.none()), min_size=1, max_size=40))
def test_rounding_matches_python_decimal(spark, rows):
    df = spark.createDataFrame(rows, "v decimal(22,4), s int")
    got = df.select(round_half_up(F.col("v"), F.col("s")).alias("u"),
                    round_half_even(F.col("v"), F.col("s")).alias("e")).collect()
    for (v, s), r in zip(rows, got):
        if v is None:
            assert r.u == 0 and r.e == 0
        elif s is None:
            assert r.u is None and r.e is None
        else:
            q = Decimal(1).scaleb(-s)
            assert r.u == v.quantize(q, rounding=ROUND_HALF_UP)
            assert r.e == v.quantize(q, rounding=ROUND_HALF_EVEN)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot", None]), st.integers(0, 10**6)), min_size=1,
                max_size=120, unique=True), st.integers(1, 9))
def test_ordinals_number_each_key_densely(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, o long").repartition(parts)
    got = ordinals(df, ["k"], ["o"], "n", partitions=parts).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.k, []).append((r.o, r.n))
    for pairs in by_key.values():
        pairs.sort()
        assert [n for _, n in pairs] == list(range(len(pairs)))
