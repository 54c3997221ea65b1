"""Exact decimal column functions: rounding to a per-row scale, and ratios.

Spark's ``round``/``bround`` need a literal scale, so a per-row scale becomes a
``CASE`` over a bounded range of scales; every branch is exact decimal
arithmetic cast to ``decimal(38,18)``.  Nothing goes through floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT_TYPE = "decimal(38,18)"
MIN_SCALE = -18
MAX_SCALE = 18


def _per_row_scale(value: Column, scale: Column, fn) -> Column:
    expr = F.when(value.isNull(), F.lit(0).cast(RESULT_TYPE)).when(scale.isNull(), F.lit(None).cast(RESULT_TYPE))
    for k in range(MIN_SCALE, MAX_SCALE):
        expr = expr.when(scale == k, fn(value, k).cast(RESULT_TYPE))
    return (expr.when(scale >= MAX_SCALE, value.cast(RESULT_TYPE))
            .otherwise(F.raise_error(F.concat(F.lit("rounding scale below the supported range: "),
                                              scale.cast("string")))))


def round_half_up(value: Column, scale: Column) -> Column:
    """Round to ``scale`` places, halves away from zero; a negative scale rounds
    to tens, hundreds, ...  A NULL value gives 0, a NULL scale NULL."""
    return _per_row_scale(value, scale, F.round)


def round_half_even(value: Column, scale: Column) -> Column:
    """As :func:`round_half_up`, with exact halves going to the even neighbour."""
    return _per_row_scale(value, scale, F.bround)


def sql_expression(fn_name: str, value: str, scale: str) -> str:
    """The same rounding as SQL text over ``value`` and ``scale`` expressions."""
    parts = [f"CASE WHEN {value} IS NULL THEN CAST(0 AS {RESULT_TYPE})",
             f"WHEN {scale} IS NULL THEN CAST(NULL AS {RESULT_TYPE})"]
    for k in range(MIN_SCALE, MAX_SCALE):
        parts.append(f"WHEN {scale} = {k} THEN CAST({fn_name}({value}, {k}) AS {RESULT_TYPE})")
    parts.append(f"WHEN {scale} >= {MAX_SCALE} THEN CAST({value} AS {RESULT_TYPE})")
    parts.append(f"ELSE raise_error('rounding scale below the supported range') END")
    return " ".join(parts)


def exact_ratio(value: Column, numerator: Column, denominator: Column, scale: int = 6) -> Column:
    """``value * numerator / denominator`` rounded half up to ``scale`` places, exactly.

    A product of two wide decimals can need more than 38 digits.  The whole and
    the fractional part of the numerator are therefore multiplied apart, and what
    divides evenly is taken out first.  The rest has room for all its digits and is
    rounded once.  ``value`` may have 18 digits before the point and 4 after it,
    ``numerator`` 13 and 8.
    """
    v = value.cast("decimal(22,4)")
    whole = F.when(numerator >= 0, F.floor(numerator)).otherwise(F.ceil(numerator)).cast("decimal(14,0)")
    part = (numerator - whole).cast("decimal(9,8)")
    d = denominator.cast("decimal(10,0)")
    large = (v * whole).cast("decimal(38,4)")
    rest = large % d
    even = ((large - rest).cast("decimal(32,0)") / d).cast(f"decimal(38,{scale})")
    small = (rest + v * part).cast("decimal(38,12)") / denominator.cast(f"decimal({32 + scale - 12 + scale},{scale})")
    return (even + small.cast(f"decimal(38,{scale})")).cast(f"decimal(38,{scale})")
