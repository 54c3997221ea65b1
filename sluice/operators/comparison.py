"""Differences between two tables that should hold the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.changes import null_safe_on


def differences(expected: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, difference, changed_columns`` for every key on which the tables differ.

    ``difference`` is ``missing`` (only in ``expected``), ``extra`` (only in ``found``) or ``changed``;
    ``changed_columns`` names the columns that differ, in alphabetical order.  NULL equals
    NULL and nothing else, in keys as well.  Keys are unique within each table; the two
    have the same columns.
    """
    others = sorted(c for c in expected.columns if c not in keys)
    a = expected.withColumn("_there", F.lit(True)).alias("a")
    b = found.withColumn("_there", F.lit(True)).alias("b")
    differs = lambda c: ~F.col(f"a.`{c}`").eqNullSafe(F.col(f"b.`{c}`"))
    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in others])).cast("array<string>")
    in_a, in_b = F.col("a._there").isNotNull(), F.col("b._there").isNotNull()
    both = F.when(in_a & in_b, changed).otherwise(F.array().cast("array<string>"))
    kind = F.when(~in_b, "missing").when(~in_a, "extra").otherwise("changed")
    return (a.join(b, null_safe_on(expected, found, keys), "full")
            .select(*[F.when(in_a, F.col(f"a.`{k}`")).otherwise(F.col(f"b.`{k}`")).alias(k) for k in keys],
                    kind.alias("difference"), both.alias("changed_columns"))
            .where((F.col("difference") != "changed") | (F.size("changed_columns") > 0)))
