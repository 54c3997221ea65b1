"""Neighbours in time: what came right before or after a row of the same key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest(rows: DataFrame, keys: list[str], order: list[Column], value: Column, name: str, later: bool = False,
            own: bool = False) -> DataFrame:
    """Add ``name``: the closest ``value`` that is not NULL on an earlier (or ``later``) row of the same key.

    ``order`` starts with a timestamp and tells all rows of a key apart.  With ``own`` a row's own value
    comes first.  Each day of a key is ordered by itself, and where it has nothing the last value of
    the days before it is taken, so a key with a large part of all rows is spread over many tasks.
    """
    at = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)])
    staged = rows.withColumns({"_day": F.to_date(order[0]), "_at": at, "_value": value})
    direction = (lambda c: F.col(c).desc()) if later else (lambda c: F.col(c).asc())
    pick = F.min_by if later else F.max_by
    day = [*keys, "_day"]
    within = Window.partitionBy(*day).orderBy(direction("_at")).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    across = Window.partitionBy(*keys).orderBy(direction("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (staged.groupBy(*day).agg(pick("_value", F.when(F.col("_value").isNotNull(), F.col("_at"))).alias("_last"))
            .withColumn("_before", F.last("_last", ignorenulls=True).over(across)).select(*day, "_before"))
    s, d = staged.withColumn("_within", F.last("_value", ignorenulls=True).over(within)).alias("s"), days.alias("d")
    same = F.lit(True)
    for k in day:
        same = same & F.col(f"s.{k}").eqNullSafe(F.col(f"d.{k}"))
    return s.join(d, same, "left").select("s.*", F.coalesce("s._within", "d._before").alias(name)).drop("_day", "_at", "_value", "_within")


def _day_starts(rows: DataFrame, key: str, time: str, end: str, gap: str) -> DataFrame:
    """Add ``_day`` and ``_start``: when the part of a visit within that day began."""
    day = Window.partitionBy(key, "_day").orderBy(time)
    previous = F.last(end, ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, -1))
    is_start = previous.isNull() | (F.col(time) > previous + F.expr(f"interval {gap}"))
    return (rows.withColumn("_day", F.to_date(time)).withColumn("_start", F.when(is_start, F.col(time)))
            .withColumn("_start", F.last("_start", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow))))


def sessions(rows: DataFrame, key: str, time: str, gap: str, until: str | None = None) -> DataFrame:
    """Add ``started_at`` to every row: when the visit it belongs to began.

    A visit ends when the key has no further row within ``gap`` (an interval, itself included).
    Rows may last ``until`` a later time, if those of a key do not overlap.  Rows are ordered within
    each day of a key; past midnight, only the first and last visits of its days are compared.
    """
    end = until or time
    parts = _day_starts(rows, key, time, end, gap)
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = parts.groupBy(key, "_day").agg(F.min("_start").alias("_first"), F.max("_start").alias("_last"), F.max(end).alias("_end"))
    goes_on = F.coalesce(F.col("_first") <= F.last("_end", ignorenulls=True).over(before) + F.expr(f"interval {gap}"), F.lit(False))
    # A day's last visit began on that day, unless it is also the first one and goes on from the day before.
    own = F.when(~F.col("_goes_on") | (F.col("_last") > F.col("_first")), F.col("_last"))
    first = (days.withColumn("_goes_on", goes_on).withColumn("_own", own)
             .select(key, "_day", "_first", F.when(F.col("_goes_on"), F.last("_own", ignorenulls=True).over(before)).alias("_began")))
    began = F.coalesce(F.when(F.col("_start") == F.col("_first"), F.col("_began")), F.col("_start"))
    others = [c for c in rows.columns if c not in (key, time)]
    return parts.join(first, [key, "_day"]).select(key, time, *others, began.alias("started_at"))


def day_sessions(rows: DataFrame, key: str, time: str, gap: str, totals: list[Column]) -> DataFrame:
    """One row for each part of a visit within a day: ``key``, ``time`` (its first), ``ended_at`` and ``totals`` of its rows.

    ``rows`` are read and ordered once; ``sessions`` then puts together the parts of visits past midnight.
    """
    return (_day_starts(rows, key, time, time, gap).groupBy(key, "_day", "_start").agg(F.max(time).alias("ended_at"), *totals)
            .drop("_day").withColumnRenamed("_start", time))


def periods(changes: DataFrame, key: str, time: str, state: Column) -> DataFrame:
    """``key, valid_from, valid_to, state`` for every longest period in which a key's state stays the same.

    ``changes`` has one row per key and time; the state, a struct, holds from then on, and a NULL one
    means that there is nothing from then on.  ``valid_to`` is NULL while nothing has changed since.
    """
    known = changes.select(key, F.col(time).alias("valid_from"), F.struct(state.alias("state")).alias("now"))
    order = [F.col("valid_from")]
    turns = (nearest(known, [key], order, F.col("now"), "before")
             .where(~F.col("now.state").eqNullSafe(F.col("before.state"))).drop("before"))
    return (nearest(turns, [key], order, F.col("valid_from"), "valid_to", later=True)
            .where("now.state is not null").select(key, "valid_from", "valid_to", "now.state"))
