"""Keyset paging, page numbering, balanced key ranges and document predicates.

Pages are a column, not a loop: every kept document gets its global ordinal in
key order (see :mod:`sluice.operators.ordinals`) and ``page = ordinal div
size``.  A single next page is a parallel top-k (``orderBy(key).limit(n)``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.ordinals import ordinals

STRETCH_ROWS = 100_000


def all_of(*leaves: Column) -> Column:
    """True when every leaf holds; a leaf that cannot be evaluated does not hold."""
    return reduce(lambda a, b: a & b, [F.coalesce(x, F.lit(False)) for x in leaves])


def any_of(*leaves: Column) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(x, F.lit(False)) for x in leaves])


def none_of(*leaves: Column) -> Column:
    return ~any_of(*leaves)


def next_page(frame: DataFrame, key: str, cursor: str | None, size: int) -> DataFrame:
    """The first ``size`` rows with ``key`` strictly above ``cursor``, in key order,
    with ``next_cursor``: the page's largest key, on every row.

    The page is a distributed top-k; the cursor column is computed over the
    page itself (at most ``size`` rows).
    """
    rows = frame if cursor is None else frame.where(F.col(key) > F.lit(cursor))
    page = rows.orderBy(key).limit(size)
    return page.withColumn("next_cursor", F.max(key).over(Window.partitionBy()))


def has_next(frame: DataFrame, key: str, cursors: list[str]) -> DataFrame:
    """Per cursor: whether any row's key lies strictly above it.

    The search for a cursor ends at the first such row.
    """
    found = [(c, bool(frame.where(F.col(key) > c).select(key).take(1))) for c in cursors]
    return frame.sparkSession.createDataFrame(found, "cursor string, has_next boolean")


def assign_pages(frame: DataFrame, key: str, size: int) -> DataFrame:
    """Global 0-based ``ordinal`` in key order and ``page = ordinal div size``."""
    numbered = ordinals(frame, [], [key], "ordinal")
    return numbered.withColumn("page", F.floor(F.col("ordinal") / F.lit(size)).cast("long"))


def page_summary(paged: DataFrame, key: str) -> DataFrame:
    """Per page: row count, largest key and running total of rows so far."""
    per_page = paged.groupBy("page").agg(F.count(F.lit(1)).alias("n"), F.max(key).alias("max_id"))
    w = Window.orderBy("page").rowsBetween(Window.unboundedPreceding, 0)
    return per_page.withColumn("running_total", F.sum("n").over(w).cast("long"))


def key_ranges(frame: DataFrame, key: str, chunks: int) -> DataFrame:
    """Cut rows into ``chunks`` contiguous key ranges of (nearly) equal count."""
    numbered = ordinals(frame.select(key), [], [key], "_o")
    n = numbered.count()
    chunk = F.floor(F.col("_o") * F.lit(chunks) / F.lit(max(n, 1))).cast("int")
    return (numbered.withColumn("chunk", chunk).groupBy("chunk")
            .agg(F.min(key).alias("min_id"), F.max(key).alias("max_id"), F.count(F.lit(1)).alias("n")))


def size_bounds(frame: DataFrame, key: str, size: str, chunks: int) -> list[str]:
    """The lowest keys of up to ``chunks`` key ranges of about equal total ``size``.

    A range differs from an equal share by less than the largest row.  Sizes are summed up per
    stretch of keys first, and only then row by row within a stretch.
    """
    numbered = ordinals(frame, [], [key], "_at").withColumn("stretch", F.floor(F.col("_at") / STRETCH_ROWS)).drop("_at").checkpoint()
    stretches = numbered.groupBy("stretch").agg(F.sum(size).alias("total"))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select("stretch", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("stretch").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum(size).over(within), F.lit(0))
    whole = stretches.agg(F.sum("total")).first()[0] or 1
    placed = (numbered.join(starts, "stretch").withColumn("before", before)
              .withColumn("chunk", F.least(F.expr(f"before * {chunks} div {whole}"), F.lit(chunks - 1))))
    return [r[0] for r in placed.groupBy("chunk").agg(F.min(key).alias("first")).orderBy("chunk").select("first").collect()]
