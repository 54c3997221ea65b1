"""Exact 0-based ordinals in sort order, per key or global, without a one-task window.

A window ordered over a whole table (or a hot key) runs in a single task.
Instead rows are range-partitioned on (keys, order), numbered inside each range
partition, and shifted by the counts of the earlier partitions that hold the
same key.  The partition assignment is materialised once with a reliable
checkpoint, because sampled range bounds may differ between evaluations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import work_root


TARGET_RANGE_BYTES = 128 * 1024 * 1024


def range_count(frame: DataFrame) -> int:
    """Ranges for ``frame``: about 128 MB each by Catalyst's size estimate, and
    at least ``spark.sql.shuffle.partitions``.  Reading the estimate runs no job."""
    spark = frame.sparkSession
    floor = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    try:
        size = int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return floor
    return max(floor, -(-size // TARGET_RANGE_BYTES))


def ordinals(frame: DataFrame, keys: list[str], order: list[str], out: str = "ordinal",
             partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its key by ``order``.

    ``order`` must make rows unique within a key for the result to be
    deterministic.  With no ``keys`` the ordinal is global.
    """
    spark = frame.sparkSession
    n = partitions or range_count(frame)
    cols = [*keys, *order]
    staged = (frame.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in cols])
              .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in cols])
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    work_root(spark)
    staged = staged.checkpoint(eager=True)
    key_cols = [F.col(k) for k in keys]
    counts = (staged.groupBy("_pid", *key_cols)
              .agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first")))
    w = (Window.partitionBy(*key_cols).orderBy("_pid") if keys else Window.orderBy("_pid"))
    counts = counts.withColumn(
        "_before", F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    c = counts.select("_pid", *[F.col(k).alias(f"_k_{k}") for k in keys], "_before", "_first")
    cond = staged["_pid"] == c["_pid"]
    for k in keys:
        cond = cond & staged[k].eqNullSafe(c[f"_k_{k}"])
    joined = staged.join(c, cond, "inner").drop(c["_pid"]).drop(*[f"_k_{k}" for k in keys])
    return (joined.withColumn(out, (F.col("_before") + F.col("_mid") - F.col("_first")).cast("long"))
            .drop("_pid", "_mid", "_before", "_first"))
