"""Exports that go on where they stopped, and exports in parts of equal size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.paging import assign_pages, size_bounds
from sluice.session import path_exists

PROGRESS = "page long, last_id string"


def progress(spark: SparkSession, path: str) -> DataFrame:
    """The pages that an export has finished, with the last key of each."""
    if path_exists(spark, f"{path}/progress"):
        return spark.read.schema(PROGRESS).parquet(f"{path}/progress")
    return spark.createDataFrame([], PROGRESS)


def start_after(spark: SparkSession, path: str, last_id: str) -> None:
    """Make a new export begin after ``last_id``, with page 0."""
    spark.createDataFrame([(-1, last_id)], PROGRESS).write.mode("append").parquet(f"{path}/progress")


def export_pages(rows: DataFrame, path: str, publish: Callable[[DataFrame, int], None], size: int, key: str = "_id",
                 at_once: int | None = None) -> None:
    """Publish ``rows`` in pages of ``size`` in the order of ``key``, and note each finished page below ``path``.

    An export that stopped is continued by the same call: it starts after the last key noted, with the
    next page number.  ``publish(pages, first)`` gets ``at_once`` pages at a time (one for each core
    by default), as ``rows`` with a column ``page``.  If it is cut short it runs again for the same first page,
    so it should replace what it left behind; towards a message broker, some messages may repeat.
    """
    spark = rows.sparkSession
    at_once = at_once or spark.sparkContext.defaultParallelism
    done = progress(spark, path).agg(F.max("last_id"), F.max("page")).first()
    left = rows if done[0] is None else rows.where(F.col(key) > done[0])
    first = 0 if done[1] is None else done[1] + 1
    numbered = assign_pages(left, key, size).withColumn("page", F.col("page") + first).drop("ordinal")
    staged = f"{path}/from-page-{first}"
    numbered.withColumn("turn", F.expr(f"(page - {first}) div {at_once}")).write.mode("overwrite").partitionBy("turn").parquet(staged)
    turns = spark.read.schema(numbered.schema.add("turn", "long")).parquet(staged)
    for turn in range(1 + (turns.agg(F.max("turn")).first()[0] if numbered.take(1) else -1)):
        pages = turns.where(F.col("turn") == turn).drop("turn")
        publish(pages, first + turn * at_once)
        pages.groupBy("page").agg(F.max(key).alias("last_id")).write.mode("append").parquet(f"{path}/progress")


def export_parts(rows: DataFrame, path: str, parts: int, size, key: str = "_id") -> DataFrame:
    """Write ``rows`` in ``parts`` key ranges of about equal ``size`` (an expression), in key order.

    Returns the manifest ``part, min_id, max_id, documents, bytes``, which is written last, below
    ``path`` like the parts; an export without one is not complete.  Parts without rows are left out.
    """
    spark = rows.sparkSession
    bounds = size_bounds(rows.select(key, size.alias("size")), key, "size", parts)
    part = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<string>"), lambda b: F.col(key) >= b)) - 1
    (rows.withColumn("part", part).repartitionByRange("part", key).sortWithinPartitions("part", key)
     .write.partitionBy("part").parquet(f"{path}/parts"))
    written = spark.read.schema(rows.schema.add("part", "integer")).parquet(f"{path}/parts")
    manifest = written.groupBy("part").agg(F.min(key).alias("min_id"), F.max(key).alias("max_id"),
                                           F.count("*").alias("documents"), F.sum(size).cast("long").alias("bytes"))
    manifest.write.parquet(f"{path}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{path}/manifest")
