"""Topic records in the envelope layout: topic, partition, offset, key, value, ts.

Batch reads take a Parquet folder or any DataFrame; a streaming read takes a
folder of landed files (or a Kafka source built by the caller) and yields the
same columns, so every operator downstream is shared between batch and stream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]
SOURCE_KEY = ["topic", "partition", "offset"]


def read_envelope(spark: SparkSession, path: str) -> DataFrame:
    """Read envelope records from Parquet with the declared schema (no inference)."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def topic_scan(records: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Keep the records of the listed topics (exact names), envelope columns only.

    The ``isin`` filter is pushed into the Parquet scan, so only row groups that
    can hold the topics are read.
    """
    wanted = sorted(set(topics))
    return records.where(F.col("topic").isin(wanted)).select(*ENVELOPE_COLUMNS)


def read_envelope_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream envelope records from a landing folder of Parquet files."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_envelope(kafka_frame: DataFrame) -> DataFrame:
    """Normalise a ``format('kafka')`` frame to the envelope layout."""
    return kafka_frame.select(
        F.col("topic"),
        F.col("partition").cast("int"),
        F.col("offset").cast("long"),
        F.col("key").cast("string"),
        F.col("value").cast("string"),
        F.col("timestamp").alias("ts"),
    )


def kafka_stream(spark: SparkSession, servers: str, topics: list[str], starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Subscribe to topics on a Kafka cluster and return envelope records.

    ``starting_offsets`` is ``earliest``, ``latest`` or the JSON of
    :func:`sluice.operators.offsets.starting_offsets`; ``max_offsets_per_trigger``
    caps how many records each micro-batch reads.  Needs Spark's Kafka
    connector on the classpath.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return kafka_envelope(reader.load())
