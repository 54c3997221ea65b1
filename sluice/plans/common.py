"""Shared loading for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.ingest import FORMATS
from sluice.session import use_utc
from sluice.sources.envelope import read_envelope
from sluice.sources.specs import IngestSpec, load_ingest_spec
from sluice.sources.tables import read_table, table_path


def messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_envelope(spark, table_path(root, "messages"))


def ingest_spec(spark: SparkSession, root: str, with_code_map: bool = True) -> IngestSpec:
    """Read bindings, column specs and code map once for this run."""
    return load_ingest_spec(read_table(spark, root, "topic_bindings"),
                            read_table(spark, root, "column_specs"),
                            read_table(spark, root, "code_map") if with_code_map else None,
                            known_formats=set(FORMATS))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)
