"""Intermediate tables and column handling shared by the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sluice.session import work_root


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later stages, and tasks that are repeated after a lost
    executor, read the table instead of computing it again.
    """
    path = f"{work_root(df.sparkSession)}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: list[str]) -> list[str]:
    """Columns of ``df`` other than ``names``, compared as Spark does, ignoring case."""
    gone = {x.lower() for x in names}
    return [c for c in df.columns if c.lower() not in gone]


def quoted(name: str) -> str:
    """``name`` as a column reference, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"
