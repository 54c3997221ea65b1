"""Changes to tables that are stored as folders of files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import path_exists, work_root


def replace_rows(rows: DataFrame, path: str, keys: list[str], folders: dict[str, Column]) -> DataFrame:
    """Put ``rows`` into the table at ``path``, in place of stored rows with the same ``keys``.

    The table is partitioned by ``folders``, which are expressions over the keys.  Only the
    folders that ``rows`` belong to are read and written again, so the work follows the number of
    changed rows and not the size of the table.  Doing it twice gives the same table.
    Stored columns that ``rows`` lack are NULL on the new rows.  Returns the new rows.
    """
    spark = rows.sparkSession
    work_root(spark)
    rows = rows.withColumns(folders).checkpoint()
    merged = rows
    if path_exists(spark, path):
        touched = rows.select(*folders).distinct()
        old = spark.read.parquet(path).join(touched, list(folders), "left_semi")
        kept = old.join(rows.select(*keys), keys, "left_anti")
        # The folders are overwritten, so their other rows are copied first.
        merged = kept.unionByName(rows, allowMissingColumns=True).checkpoint()
    (merged.repartition(*folders, F.pmod(F.xxhash64(*keys), F.lit(8))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path))
    return rows.drop(*folders)
