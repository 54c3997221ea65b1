"""Keyed-change jobs over the accounts table and its change feed.

Results are written to a fresh folder (never over the input) and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import changes as ch
from sluice.plans.common import table
from sluice.session import new_run_dir

ACCOUNT_KEY = ["acct_no", "branch"]
CHANGE_ORDER = ["seq", "change_id"]


def _save(frame: DataFrame, label: str) -> DataFrame:
    """Write a result to a new location and read it back."""
    spark = frame.sparkSession
    path = new_run_dir(spark, label)
    frame.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _changes(spark, root, op: str | None = None) -> DataFrame:
    c = table(spark, root, "account_changes")
    return c if op is None else c.where(F.col("op") == op)


def upsert_set(spark: SparkSession, root: str) -> DataFrame:
    """Update changes set level and city on every matching account; new keys are inserted."""
    target = table(spark, root, "accounts").select("row_id", "acct_no", "branch", "holder", "level", "city")
    merged = ch.upsert_set(target, _changes(spark, root, "update"), ACCOUNT_KEY, ["level", "city"], CHANGE_ORDER)
    return _save(merged, "upsert-set")


def array_push(spark: SparkSession, root: str) -> DataFrame:
    """Push changes append their labels to every matching account's labels."""
    target = table(spark, root, "accounts").select("row_id", "acct_no", "branch", "labels")
    pushes = _changes(spark, root, "push").distinct()
    return _save(ch.array_push(target, pushes, ACCOUNT_KEY, ["labels"], CHANGE_ORDER), "array-push")


def bulk_apply(spark: SparkSession, root: str) -> DataFrame:
    """Insert, update, replace and delete changes applied per key in order."""
    target = table(spark, root, "accounts").select("row_id", "acct_no", "branch", "holder", "level",
                                                   "city", "labels")
    out = ch.bulk_apply(target, _changes(spark, root), ACCOUNT_KEY,
                        value_cols=["holder", "level", "city", "labels"],
                        update_cols=["holder", "level", "city"], order=CHANGE_ORDER)
    return _save(out, "bulk-apply")


def collection_save(spark: SparkSession, root: str) -> DataFrame:
    """Replace changes saved by acct_no: each replaces all rows with its id."""
    cols = ["row_id", "acct_no", "branch", "holder", "level", "city", "labels"]
    target = table(spark, root, "accounts").select(*cols)
    saved = (ch.latest_per_key(_changes(spark, root, "replace"), ["acct_no"], CHANGE_ORDER,
                               ["branch", "holder", "level", "city", "labels"])
             .withColumn("row_id", F.lit(None).cast("long")).select(*cols))
    return _save(ch.replace_by_key(target, saved, ["acct_no"]), "collection-save")


def key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose (acct_no, branch) occurs in the change feed."""
    accts = table(spark, root, "accounts").select("row_id", "acct_no", "branch")
    return ch.key_lookup(accts, _changes(spark, root), ACCOUNT_KEY)
