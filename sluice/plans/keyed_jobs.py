"""Jobs over a keyed-store dump and keyed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import changes as ch
from sluice.operators import keyed as kv
from sluice.plans.common import messages, table
from sluice.session import new_run_dir

AS_OF = dt.datetime(2026, 11, 8, tzinfo=dt.timezone.utc)


def _dump(spark, root) -> DataFrame:
    return table(spark, root, "keyed_values")


def keyed_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored under the 'users' table prefix, with the key suffix as name."""
    users = _dump(spark, root).where(F.col("key").startswith("users:"))
    return kv.hashes_to_rows(users, ["age", "sex"], "name", "users:").select("name", "age", "sex")


def hashes_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Hashes matching 'person:*' as rows of name, age and city, keyed by the id suffix."""
    return kv.hashes_matching(_dump(spark, root), "person:*", ["name", "age", "city"], "_id")


def keyed_members_scan(spark: SparkSession, root: str) -> DataFrame:
    """Scored members of sorted sets matching 'rank:g*'."""
    return kv.members(kv.keys_matching(_dump(spark, root), "rank:g*", "zset"), "zset")


def key_pattern_filter(spark: SparkSession, root: str) -> DataFrame:
    """Keys of two selections: three days of seen sets, and every sorted set under rank."""
    dump = _dump(spark, root)
    seen = kv.keys_matching(dump, "seen:2026-11-0[1-3]").select(F.lit("seen").alias("selection"), "key")
    rank = kv.keys_matching(dump, "rank:*", "zset").select(F.lit("rank").alias("selection"), "key")
    return seen.unionByName(rank).distinct()


def score_range(spark: SparkSession, root: str) -> DataFrame:
    """Members of rank:global with a score from 1000 to 2000."""
    zs = kv.members(_dump(spark, root).where(F.col("key") == "rank:global"), "zset")
    return zs.where(F.col("score").between(1000, 2000)).select("member", "score")


def rank_range(spark: SparkSession, root: str) -> DataFrame:
    """The last ten members of every sorted set by rank."""
    return kv.rank_range(kv.members(_dump(spark, root), "zset"), -10, -1)


def capped_list(spark: SparkSession, root: str) -> DataFrame:
    """Every list cut to its 100 newest items."""
    return kv.capped(kv.list_items(_dump(spark, root)), 100).select("key", "pos", "value")


def set_add(spark: SparkSession, root: str) -> DataFrame:
    """The seen set of 2026-11-07 with the keys of that day's messages added."""
    name = "seen:2026-11-07"
    existing = (_dump(spark, root).where((F.col("key") == name) & (F.col("kind") == "set"))
                .select(F.col("field").alias("member")))
    day = dt.datetime(2026, 11, 7, tzinfo=dt.timezone.utc)
    added = (messages(spark, root)
             .where((F.col("ts") >= F.lit(day)) & (F.col("ts") < F.lit(day + dt.timedelta(days=1)))
                    & F.col("key").isNotNull())
             .select(F.col("key").alias("member")))
    return existing.unionByName(added).distinct().select(F.lit(name).alias("key"), "member")


def expire_rows(spark: SparkSession, root: str) -> DataFrame:
    """Items stamped with their expiry time, kept when alive at 2026-11-08 00:00 UTC."""
    return kv.expiry(_dump(spark, root), AS_OF).select(
        "key", "kind", "field", "pos", "value", "score", "expires_at")


def keyed_table_write(spark: SparkSession, root: str) -> DataFrame:
    """Accounts written as keyed table 'acct' by acct_no; the latest update wins."""
    accts = table(spark, root, "accounts").select("acct_no", "holder", "level", "city", "updated_at", "row_id")
    keyed = kv.keyed_rows(accts, "acct", "acct_no", ["updated_at", "row_id"])
    path = f"{new_run_dir(spark, 'keyed-acct')}/acct"
    kv.save_keyed_table(keyed.select("key", "acct_no", "holder", "level", "city"), path, "append")
    return kv.read_keyed_table(spark, path).select("key", "acct_no", "holder", "level", "city")


def keyed_put(spark: SparkSession, root: str) -> DataFrame:
    """The city field of each account hash, last write by (seq, change_id) winning."""
    puts = table(spark, root, "account_changes").select(
        F.concat(F.lit("acct:"), F.col("acct_no")).alias("key"), F.lit("city").alias("field"),
        F.col("city").alias("value"), "seq", "change_id")
    return ch.latest_per_key(puts, ["key", "field"], ["seq", "change_id"], ["value"])


def infer_hash_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every hash in a table of its key prefix; writes the tables and returns their rows."""
    path = new_run_dir(spark, "hash-tables")
    found = kv.hash_tables(_dump(spark, root))
    found.write.parquet(f"{path}/rows")
    stored = spark.read.schema(found.schema).parquet(f"{path}/rows")
    kv.write_hash_tables(stored, f"{path}/tables")
    return stored


def list_append(spark: SparkSession, root: str) -> DataFrame:
    """queue:main with the acct_no of every push change appended in order."""
    name = "queue:main"
    existing = kv.list_items(_dump(spark, root).where(F.col("key") == name))
    pushes = (table(spark, root, "account_changes").where(F.col("op") == "push")
              .distinct()
              .select(F.lit(name).alias("key"), F.col("acct_no").alias("value"), "seq", "change_id"))
    added = ch.append_positions(existing, pushes, "key", ["seq", "change_id"])
    return existing.select("pos", "value").unionByName(added.select("pos", "value"))


def sql_insert(spark: SparkSession, root: str) -> DataFrame:
    """A person table declared, filled and queried through SQL text."""
    view = "person_source"
    hashes_to_table(spark, root).createOrReplaceTempView(view)
    path = new_run_dir(spark, "sql-person")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW person (id BIGINT, name STRING, age INT) "
              f"USING parquet OPTIONS (path '{path}')")
    spark.sql(f"""INSERT INTO person
                  SELECT CAST(_id AS BIGINT), name,
                         CASE WHEN age RLIKE '\\\\A[+-]?[0-9]+\\\\z' THEN TRY_CAST(age AS INT) END
                  FROM {view}""")
    return spark.sql("SELECT id, name, age FROM person WHERE age >= 60")
