"""Jobs over the accounts table: column functions, plain Spark queries and SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.decimals import exact_ratio, round_half_even, round_half_up
from sluice.functions.digest import fingerprint, protect, unprotect
from sluice.functions.ids import ID_EPOCH_MS, generate_ids
from sluice.functions.sql import register_document_types, register_functions
from sluice.plans.common import table
from sluice.session import new_run_dir

ID_BASE_MS = int(dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
# A made-up 128-bit demonstration key; production jobs pass their own secret.
DEMO_KEY = "sluice-demo-key!"
CITIES = ["zürich", "XIAMEN", "Kraków"]
BLANK = r"\A[\x00-\x20]*\z"


def _accounts(spark, root) -> DataFrame:
    return table(spark, root, "accounts")


def round_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Balances rounded half up to each currency's minor-unit digits."""
    a = _accounts(spark, root)
    return a.select("row_id", round_half_up(F.col("balance"), F.col("ccy_digits")).alias("rounded"))


def bround_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Balances rounded half to even to each currency's minor-unit digits."""
    a = _accounts(spark, root)
    return a.select("row_id", round_half_even(F.col("balance"), F.col("ccy_digits")).alias("rounded"))


def decimal_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Balances converted by rate per units, exactly, to six places."""
    a = _accounts(spark, root)
    return a.select("row_id", exact_ratio(F.col("balance"), F.col("fx_rate") * 100,
                                          F.col("fx_units") * 100).alias("converted"))


def generate_id(spark: SparkSession, root: str) -> DataFrame:
    """A unique, time-ordered 64-bit id for every account, in row_id order."""
    return generate_ids(_accounts(spark, root).select("row_id"), ["row_id"], ID_BASE_MS, ID_EPOCH_MS)


def fingerprint_columns(spark: SparkSession, root: str) -> DataFrame:
    """Holder and account number replaced by upper-case MD5 digests."""
    a = _accounts(spark, root).select("row_id", "holder", "acct_no")
    return fingerprint(a, {"holder_md5": "holder", "acct_md5": "acct_no"}).select("row_id", "holder_md5", "acct_md5")


def protect_columns(spark: SparkSession, root: str) -> DataFrame:
    """Holder encrypted (randomised, Base64) and decrypted back."""
    key = F.lit(DEMO_KEY)
    a = _accounts(spark, root).select("row_id", protect(F.col("holder"), key).alias("holder_enc"))
    return a.withColumn("holder_back", unprotect(F.col("holder_enc"), key))


def sql_functions(spark: SparkSession, root: str) -> DataFrame:
    """The rounding functions called by name from SQL."""
    register_functions(spark)
    _accounts(spark, root).createOrReplaceTempView("accounts")
    return spark.sql("SELECT row_id, round_decimal(balance, ccy_digits) AS r_up, "
                     "bround_decimal(balance, ccy_digits) AS r_even FROM accounts")


def group_max(spark: SparkSession, root: str) -> DataFrame:
    """Largest level per branch (NULL branch is its own group)."""
    return _accounts(spark, root).groupBy("branch").agg(F.max("level").alias("max_level"))


def left_join_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Each account with its branch's largest level, by a left equi-join."""
    a = _accounts(spark, root).select("row_id", "branch", "level")
    agg = a.groupBy(F.col("branch").alias("_branch")).agg(F.max("level").alias("branch_max_level"))
    return a.join(agg, F.col("branch") == F.col("_branch"), "left").select(
        "row_id", "branch", "level", "branch_max_level")


def nest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each acct_no's (level, city) rows as a sorted array, duplicates kept."""
    a = _accounts(spark, root)
    return a.groupBy("acct_no").agg(
        F.array_sort(F.collect_list(F.struct("level", "city"))).alias("rows"))


def nest_and_save(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document per acct_no with its nested rows, saved to a collection."""
    nested = nest_rows(spark, root)
    docs = nested.select("acct_no", F.to_json(F.struct("acct_no", "rows"),
                                              {"ignoreNullFields": "false"}).alias("doc"))
    path = new_run_dir(spark, "nested-accounts")
    docs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sql_filter(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of level 4 or more in Zürich, selected with SQL over a view."""
    _accounts(spark, root).createOrReplaceTempView("accounts")
    return spark.sql("SELECT row_id, acct_no, level FROM accounts WHERE level >= 4 AND city = 'Zürich'")


def replace_view(spark: SparkSession, root: str) -> DataFrame:
    """A named view created, replaced by a narrower definition, then read."""
    a = _accounts(spark, root)
    spark.sql("DROP VIEW IF EXISTS vip_accounts_never_created")
    spark.sql("DROP TABLE IF EXISTS vip_accounts_never_created")
    a.where(F.col("level") >= 4).createOrReplaceTempView("vip_accounts")
    a.where(F.col("level") == 5).createOrReplaceTempView("vip_accounts")
    return spark.table("vip_accounts").select("row_id", "acct_no", "level")


def empty_filter(spark: SparkSession, root: str) -> DataFrame:
    """Flags for NULL or blank holder and city, and NULL or empty labels."""
    a = _accounts(spark, root)

    def blank(c):
        return F.coalesce(F.col(c).rlike(BLANK), F.lit(True))

    return a.select("row_id", blank("holder").alias("holder_empty"), blank("city").alias("city_empty"),
                    F.coalesce(F.size("labels") == 0, F.lit(True)).alias("labels_empty"))


def in_ignore_case_filter(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose city is in a list, ignoring case."""
    a = _accounts(spark, root)
    wanted = F.array(*[F.lower(F.lit(c)) for c in CITIES])
    return a.where(F.array_contains(wanted, F.lower("city"))).select("row_id", "city")


DOCUMENT_TYPES_QUERY = """
SELECT row_id,
       typed_binary_value(base64(encode(acct_no, 'UTF-8')), 5) AS bin,
       db_pointer('accounts', lpad(lower(hex(row_id)), 24, '0')) AS pointer,
       scoped_javascript(acct_no, '{}') AS script,
       flagged_regular_expression(acct_no, 'i') AS pattern,
       symbol(ccy) AS sym,
       log_timestamp(unix_seconds(updated_at), fx_units) AS stamp,
       coalesce(symbol(ccy) = symbol('CNY'), false) AS is_cny
FROM accounts
"""


def sql_document_types(spark: SparkSession, root: str) -> DataFrame:
    """Special document values built and compared in SQL text over the accounts."""
    register_document_types(spark)
    table(spark, root, "accounts").createOrReplaceTempView("accounts")
    return spark.sql(DOCUMENT_TYPES_QUERY)
