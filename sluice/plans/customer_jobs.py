"""What customers do: profiles, visits and follow-ups from ingested operations and the service log, and account histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.timelines import day_sessions, nearest, periods, sessions
from sluice.plans.common import messages, table
from sluice.plans.ingest_jobs import OP_LOG, _spec_for, ingest_rows
from sluice.session import work_root

LOGIN = "user ([^ ]+) login ok"
FAILED_PAYMENT = "payment_failed for ([^ ]+) code="
VISIT_GAP = "30 minutes"
HISTORY_COLUMNS = ["branch", "holder", "level", "city"]


def _operations(spark: SparkSession, root: str) -> DataFrame:
    """Ingested operations with their ``customer``, the source without spaces around it."""
    rows = ingest_rows(messages(spark, root), _spec_for(spark, root, OP_LOG), OP_LOG)
    return rows.withColumn("customer", F.trim("op_source")).where("customer != ''")


def _log_events(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """The customers named by the service log where ``pattern`` finds them, once per message."""
    lines = messages(spark, root).where("topic = 'app_log'").select("partition", "offset", "ts", "value").distinct()
    return (lines.withColumn("customer", F.regexp_extract("value", pattern, 1)).where("customer != ''").drop("value"))


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Activity, main kind of operation, logins and failed payments of each customer."""
    # Operations are counted by day and by type in one reading; rows of a day have no type and those of a type no day.
    counts = (_operations(spark, root).withColumn("day", F.to_date("op_time"))
              .groupingSets([["customer", "day"], ["customer", "op_type"]], "customer", "day", "op_type")
              .agg(F.grouping("op_type").alias("of_day"), F.count("*").alias("n"), F.min("op_time").alias("first_op"), F.max("op_time").alias("last_op")))
    rank = F.when(F.col("op_type") != "", F.struct((-F.col("n")).alias("rank"), "op_type"))
    activity = counts.groupBy("customer").agg(F.sum(F.when(F.col("of_day") == 1, F.col("n"))).alias("operations"), F.min("first_op").alias("first_op"),
                                              F.max("last_op").alias("last_op"), F.count("day").alias("active_days"), F.min(rank).alias("main"))
    logged = (_log_events(spark, root, LOGIN).select("customer", F.lit(1).alias("login"), F.lit(0).alias("failed"))
              .unionAll(_log_events(spark, root, FAILED_PAYMENT).select("customer", F.lit(0), F.lit(1)))
              .groupBy("customer").agg(F.sum("login").alias("logins"), F.sum("failed").alias("failed_payments")))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return activity.join(logged, "customer", "full").select(
        "customer", count("operations"), "first_op", "last_op", count("active_days"), F.col("main.op_type").alias("main_type"),
        count("logins"), count("failed_payments"))


def customer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's operations split into visits, with a new one after half an hour without any."""
    timed = _operations(spark, root).where("op_time is not null").select("customer", "op_time", "op_type")
    work_root(spark)
    parts = day_sessions(timed, "customer", "op_time", VISIT_GAP,
                         [F.count("*").alias("operations"), F.collect_set("op_type").alias("op_types")]).checkpoint()
    return (sessions(parts, "customer", "op_time", VISIT_GAP, until="ended_at").groupBy("customer", "started_at")
            .agg(F.max("ended_at").alias("ended_at"), F.sum("operations").alias("operations"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("op_types")))).alias("op_types")))


def payment_followup(spark: SparkSession, root: str) -> DataFrame:
    """For each failed payment, when the customer came back and what they did then."""
    failed = _log_events(spark, root, FAILED_PAYMENT).select("customer", F.col("ts").alias("at"), "partition", "offset")
    # Of operations at the same time the first type in byte order counts, a missing one last.
    done = (_operations(spark, root).where("op_time is not null").groupBy("customer", F.col("op_time").alias("at"))
            .agg(F.min("op_type").alias("op_type")).withColumn("operation", F.struct("at", "op_type")).drop("op_type"))
    events = failed.unionByName(done, allowMissingColumns=True)
    # An operation at the very time of the failure does not follow it.
    order = [F.col("at"), F.col("offset").isNotNull().cast("int"), F.col("partition"), F.col("offset")]
    return (nearest(events, ["customer"], order, F.col("operation"), "next", later=True).where("offset is not null")
            .select("partition", "offset", "customer", F.col("at").alias("failed_at"), F.col("next.at").alias("next_op_at"),
                    F.col("next.op_type").alias("next_op_type")))


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """What was known of each account at any time, from the change feed."""
    changes = table(spark, root, "account_changes").where(F.col("op").isin("insert", "update", "replace", "delete"))
    latest = changes.groupBy("acct_no", "ts").agg(F.max_by(F.struct("op", *HISTORY_COLUMNS), F.struct("seq", "change_id")).alias("c"))
    state = F.when(F.col("c.op") != "delete", F.struct(*[f"c.{x}" for x in HISTORY_COLUMNS]))
    return periods(latest, "acct_no", "ts", state).select("acct_no", "state.*", "valid_from", "valid_to")
