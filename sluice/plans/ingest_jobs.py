"""Metadata-driven ingest jobs: topic messages to typed op_log and meter_log tables.

The batch job reads the spec tables once, dispatches every record on its own
topic, parses, checks, binds, maps and casts it, and writes every outcome (each
target table and the rejects) with a single write partitioned by target.  The
consumed offset ranges are appended to a ledger only after that write succeeds.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import ingest as ing
from sluice.operators.offsets import in_ranges, ledger_ranges, merge_ledger, offset_bin, unconsumed
from sluice.operators.stored import replace_rows
from sluice.operators.routing import route
from sluice.plans.common import ingest_spec, messages, table
from sluice.session import new_run_dir
from sluice.sources.envelope import SOURCE_KEY, topic_scan
from sluice.sources.specs import IngestSpec, spec_table

OP_LOG = "op_log"
METER_LOG = "meter_log"
INGEST_GROUP = "ingest-op"
# Published column order of the two target tables (specs bind fields by rank).
TABLE_COLUMNS = {
    OP_LOG: ["op_date", "op_time", "op_source", "op_type", "op_count", "op_total"],
    METER_LOG: ["meter_id", "read_time", "kwh", "voltage", "status", "site", "pulses"],
}


def in_table_order(frame: DataFrame, table_name: str) -> DataFrame:
    """Put a target table's columns in its published order, after any others."""
    wanted = [c for c in TABLE_COLUMNS.get(table_name, []) if c in frame.columns]
    lead = [c for c in frame.columns if c not in wanted]
    return frame.select(*lead, *wanted)


@dataclass
class IngestOutput:
    """Where one ingest run wrote its tables, and how to read them back."""

    spark: SparkSession
    path: str
    spec: IngestSpec
    schema: object

    def frame(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/tables")

    def table(self, name: str) -> DataFrame:
        return in_table_order(ing.read_table_outcome(self.frame(), self.spec, name), name)

    def rejects(self) -> DataFrame:
        return ing.read_rejects_outcome(self.frame())

    def ledger(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/offset_ledger")


def run_ingest(records: DataFrame, spec: IngestSpec, out_dir: str,
               group_id: str | None = INGEST_GROUP) -> IngestOutput:
    """Ingest ``records`` by ``spec`` and write every outcome under ``out_dir``.

    ``out_dir/tables/target=<table>`` holds the typed rows of each target table
    and ``target=_rejects`` the quarantined messages.  After the write, the
    offset ranges of what was written (every message of a bound topic is a row or
    a reject) are appended to ``out_dir/offset_ledger``, so a message that arrives
    meanwhile stays unconsumed.
    """
    spark = records.sparkSession
    frame = ing.ingest_outcomes(records, spec)
    frame.write.mode("overwrite").partitionBy("target").parquet(f"{out_dir}/tables")
    out = IngestOutput(spark, out_dir, spec, frame.schema)
    if group_id is not None:
        (ledger_ranges(out.frame(), group_id)
         .withColumns({"row_key": F.lit(uuid.uuid4().hex), "update_time": F.current_timestamp()})
         .write.mode("append").parquet(f"{out_dir}/offset_ledger"))
    return out


def _spec_for(spark, root, table_name=None, topics=None, with_code_map=True) -> IngestSpec:
    spec = ingest_spec(spark, root, with_code_map)
    if table_name is not None:
        spec = spec.restricted_to(spec.topics(table_name))
    if topics is not None:
        spec = spec.restricted_to(topics)
    return spec


def ingest_rows(records: DataFrame, spec: IngestSpec, table_name: str) -> DataFrame:
    """Typed rows of one table, without writing (for analytics over the ingest)."""
    return in_table_order(ing.ingest_table(records, spec, table_name), table_name)


# --- jobs -----------------------------------------------------------------

def spec_scan(spark: SparkSession, root: str) -> DataFrame:
    """One ordered column list per bound topic, with the decoded delimiter."""
    return spec_table(table(spark, root, "topic_bindings"), table(spark, root, "column_specs"))


def topic_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Envelope records of three op and meter topics, with the declared schema."""
    return topic_scan(messages(spark, root), ["ops_csv", "ops_json", "meter_tsv"])


def topic_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct record of a bound topic with its own binding's table and format."""
    spec = _spec_for(spark, root, with_code_map=False)
    return ing.dispatch(messages(spark, root), spec, keep=()).select(
        *SOURCE_KEY, "table_name", "format", F.col("n_columns").cast("int"))


def _text_spec(spark, root) -> IngestSpec:
    spec = _spec_for(spark, root, with_code_map=False)
    return spec.restricted_to([t for t, b in spec.bindings.items() if b.format == "text"])


def parse_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Every text-format record split on its topic's literal delimiter."""
    spec = _text_spec(spark, root)
    parsed = ing.parse(ing.dispatch(messages(spark, root), spec, dedupe=False), spec)
    return parsed.select(*SOURCE_KEY, "fields", F.col("n_fields").cast("int"))


def parse_json_flat(spark: SparkSession, root: str) -> DataFrame:
    """Flat JSON op records picked apart into the op_log columns by key name."""
    spec = _spec_for(spark, root, with_code_map=False)
    spec = spec.restricted_to([t for t, b in spec.bindings.items()
                               if b.format == "json" and b.table == OP_LOG])
    parsed = ing.parse(ing.dispatch(messages(spark, root), spec, dedupe=False), spec)
    return parsed.where(F.col("value").isNotNull()).select(*SOURCE_KEY, "fields", "malformed")


def arity_filter(spark: SparkSession, root: str) -> DataFrame:
    """Text records with at least as many fields as their table has columns."""
    spec = _text_spec(spark, root)
    parsed = ing.parse(ing.dispatch(messages(spark, root), spec, dedupe=False), spec)
    return (parsed.where(F.col("value").isNotNull() & F.col("reason").isNull())
            .select(*SOURCE_KEY, F.col("n_fields").cast("int"), F.col("n_columns").cast("int")))


def _bound_raw(spark, root, topic: str, mapped: bool = False) -> DataFrame:
    spec = _spec_for(spark, root, topics=[topic], with_code_map=mapped)
    parsed = ing.parse(ing.dispatch(messages(spark, root), spec, dedupe=False), spec)
    table_name = spec.bindings[topic].table
    cols = spec.tables()[table_name]
    raw = ing.bind_raw(cols)
    ok = parsed.where(F.col("reason").isNull())
    if mapped:
        raw = {k: ing.map_code(v, k, spec, [topic]) for k, v in raw.items()}
    return in_table_order(ok.select("partition", "offset", *[v.alias(k) for k, v in raw.items()]), table_name)


def bind_columns(spark: SparkSession, root: str) -> DataFrame:
    """Comma-delimited op records with fields named by column rank, as raw text."""
    return _bound_raw(spark, root, "ops_csv")


def code_map(spark: SparkSession, root: str) -> DataFrame:
    """Raw op fields of the comma feed with standard codes substituted once."""
    return _bound_raw(spark, root, "ops_csv", mapped=True).select("partition", "offset", "op_type", "op_count", "op_total")


def typed_cast(spark: SparkSession, root: str) -> DataFrame:
    """Pipe-delimited op records cast to their spec types, without code mapping."""
    spec = _spec_for(spark, root, topics=["ops_pipe"], with_code_map=False)
    parsed = ing.parse(ing.dispatch(messages(spark, root), spec, dedupe=False), spec)
    return in_table_order(ing.table_rows(parsed, spec, OP_LOG, apply_code_map=False).drop("topic"), OP_LOG)


def custom_format_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The name=value pair feed ingested through its registered format."""
    spec = _spec_for(spark, root, topics=["kv_feed"])
    return ingest_rows(messages(spark, root), spec, OP_LOG).drop("topic")


def ingest_op_log(spark: SparkSession, root: str) -> DataFrame:
    """Batch ingest of every topic bound to op_log; writes op_log, rejects, ledger."""
    spec = _spec_for(spark, root, OP_LOG)
    out = run_ingest(messages(spark, root), spec, new_run_dir(spark, "ingest-op-log"))
    return out.table(OP_LOG)


def ingest_meter_log(spark: SparkSession, root: str) -> DataFrame:
    """Batch ingest of every topic bound to meter_log; writes meter_log and rejects."""
    spec = _spec_for(spark, root, METER_LOG)
    out = run_ingest(messages(spark, root), spec, new_run_dir(spark, "ingest-meter-log"),
                     group_id="ingest-meter")
    return out.table(METER_LOG)


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined messages of all bound topics, with the reason."""
    spec = _spec_for(spark, root)
    out = run_ingest(messages(spark, root), spec, new_run_dir(spark, "ingest-all"))
    return out.rejects()


def daily_op_summary(spark: SparkSession, root: str) -> DataFrame:
    """Operations per day and standard type, with summed counts and totals."""
    spec = _spec_for(spark, root, OP_LOG)
    rows = ingest_rows(messages(spark, root), spec, OP_LOG)
    return (rows.groupBy("op_date", "op_type")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.col("op_count").cast("long")).alias("sum_count"),
                 F.sum(F.col("op_total").cast("long")).alias("sum_total")))


def ingest_topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per bound topic: distinct records, ingested, rejected and all-blank rows."""
    spec = _spec_for(spark, root)
    parsed = ing.parse(ing.dispatch(messages(spark, root), spec, dedupe=False), spec)
    blank = None
    for table_name in spec.tables():
        cols = ing.typed_columns(spec.restricted_to(spec.topics(table_name)), table_name)
        all_blank = None
        for expr in cols.values():
            b = expr.isNull() | (expr.cast("string") == F.lit(""))
            all_blank = b if all_blank is None else all_blank & b
        cond = F.col("table_name") == table_name
        blank = F.when(cond, all_blank) if blank is None else blank.when(cond, all_blank)
    ok = F.col("reason").isNull()
    records = parsed.select(*SOURCE_KEY, ok.alias("ok"), (ok & blank).alias("blank")).distinct()
    return (records.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if("ok").alias("ingested"),
                 F.count_if(~F.col("ok")).alias("rejected"), F.count_if("blank").alias("blank_rows")))


def route_then_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Comma-feed records selected by route r_t9, ingested with no topic in between."""
    routes = [r.asDict() for r in table(spark, root, "routes").where(F.col("route") == "r_t9").collect()]
    routed = route(messages(spark, root), routes).select(
        F.col("source_topic").alias("topic"), "partition", "offset", "key", "value")
    spec = _spec_for(spark, root, topics=[r["source_topic"] for r in routes])
    return ingest_rows(routed, spec, OP_LOG).drop("topic")


def offset_ledger_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Offset range consumed per topic and partition, as an ingest of all bound topics records it."""
    out = run_ingest(messages(spark, root), _spec_for(spark, root), new_run_dir(spark, "ingest-ledger"))
    return merge_ledger(out.ledger())


def resume_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Messages of bound topics the ingest group has not consumed yet."""
    spec = _spec_for(spark, root, with_code_map=False)
    recs = messages(spark, root).where(F.col("topic").isin(spec.topics()))
    return unconsumed(recs, table(spark, root, "offset_ledger"), INGEST_GROUP)


def resume_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Restart of the op_log ingest past the group's ledger; extends the ledger."""
    spec = _spec_for(spark, root, OP_LOG)
    recs = messages(spark, root).where(F.col("topic").isin(spec.topics()))
    pending = unconsumed(recs, table(spark, root, "offset_ledger"), INGEST_GROUP)
    out = run_ingest(pending, spec, new_run_dir(spark, "resume-ingest"))
    return out.table(OP_LOG)


REPLAY_FROM, REPLAY_UNTIL = "2026-11-01 00:00:00", "2026-11-01 00:30:00"


def replay_ingest(spark: SparkSession, root: str, stored: str | None = None, group_id: str = INGEST_GROUP,
                  since: str = REPLAY_FROM, until: str = REPLAY_UNTIL) -> DataFrame:
    """The op_log rows of past batches, ingested again by today's specs and codes.

    The batches are those that ``group_id`` recorded from ``since`` to before ``until``.  Their rows
    of all tables, and their rejects, replace the earlier ones in the folder ``stored``; by default
    they go to a new one.
    """
    ledger = table(spark, root, "offset_ledger").where(
        (F.col("group_id") == group_id) & (F.col("update_time") >= F.lit(since).cast("timestamp"))
        & (F.col("update_time") < F.lit(until).cast("timestamp")))
    spec = _spec_for(spark, root)
    selected = in_ranges(messages(spark, root), ledger).checkpoint()
    outcomes = ing.ingest_outcomes(selected, spec)
    replayed = replace_rows(outcomes, stored or f"{new_run_dir(spark, 'replay-ingest')}/tables", SOURCE_KEY,
                            {"feed": F.col("topic"), "stretch": offset_bin(F.col("offset"))})
    return in_table_order(ing.read_table_outcome(replayed, spec, OP_LOG), OP_LOG)


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined messages per topic, target table, reason and producer day.

    A feed-quality view: which feeds send short or empty messages, and when.
    """
    spec = _spec_for(spark, root, with_code_map=False)
    parsed = ing.parse(ing.dispatch(messages(spark, root), spec, dedupe=False), spec)
    return (parsed.where(F.col("reason").isNotNull())
            .select(*SOURCE_KEY, "table_name", "reason", F.to_date("ts").alias("day")).distinct()
            .groupBy("topic", "table_name", "reason", "day")
            .agg(F.count(F.lit(1)).alias("messages")))


NOT_TEXT = ("int", "long", "double", "date", "datetime", "timestamp")
BLANK = r"\A[\x00-\x20]*\z"


def _values(spark: SparkSession, root: str, describe) -> DataFrame:
    """What ``describe(binding, column, raw value, mapped value)`` gives for every value that becomes part of a row.

    One row per message and column, each distinct message once, with its ``ts``.
    """
    spec = _spec_for(spark, root)
    parsed = ing.parse(ing.dispatch(messages(spark, root), spec, dedupe=False), spec).where("reason is null")
    found = None
    for topic, binding in sorted(spec.bindings.items()):
        entries = []
        for column in binding.columns:
            raw = F.coalesce(F.get("fields", column.rank - 1), F.lit(""))
            entry = describe(spec, binding, column, raw, ing.map_code(raw, column.name, spec, [topic]))
            entries += [] if entry is None else [entry]
        if entries:
            here = F.col("topic") == topic
            found = F.when(here, F.array(*entries)) if found is None else found.when(here, F.array(*entries))
    return parsed.select(*SOURCE_KEY, "ts", found.alias("entries")).distinct().select("topic", "ts", F.inline("entries"))


def field_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and column: values with a standard code, blank values, and values lost in conversion."""
    def describe(spec, binding, column, raw, value):
        coded = (binding.topic, column.name) in spec.coded
        mapped = F.col(ing.code_column(column.name)).isNotNull() if coded else F.lit(False)
        blank = value.rlike(BLANK)
        return F.struct(F.lit(column.name).alias("column_name"), mapped.alias("mapped"), blank.alias("blank"),
                        (~blank & ing.cast_field(value, column.type, column.pattern).isNull()).alias("lost"))

    return (_values(spark, root, describe).groupBy("topic", "column_name")
            .agg(F.count("*").alias("records"), *[F.count_if(c).alias(c) for c in ("mapped", "blank", "lost")]))


def unmapped_codes(spark: SparkSession, root: str) -> DataFrame:
    """Raw values of coded text columns that the code table does not know yet."""
    def describe(spec, binding, column, raw, value):
        if (binding.topic, column.name) not in spec.coded or column.type in NOT_TEXT:
            return None
        return F.struct(F.lit(column.name).alias("column_name"), raw.alias("raw_value"),
                        F.col(ing.code_column(column.name)).isNotNull().alias("mapped"))

    return (_values(spark, root, describe).where("not mapped and raw_value != ''")
            .groupBy("topic", "column_name", "raw_value")
            .agg(F.count("*").alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
