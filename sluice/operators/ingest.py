"""Metadata-driven ingest of topic messages into typed tables.

The chain for one message is fixed: dispatch on the record's own topic, split
or parse the value into raw fields, check the field count, bind fields to
columns by rank, map raw codes to standard codes, cast to the spec type.

Every step is a Column expression derived from the spec, so the whole chain is
one narrow projection that whole-stage codegen fuses.  The only shuffle is the
de-duplication of redelivered records on (topic, partition, offset).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.json_text import mark_numbers, unmark_numbers
from sluice.sources.envelope import SOURCE_KEY
from sluice.sources.specs import IngestSpec, TopicBinding

REJECTS = "_rejects"
MALFORMED_FIELD = "__malformed__"

# Text accepted by integer columns: an optional sign, then digits only.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# Text accepted by double columns: plain decimal notation with '.' (or 'NaN').
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

FormatParser = Callable[[Column, TopicBinding], tuple[Column, Column]]


def literal_pattern(delimiter: str) -> str:
    """A Java regex matching ``delimiter`` literally: every character as ``\\x{H}``."""
    return "".join(f"\\x{{{ord(ch):X}}}" for ch in delimiter)


def split_literal(value: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty and trailing empty fields."""
    return F.split(value, literal_pattern(delimiter), -1)


def java_trim(c: Column) -> Column:
    """Strip leading and trailing characters U+0000..U+0020, as Java's trim does."""
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


class MessageFormat:
    """How one message format turns a value into raw fields.

    ``prepare`` does the expensive work once per message (split, JSON parse)
    and is evaluated into its own column; ``finish`` reads that column to give
    ``(fields, malformed)``: an ``array<string>`` of raw fields in column-rank
    order and a boolean.  Keeping the two apart lets Spark evaluate the parse
    once even though every target column reads from it.
    """

    counted = False

    def prepare(self, value: Column, binding: TopicBinding) -> Column:
        return value

    def finish(self, prepared: Column, binding: TopicBinding) -> tuple[Column, Column]:
        raise NotImplementedError


class TextFormat(MessageFormat):
    """Fields split on a literal delimiter; empty and trailing empty fields kept."""

    counted = True

    def prepare(self, value, binding):
        return split_literal(value, binding.delimiter or ",")

    def finish(self, prepared, binding):
        return prepared, F.lit(False)


def json_struct_schema(names: list[str]) -> T.StructType:
    fields = [T.StructField(n, T.StringType()) for n in names]
    return T.StructType(fields + [T.StructField(MALFORMED_FIELD, T.StringType())])


class JsonFormat(MessageFormat):
    """Top-level keys of a flat JSON object picked by exact name.

    The last duplicate key wins, non-string values come back as their JSON
    text with numbers as they are written, a missing key or JSON null gives ''.  Anything that is not one JSON
    object gives all blanks and ``malformed``.
    """

    def prepare(self, value, binding):
        parsed = F.from_json(mark_numbers(value), json_struct_schema(binding.column_names),
                             {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": MALFORMED_FIELD})
        # Named once: expressions inside a condition are not shared, so every mention would parse the message again.
        return F.when(value.isNotNull(), F.struct(parsed.alias("j"), value.rlike(r"(?s)\A\s*\{.*\}\s*\z").alias("braced")))

    def finish(self, prepared, binding):
        names = binding.column_names
        parsed = prepared["j"]
        bad = parsed.isNull() | parsed[MALFORMED_FIELD].isNotNull() | ~prepared["braced"]
        blanks = F.array(*[F.lit("") for _ in names])
        fields = F.when(bad, blanks).otherwise(
            F.array(*[F.coalesce(unmark_numbers(parsed[n]), F.lit("")) for n in names]))
        return F.when(prepared.isNotNull(), fields), prepared.isNotNull() & bad


class KeyValueFormat(MessageFormat):
    """``name=value`` pairs split on the binding's delimiter, in any order.

    A pair's name is the trimmed text before its first '=', its value the text
    after it; pairs without '=' are ignored and the last pair with a name wins.
    Absent names give '', so these messages are never short.
    """

    def prepare(self, value, binding):
        pairs = F.filter(split_literal(value, binding.delimiter or ";"), lambda p: F.instr(p, "=") > 0)
        return F.transform(pairs, lambda p: F.struct(
            java_trim(F.substring_index(p, "=", 1)).alias("n"),
            p.substr(F.instr(p, "=") + 1, F.length(p)).alias("v")))

    def finish(self, prepared, binding):
        def last_value_of(name: str) -> Column:
            def step(acc, x):
                return F.when(x["n"] == F.lit(name), x["v"]).otherwise(acc)
            return F.coalesce(F.aggregate(prepared, F.lit(None).cast("string"), step), F.lit(""))

        fields = F.array(*[last_value_of(name) for name in binding.column_names])
        return F.when(prepared.isNotNull(), fields), F.lit(False)


class CallableFormat(MessageFormat):
    """A user format given as one function ``(value, binding) -> (fields, malformed)``."""

    def __init__(self, fn: FormatParser, counted: bool):
        self.fn, self.counted = fn, counted

    def finish(self, prepared, binding):
        return self.fn(prepared, binding)


FORMATS: dict[str, MessageFormat] = {"text": TextFormat(), "json": JsonFormat(), "kv": KeyValueFormat()}


def register_format(name: str, parser, counted: bool = False) -> None:
    """Add a user-supplied message format.

    ``parser`` is a :class:`MessageFormat`, or a function ``(value, binding) ->
    (fields, malformed)`` returning an ``array<string>`` Column of raw fields in
    column-rank order and a boolean Column.  With ``counted`` the field count is
    checked against the columns (the value is then split on the delimiter to
    count fields).
    """
    FORMATS[name] = parser if isinstance(parser, MessageFormat) else CallableFormat(parser, counted)


def check_formats(spec: IngestSpec) -> None:
    for b in spec.bindings.values():
        if b.format not in FORMATS:
            raise ValueError(f"topic {b.topic!r} names unknown format {b.format!r}")


def _by_topic(spec: IngestSpec, pick: Callable[[TopicBinding], Column]) -> Column:
    expr = None
    for topic in spec.topics():
        cond = F.col("topic") == F.lit(topic)
        value = pick(spec.bindings[topic])
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None)


def dispatch(messages: DataFrame, spec: IngestSpec, dedupe: bool = True,
             keep: tuple[str, ...] = ("value",)) -> DataFrame:
    """Keep records of bound topics and tag each with its own topic's binding.

    Adds ``table_name``, ``format`` and ``n_columns``.  With ``dedupe``,
    redelivered copies (same topic, partition, offset) collapse to one row.
    Copies repeat exactly, so this is a ``distinct`` over the coordinates and
    the ``keep`` columns: a hash aggregate with a map-side partial step,
    shuffling each distinct record once.
    """
    check_formats(spec)
    topics = spec.topics()
    out = messages.where(F.col("topic").isin(topics))
    if dedupe:
        out = out.select(*SOURCE_KEY, *keep).distinct()
    return out.withColumns({
        "table_name": _by_topic(spec, lambda b: F.lit(b.table)),
        "format": _by_topic(spec, lambda b: F.lit(b.format)),
        "n_columns": _by_topic(spec, lambda b: F.lit(len(b.columns))),
    })


def parse(dispatched: DataFrame, spec: IngestSpec) -> DataFrame:
    """Add raw ``fields``, ``n_fields``, ``malformed`` and the reject ``reason``.

    ``reason`` is 'no_value' for a NULL value, 'short' when a counted format
    yields fewer fields than the table has columns, else NULL.
    """
    value = F.col("value")
    topics = spec.topics()
    helpers = {t: f"_prep{i}" for i, t in enumerate(topics)}
    counted = {t for t, b in spec.bindings.items() if FORMATS[b.format].counted}
    prepared = dispatched.withColumns({
        helpers[t]: F.when(F.col("topic") == F.lit(t), FORMATS[spec.bindings[t].format].prepare(value, spec.bindings[t]))
        for t in topics})
    finished = {t: FORMATS[spec.bindings[t].format].finish(F.col(helpers[t]), spec.bindings[t]) for t in topics}
    fields = _by_topic(spec, lambda b: finished[b.topic][0])
    malformed = _by_topic(spec, lambda b: finished[b.topic][1])
    # Field counts of delimited messages come from counting the delimiter, so
    # the reject test (which the optimizer may evaluate in a filter before the
    # projection) never builds the field array a second time.
    counts = _by_topic(spec, lambda b: delimited_count(value, b.delimiter or ",")
                       if b.topic in counted else F.lit(None).cast("int"))
    # A later filter on a typed column would be moved below this projection and parse
    # every message again, many times over; it stays above an exploded column.
    out = prepared.withColumn("fields", fields).withColumn("fields", F.explode(F.array("fields"))).withColumns({
        "_count": counts,
        "malformed": F.coalesce(malformed, F.lit(False)),
    }).drop(*helpers.values())
    out = out.withColumn("n_fields", F.when(F.col("fields").isNotNull(),
                                            F.coalesce(F.col("_count"), F.size("fields")))).drop("_count")
    short = delimited_short(spec, counted)
    reason = (F.when(value.isNull(), F.lit("no_value"))
              .when(short, F.lit("short")))
    return attach_codes(out.withColumn("reason", reason), spec)


def code_column(column: str) -> str:
    """Where a parsed row keeps the standard code found for ``column``."""
    return f"_code_{column}"


def attach_codes(parsed: DataFrame, spec: IngestSpec) -> DataFrame:
    """Look up the standard codes of parsed rows, one join per column that has any.

    The code table has one row per topic, column and raw value, so the join
    keeps the rows as they are whatever its size; small tables are broadcast.
    """
    for column in sorted({c for t, c in spec.coded if t in spec.bindings}):
        ranks = {t: c.rank for t, b in spec.bindings.items() for c in b.columns if c.name == column and (t, column) in spec.coded}
        if not ranks:
            continue
        raw = None
        for topic, rank in sorted(ranks.items()):
            here, value = F.col("topic") == topic, F.get(F.col("fields"), rank - 1)
            raw = F.when(here, value) if raw is None else raw.when(here, value)
        codes = spec.codes.where((F.col("column_name") == column) & F.col("topic_name").isin(list(ranks))).select(
            F.col("topic_name").alias("_topic"), F.col("source_code").alias("_source"),
            F.coalesce("target_code", F.lit("")).alias(code_column(column)))
        parsed = (parsed.withColumn("_raw", raw)
                  .join(codes, (F.col("topic") == F.col("_topic")) & (F.col("_raw") == F.col("_source")), "left")
                  .drop("_topic", "_source", "_raw"))
    return parsed


def delimited_count(value: Column, delimiter: str) -> Column:
    """Number of fields a literal split would give: delimiter occurrences + 1."""
    removed = F.length(value) - F.length(F.replace(value, F.lit(delimiter), F.lit("")))
    return (F.lit(1) + F.floor(removed / F.lit(len(delimiter)))).cast("int")


def delimited_short(spec: IngestSpec, counted: set[str]) -> Column:
    expr = None
    for t in sorted(counted):
        b = spec.bindings[t]
        cond = (F.col("topic") == F.lit(t)) & (delimited_count(F.col("value"), b.delimiter or ",") < len(b.columns))
        expr = cond if expr is None else expr | cond
    return F.coalesce(expr, F.lit(False)) if expr is not None else F.lit(False)


def bind_raw(columns) -> dict[str, Column]:
    """Field i (1-based) becomes the column of rank i; surplus fields are dropped."""
    return {c.name: F.get(F.col("fields"), c.rank - 1) for c in columns}


def map_code(raw: Column, column: str, spec: IngestSpec, topics: list[str]) -> Column:
    """Replace a raw value of a parsed row by its standard code, if there is one.

    Exact match, applied once (no chaining).  A code whose target is NULL blanks
    the value to ''.  Values without a code, NULL included, pass through.
    """
    return F.coalesce(code_column(column), raw) if any((t, column) in spec.coded for t in topics) else raw


def cast_field(raw: Column, ctype: str, pattern: str | None) -> Column:
    """Cast raw text by a spec type name; a failed cast gives NULL.

    int/long need an optional sign and digits only, in range; double needs plain
    decimal text or 'NaN'; date and timestamp must match the pattern exactly and
    be real calendar values, read as UTC; every other type stays text.
    """
    if ctype in ("int", "integer"):
        return F.when(raw.rlike(INTEGER_TEXT), raw.try_cast("int"))
    if ctype in ("long", "bigint"):
        return F.when(raw.rlike(INTEGER_TEXT), raw.try_cast("long"))
    if ctype == "double":
        return F.when(raw.rlike(DECIMAL_TEXT) | (raw == F.lit("NaN")), raw.try_cast("double"))
    if ctype == "date":
        return F.call_function("try_to_date", raw, F.lit(pattern or "yyyy-MM-dd"))
    if ctype in ("datetime", "timestamp"):
        fmt = (pattern or "yyyy-MM-dd HH:mm:ss") + "|VV"
        return F.try_to_timestamp(F.concat(raw, F.lit("|UTC")), F.lit(fmt))
    return raw


SPARK_TYPES = {"int": "int", "integer": "int", "long": "bigint", "bigint": "bigint",
               "double": "double", "date": "date", "datetime": "timestamp", "timestamp": "timestamp"}


def spark_type(ctype: str) -> str:
    return SPARK_TYPES.get(ctype, "string")


def typed_columns(spec: IngestSpec, table: str, apply_code_map: bool = True) -> dict[str, Column]:
    """Typed value expressions for the columns of ``table`` over parsed rows."""
    columns = spec.tables()[table]
    topics = spec.topics(table)
    raw = bind_raw(columns)
    out = {}
    for c in columns:
        v = raw[c.name]
        if apply_code_map:
            v = map_code(v, c.name, spec, topics)
        out[c.name] = cast_field(v, c.type, c.pattern).cast(spark_type(c.type))
    return out


def table_rows(parsed: DataFrame, spec: IngestSpec, table: str,
               apply_code_map: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of one target table: source coordinates plus its columns
    (and any ``keep`` columns of the envelope)."""
    cols = typed_columns(spec, table, apply_code_map)
    return (parsed.where((F.col("table_name") == table) & F.col("reason").isNull())
            .select(*SOURCE_KEY, *keep, *[v.alias(k) for k, v in cols.items()]))


def rejects(parsed: DataFrame) -> DataFrame:
    """Messages of bound topics that cannot become rows, with the reason."""
    return (parsed.where(F.col("reason").isNotNull())
            .select(*SOURCE_KEY, "table_name", "value",
                    F.when(F.col("reason") != "no_value", F.col("n_fields")).cast("int").alias("field_count"),
                    "reason"))


def ingest_frame(parsed: DataFrame, spec: IngestSpec) -> DataFrame:
    """All outcomes of one ingest pass in a single frame, for a single write.

    ``target`` names the output table (or ``_rejects``); each table's typed
    columns are prefixed ``<table>__`` and NULL on other tables' rows.  Writing
    this frame partitioned by ``target`` produces every output with one scan of
    the input and one shuffle.
    """
    ok = F.col("reason").isNull()
    cols: dict[str, Column] = {}
    for table in spec.tables():
        mine = ok & (F.col("table_name") == table)
        for name, expr in typed_columns(spec.restricted_to(spec.topics(table)), table).items():
            cols[f"{table}__{name}"] = F.when(mine, expr)
    target = F.when(ok, F.col("table_name")).otherwise(F.lit(REJECTS))
    return parsed.select(
        *SOURCE_KEY, target.alias("target"), "table_name",
        *[v.alias(k) for k, v in cols.items()],
        F.when(~ok, F.col("value")).alias("reject_value"),
        F.when(~ok & (F.col("reason") != "no_value"), F.col("n_fields")).cast("int").alias("field_count"),
        F.col("reason"))


def read_table_outcome(frame: DataFrame, spec: IngestSpec, table: str) -> DataFrame:
    """Select one table's rows and columns back out of an ingest frame."""
    names = [c.name for c in spec.tables()[table]]
    return (frame.where(F.col("target") == table)
            .select(*SOURCE_KEY, *[F.col(f"{table}__{n}").alias(n) for n in names]))


def read_rejects_outcome(frame: DataFrame) -> DataFrame:
    return (frame.where(F.col("target") == REJECTS)
            .select(*SOURCE_KEY, "table_name", F.col("reject_value").alias("value"),
                    "field_count", "reason"))


def spread(records: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than the cluster has cores.

    Parsing is CPU-bound; a source with few large splits (one row group, one
    file) would otherwise parse in a handful of tasks.  Scans with enough
    splits, the normal case at scale, are left as they are.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < cores:
        return records.repartition(cores)
    return records


def ingest_table(records: DataFrame, spec: IngestSpec, table: str, apply_code_map: bool = True,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of ``table``, one per distinct record.

    Messages are parsed where they are read (in parallel over the input
    splits); redelivered copies are exact, so their typed rows are identical
    and a ``distinct`` over the typed rows removes them.  The shuffle then
    carries typed values instead of message text.
    """
    parsed = parse(spread(dispatch(records, spec, dedupe=False)), spec)
    return table_rows(parsed, spec, table, apply_code_map, keep).distinct()


def outcomes_as_read(records: DataFrame, spec: IngestSpec) -> DataFrame:
    """Every outcome of an ingest pass, a row per delivery; also works on a stream."""
    return ingest_frame(parse(dispatch(records, spec, dedupe=False), spec), spec)


def ingest_outcomes(records: DataFrame, spec: IngestSpec) -> DataFrame:
    """Every outcome of an ingest pass (see :func:`ingest_frame`), one row per distinct record."""
    return ingest_frame(parse(spread(dispatch(records, spec, dedupe=False)), spec), spec).distinct()
