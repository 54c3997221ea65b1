"""Ingest metadata: topic bindings, column specs and code maps.

The spec tables are small and fixed.  ``spec_table`` is their DataFrame form (one
row per bound topic and target column, in column order).  ``load_ingest_spec``
reads them once per run into plain Python objects that the ingest operators turn
into literal Spark expressions, so Catalyst constant-folds delimiters and patterns
instead of joining against them for every message.  The code table may grow, so it
stays a DataFrame that parsed rows are joined with.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import work_root

HEX_SPEC = re.compile(r"(?:[0-9A-Fa-f]{2})*")


def decode_hex_delimiter(spec: str | None) -> str | None:
    """Decode a delimiter written as hex, two digits per character, either case.

    ``'2C'`` is ``','``, ``'7C407C'`` is ``'|@|'``.  An odd number of digits or a
    non-hex digit is an error; NULL stays NULL (JSON topics need no delimiter).
    """
    if spec is None:
        return None
    if not HEX_SPEC.fullmatch(spec) or spec == "":
        raise ValueError(f"field_split {spec!r} is not an even number of hex digits")
    return "".join(chr(int(spec[i:i + 2], 16)) for i in range(0, len(spec), 2))


def normalize_type(name: str | None) -> str:
    """Type names match after trimming and lower-casing."""
    return (name or "").strip().lower()


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    pattern: str | None
    rank: int


@dataclass(frozen=True)
class TopicBinding:
    topic: str
    table: str
    format: str
    delimiter: str | None
    columns: tuple[ColumnSpec, ...]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]


@dataclass
class IngestSpec:
    """Bindings by topic, the code table, and the (topic, column) pairs that have codes."""

    bindings: dict[str, TopicBinding]
    codes: DataFrame | None = None
    coded: frozenset[tuple[str, str]] = frozenset()

    def topics(self, table: str | None = None) -> list[str]:
        return sorted(t for t, b in self.bindings.items() if table is None or b.table == table)

    def tables(self) -> dict[str, tuple[ColumnSpec, ...]]:
        out: dict[str, tuple[ColumnSpec, ...]] = {}
        for b in self.bindings.values():
            out.setdefault(b.table, b.columns)
        return dict(sorted(out.items()))

    def restricted_to(self, topics) -> "IngestSpec":
        keep = set(topics)
        return IngestSpec({t: b for t, b in self.bindings.items() if t in keep},
                          self.codes, frozenset(x for x in self.coded if x[0] in keep))


def ranked_columns(column_specs: DataFrame) -> DataFrame:
    """Column specs with the 1-based rank of ``column_index`` within each table.

    Indexes may have gaps, so fields bind by rank, not by the index value; a
    column without an index ranks after the indexed ones.
    """
    w = Window.partitionBy("table_name").orderBy(F.col("column_index").asc_nulls_last(), "column_name")
    return (column_specs.dropDuplicates(["table_name", "column_name"])
            .withColumn("column_rank", F.row_number().over(w))
            .withColumn("n_columns", F.count(F.lit(1)).over(Window.partitionBy("table_name"))))


def hex_decode_column(c) -> F.Column:
    """Decode a hex delimiter column, failing the job on malformed hex."""
    valid = c.rlike(r"\A([0-9A-Fa-f]{2})+\z")
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(valid, F.decode(F.unhex(c), "ISO-8859-1"))
            .otherwise(F.raise_error(F.concat(F.lit("field_split is not an even number of hex digits: "), c))))


def spec_table(bindings: DataFrame, column_specs: DataFrame) -> DataFrame:
    """One row per bound topic and target column, ordered by column rank."""
    cols = ranked_columns(column_specs)
    return (bindings.alias("b")
            .join(cols.alias("c"), F.col("b.table_name") == F.col("c.table_name"), "inner")
            .select(
                F.col("b.topic_name").alias("topic_name"),
                F.col("b.table_name").alias("table_name"),
                F.col("b.format").alias("format"),
                hex_decode_column(F.col("b.field_split")).alias("delimiter"),
                F.col("c.n_columns").cast("int").alias("n_columns"),
                F.col("c.column_rank").cast("int").alias("column_rank"),
                F.col("c.column_name").alias("column_name"),
                F.lower(F.trim(F.col("c.column_type"))).alias("column_type"),
                F.col("c.column_data").alias("column_data"),
            ))


def load_ingest_spec(bindings: DataFrame, column_specs: DataFrame,
                     code_map: DataFrame | None = None,
                     known_formats=None) -> IngestSpec:
    """Read the spec tables once into an :class:`IngestSpec`.

    Fails on malformed hex delimiters and, when ``known_formats`` is given, on a
    binding that names an unknown format.  Bindings whose table has no column
    specs are left out: nothing can be ingested for them.
    """
    by_table: dict[str, list] = {}
    for r in column_specs.dropDuplicates(["table_name", "column_name"]).collect():
        by_table.setdefault(r["table_name"], []).append(r)
    tables: dict[str, tuple[ColumnSpec, ...]] = {}
    for table, rows in by_table.items():
        rows.sort(key=lambda r: (r["column_index"] is None, r["column_index"], r["column_name"]))
        tables[table] = tuple(
            ColumnSpec(r["column_name"], normalize_type(r["column_type"]), r["column_data"], i + 1)
            for i, r in enumerate(rows))
    out: dict[str, TopicBinding] = {}
    for r in bindings.collect():
        fmt = (r["format"] or "text").strip().lower()
        if known_formats is not None and fmt not in known_formats:
            raise ValueError(f"topic {r['topic_name']!r} names unknown format {fmt!r}")
        delim = decode_hex_delimiter(r["field_split"])
        if r["table_name"] not in tables:
            continue
        out[r["topic_name"]] = TopicBinding(r["topic_name"], r["table_name"], fmt, delim,
                                            tables[r["table_name"]])
    if code_map is None:
        return IngestSpec(out)
    codes = (code_map.where(F.col("topic_name").isin(list(out)))
             .dropDuplicates(["topic_name", "column_name", "source_code"]))
    work_root(codes.sparkSession)
    codes = codes.checkpoint()
    coded = frozenset((r[0], r[1]) for r in codes.select("topic_name", "column_name").distinct().collect()
                      if r[1] in out[r[0]].column_names)
    return IngestSpec(out, codes, coded)
