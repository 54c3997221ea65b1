"""Register the column functions under names usable in SQL text."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sluice.functions.decimals import sql_expression
from sluice.functions.ids import ID_EPOCH_MS, SEQUENCE_BITS


DOCUMENT_TYPES = {
    "binary_value(data STRING)": ("BINARY", "unbase64(data)"),
    "typed_binary_value(data STRING, sub_type INT)": (
        "STRUCT<subType: TINYINT, data: BINARY>", "named_struct('subType', CAST(sub_type AS TINYINT), 'data', unbase64(data))"),
    "db_pointer(collection STRING, hex STRING)": ("STRUCT<ref: STRING, oid: STRING>", "named_struct('ref', collection, 'oid', object_id(hex).oid)"),
    "javascript(source STRING)": ("STRUCT<code: STRING>", "named_struct('code', source)"),
    "scoped_javascript(source STRING, variables STRING)": (
        "STRUCT<code: STRING, scope: STRING>", "named_struct('code', source, 'scope', variables)"),
    "regular_expression(pattern STRING)": ("STRUCT<regex: STRING, options: STRING>", "named_struct('regex', pattern, 'options', '')"),
    "flagged_regular_expression(pattern STRING, flags STRING)": (
        "STRUCT<regex: STRING, options: STRING>", "named_struct('regex', pattern, 'options', flags)"),
    "symbol(name STRING)": ("STRUCT<symbol: STRING>", "named_struct('symbol', name)"),
    "log_timestamp(seconds BIGINT, counter INT)": (
        "STRUCT<time: INT, inc: INT>", "named_struct('time', CAST(seconds AS INT), 'inc', counter)"),
    "min_key()": ("STRUCT<minKey: INT>", "named_struct('minKey', 1)"),
    "max_key()": ("STRUCT<maxKey: INT>", "named_struct('maxKey', 1)"),
}
"""Signatures of the functions that build document values, with their types and bodies.  Binary data is given as Base64 text."""


def register_document_types(spark: SparkSession) -> list[str]:
    """Create one temporary SQL function per special value type of documents, ``object_id`` included.

    The values are structs (binary data without a sub type is plain binary), so SQL compares them field by field.
    """
    register_functions(spark)
    for signature, (kind, body) in DOCUMENT_TYPES.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {kind} RETURN {body}")
    return ["object_id", *(s.split("(")[0] for s in DOCUMENT_TYPES)]


def register_functions(spark: SparkSession) -> list[str]:
    """Create temporary SQL functions round_decimal, bround_decimal, generate_id,
    object_id and object_id_time.

    ``generate_id(base_ms)`` is unique within one query only: its sequence part
    is Spark's partition-aware monotonically increasing id.  ``object_id(hex)``
    builds the ``struct<oid>`` value of an ObjectId from 24 hex digits (either
    case) and fails on anything else.
    """
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION round_decimal(v DECIMAL(38,18), s INT) "
              f"RETURNS DECIMAL(38,18) RETURN {sql_expression('round', 'v', 's')}")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION bround_decimal(v DECIMAL(38,18), s INT) "
              f"RETURNS DECIMAL(38,18) RETURN {sql_expression('bround', 'v', 's')}")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION generate_id(base_ms BIGINT) RETURNS STRING "
              f"RETURN CAST(shiftleft(base_ms - {ID_EPOCH_MS}, {SEQUENCE_BITS}) "
              "+ monotonically_increasing_id() AS STRING)")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION object_id(hex STRING) RETURNS STRUCT<oid: STRING> "
              "RETURN CASE WHEN hex RLIKE '^[0-9A-Fa-f]{24}$' THEN named_struct('oid', lower(hex)) "
              "ELSE raise_error(concat('ObjectId needs 24 hex digits: ', coalesce(hex, 'NULL'))) END")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION object_id_time(hex STRING) RETURNS TIMESTAMP "
              "RETURN timestamp_seconds(CAST(conv(substr(hex, 1, 8), 16, 10) AS BIGINT))")
    return ["round_decimal", "bround_decimal", "generate_id", "object_id", "object_id_time"]
