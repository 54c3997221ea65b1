"""Extended document value types as structs, for selecting and filtering.

Each builder returns the struct layout used for that type in document tables,
so ordinary struct comparison and equality work on them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_ID = re.compile(r"^[0-9A-Fa-f]{24}$")


def object_id(hex_text: str) -> Column:
    """ObjectId from 24 hex digits (either case) as ``struct<oid>``; lower-case
    hex text orders like the 12-byte unsigned value."""
    if not OBJECT_ID.match(hex_text or ""):
        raise ValueError(f"ObjectId needs 24 hex digits, got {hex_text!r}")
    return F.struct(F.lit(hex_text.lower()).alias("oid"))


def object_id_time(hex_col: Column) -> Column:
    """The creation time held in an ObjectId's first four bytes (UTC seconds)."""
    return F.timestamp_seconds(F.conv(hex_col.substr(1, 8), 16, 10).cast("long"))


def binary(data: Column, sub_type: int | None = None) -> Column:
    """Binary value; with a sub type as ``struct<subType, data>``."""
    if sub_type is None:
        return data.cast("binary")
    return F.struct(F.lit(sub_type).cast("byte").alias("subType"), data.cast("binary").alias("data"))


def db_pointer(ref: str, oid_hex: str) -> Column:
    return F.struct(F.lit(ref).alias("ref"), object_id(oid_hex).alias("oid"))


def javascript(code: str, scope: str | None = None) -> Column:
    if scope is None:
        return F.struct(F.lit(code).alias("code"))
    return F.struct(F.lit(code).alias("code"), F.lit(scope).alias("scope"))


def max_key() -> Column:
    return F.struct(F.lit(1).alias("maxKey"))


def min_key() -> Column:
    return F.struct(F.lit(1).alias("minKey"))


def regular_expression(regex: str, options: str = "") -> Column:
    return F.struct(F.lit(regex).alias("regex"), F.lit(options).alias("options"))


def symbol(name: str) -> Column:
    return F.struct(F.lit(name).alias("symbol"))


def bson_timestamp(time: int, inc: int) -> Column:
    return F.struct(F.lit(time).alias("time"), F.lit(inc).alias("inc"))
