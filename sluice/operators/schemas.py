"""Schemas of schemaless documents.

The type of a document follows from its values, and types of many documents merge into one.
Merging does not depend on order or grouping, so every task merges the documents it
reads and only merged types are shuffled.  An object with very many alike values
counts as a map at once, where it is read: however many keys it has, one type remains.

Types are plain values that can be sent as JSON:

* a name: ``void``, ``boolean``, ``int``, ``bigint``, ``double``, ``string``, ``timestamp``,
  ``binary`` or ``id`` (an object id); ``nothing`` without any value; ``empty`` for an array
  without elements; ``mixed`` for types that have nothing in common and are read as text
* ``["array", type]``, ``["map", type]``, ``["struct", {field: type}]``
* ``["decimal", digits before the point, digits after it]``
"""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAP_KEYS = 250
HELD = 50_000
"""Paths that a task gathers before it passes them on."""
MOST_DIGITS = 38
WHOLE_DIGITS = {"int": 10, "bigint": 20}
NUMBERS = ("int", "bigint", "double")
WRAPPED = {"$oid": "id", "$date": "timestamp", "$binary": "binary", "$numberInt": "int", "$numberLong": "bigint",
           "$numberDouble": "double"}
SPARK_TYPES = {"void": T.NullType(), "boolean": T.BooleanType(), "int": T.IntegerType(), "bigint": T.LongType(),
               "double": T.DoubleType(), "string": T.StringType(), "mixed": T.StringType(), "timestamp": T.TimestampType(),
               "binary": T.BinaryType(), "id": T.StructType([T.StructField("oid", T.StringType())])}


def merge(types: list):
    """The type that holds the values of all ``types``.

    ``void`` yields to any type and ``empty`` to any other; numbers widen; arrays, maps and
    structs merge what they hold, and a struct becomes part of a map.
    """
    names = {t for t in types if isinstance(t, str)} - {"nothing"}
    nested = [t for t in types if not isinstance(t, str)]
    typed = names - {"void", "empty"}
    if not typed and not nested:
        return "empty" if "empty" in names else "void" if names else "nothing"
    kinds = {t[0] for t in nested}
    if kinds == {"decimal"} and typed <= set(NUMBERS):
        before = max([t[1] for t in nested] + [WHOLE_DIGITS.get(n, 0) for n in typed])
        after = max(t[2] for t in nested)
        return "double" if "double" in typed or before + after > MOST_DIGITS else ["decimal", before, after]
    if typed:
        if nested or len(typed) > 1 and not typed <= set(NUMBERS):
            return "mixed"
        return max(typed, key=NUMBERS.index) if len(typed) > 1 else typed.pop()
    if kinds == {"array"}:
        return ["array", merge([t[1] for t in nested])]
    if "array" in kinds or "decimal" in kinds:
        return "mixed"
    if "map" in kinds:
        return ["map", merge([x for kind, held in nested for x in (held.values() if kind == "struct" else [held])])]
    fields = defaultdict(list)
    for _, held in nested:
        for name, kind in held.items():
            fields[name].append(kind)
    return ["struct", {name: kinds[0] if len(kinds) == 1 else merge(kinds) for name, kinds in fields.items()}]


def wrapped_type(value: dict):
    """The type of an object that stands for a single value, such as ``{"$date": 0}``; None for others."""
    if len(value) != 1:
        return None
    (key, held), = value.items()
    if key == "$numberDecimal":
        number = Decimal(held)
        if not number.is_finite():
            return "double"
        before, _, after = f"{abs(number):f}".partition(".")
        return ["decimal", len(before.lstrip("0")), len(after)]
    return WRAPPED.get(key)


class Reader:
    """Tells the types of values, and calls ``seen(path, keys, types, is_map)`` for each nested object."""

    def __init__(self, map_keys: int = MAP_KEYS, wrapped: bool = False, seen: Callable | None = None) -> None:
        self.map_keys, self.wrapped, self.seen = map_keys, wrapped, seen

    def type_of(self, value, path: tuple = ()):
        """The type of a parsed value.  The outermost object is never a map."""
        if isinstance(value, dict):
            single = wrapped_type(value) if self.wrapped else None
            if single:
                return single
            types = {k: self.type_of(v, (*path, k)) for k, v in value.items()}
            alike = merge(list(types.values())) if len(types) >= self.map_keys or self.seen else None
            is_map = bool(path) and len(types) >= self.map_keys and alike != "mixed"
            if self.seen and path:
                self.seen(path, types, alike, is_map)
            return ["map", alike] if is_map else ["struct", types]
        if isinstance(value, list):
            return ["array", merge([self.type_of(x, (*path, "[]")) for x in value])] if value else "empty"
        return kind_of(value)


def kind_of(value) -> str:
    """null, boolean, int (up to 32 bits), bigint, double, string, array or object; a null's type is ``void``."""
    if value is None:
        return "void"
    if isinstance(value, int):
        return "boolean" if isinstance(value, bool) else "int" if -2 ** 31 <= value < 2 ** 31 else "bigint"
    return {float: "double", str: "string", list: "array", dict: "object"}[type(value)]


def spark_type(kind) -> T.DataType | None:
    """The Spark type of an inferred type; None if no value tells one (always empty)."""
    if isinstance(kind, str):
        return SPARK_TYPES.get(kind)
    if kind[0] == "decimal":
        return T.DecimalType(max(kind[1] + kind[2], 1), kind[2])
    if kind[0] == "struct":
        fields = [(name, spark_type(held)) for name, held in sorted(kind[1].items()) if name]
        fields = [T.StructField(name, held) for name, held in fields if held]
        return T.StructType(fields) if fields else None
    held = spark_type(kind[1])
    return held and (T.ArrayType(held) if kind[0] == "array" else T.MapType(T.StringType(), held))


def _parsed(batch: pa.RecordBatch) -> Iterator:
    """The documents of a batch; null ones are passed over."""
    sys.setrecursionlimit(20_000)  # Documents may be nested deeply.
    return (json.loads(doc) for doc in batch.column(0).to_pylist() if doc is not None)


def _batch_types(reader: Reader):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = "nothing"
        for batch in batches:
            merged = merge([merged, *map(reader.type_of, _parsed(batch))])
        yield pa.record_batch([[json.dumps(merged)]], ["type"])

    return rows


def _merge_rows(table: pa.Table) -> pa.Table:
    return pa.table({"type": [json.dumps(merge([json.loads(t) for t in table["type"].to_pylist()]))]})


def infer_schema(docs: DataFrame, map_keys: int = MAP_KEYS, wrapped: bool = False, doc_col: str = "doc") -> T.StructType:
    """The merged schema of all documents, given as JSON text.

    An object within a document that has at least ``map_keys`` keys, and values whose types go together, is a
    map.  With ``wrapped``, objects such as ``{"$numberDecimal": "1.50"}`` count as the value they
    stand for.  Fields that are always null have the type void; those that are always empty,
    and empty names, are left out.  Only the merged type reaches the driver.
    """
    types = docs.select(doc_col).mapInArrow(_batch_types(Reader(map_keys, wrapped)), "type string")
    groups = int(docs.rdd.getNumPartitions() ** 0.5)
    if groups > 1:
        types = (types.withColumn("part", F.spark_partition_id() % groups).groupBy("part")
                 .applyInArrow(_merge_rows, "type string"))
    merged = types.groupBy().applyInArrow(_merge_rows, "type string").first()
    return merged and spark_type(json.loads(merged["type"])) or T.StructType()


def _count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple, list[int]] = {}

    def visit(value, path: tuple, found: dict) -> None:
        items = value.items() if isinstance(value, dict) else (("[]", x) for x in value) if isinstance(value, list) else ()
        for key, held in items:
            at = (*path, key), "null" if held is None else kind_of(held)
            found[at] = found.get(at, 0) + 1
            visit(held, at[0], found)

    def out() -> pa.RecordBatch:
        return pa.record_batch([pa.array([list(p) for p, _ in counts], pa.list_(pa.string())), pa.array([k for _, k in counts], pa.string()),
                                pa.array([n for n, _ in counts.values()], pa.int64()), pa.array([d for _, d in counts.values()], pa.int64())],
                               ["path", "kind", "n", "docs"])

    for batch in batches:
        for doc in _parsed(batch):
            found: dict = {}
            visit(doc, (), found)
            for at, n in found.items():
                total = counts.setdefault(at, [0, 0])
                total[0] += n
                total[1] += 1
            if len(counts) > HELD:
                yield out()
                counts.clear()
    yield out()


def field_profile(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """``path, kind, n, docs``: how often a kind of value occurs at each path, and in how many documents.

    A path lists the keys from the root, with ``[]`` for an array element.
    """
    counts = docs.select(doc_col).mapInArrow(_count_kinds, "path array<string>, kind string, n long, docs long")
    return counts.groupBy("path", "kind").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


OBJECTS = "path array<string>, max_keys int, wide_objects long, type string, keys array<string>"


def _nested_objects(map_keys: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, list] = {}
        held = 0

        def seen(path, types, alike, is_map) -> None:
            nonlocal held
            at = found.setdefault(path, [0, 0, [], set()])
            at[0] = max(at[0], len(types))
            at[1] += is_map
            at[2].append(alike)
            held += len(types) + 1
            at[3].update(types)
            if len(at[2]) > 1000:
                at[2] = [merge(at[2])]

        def out() -> pa.RecordBatch:
            values = list(found.values())
            return pa.record_batch([pa.array([list(p) for p in found], pa.list_(pa.string())), pa.array([v[0] for v in values], pa.int32()),
                                    pa.array([v[1] for v in values], pa.int64()),
                                    pa.array([json.dumps(merge(v[2])) for v in values], pa.string()),
                                    pa.array([list(v[3]) for v in values], pa.list_(pa.string()))],
                                   ["path", "max_keys", "wide_objects", "type", "keys"])

        reader = Reader(map_keys, seen=seen)
        for batch in batches:
            for doc in _parsed(batch):
                reader.type_of(doc)
                if held > HELD:
                    yield out()
                    found.clear()
                    held = 0
        yield out()

    return rows


def _value_type(table: pa.Table) -> pa.Table:
    merged = spark_type(merge([json.loads(t) for t in table["type"].to_pylist()]))
    return pa.table({"path": table["path"][:1], "value_type": [merged.simpleString() if merged else "string"]})


def map_fields(objects: DataFrame) -> DataFrame:
    """Per path of nested objects, how wide they are and whether they are maps; of what, if so.

    ``objects`` comes from ``nested_objects``.
    """
    keys = objects.select("path", F.explode("keys").alias("key")).distinct().groupBy("path").agg(F.count("*").alias("distinct_keys"))
    widths = objects.groupBy("path").agg(F.max("max_keys").alias("max_keys"), F.sum("wide_objects").alias("wide_objects"))
    maps = widths.where("wide_objects > 0").select("path")
    types = (objects.select("path", "type").distinct().join(maps, "path", "left_semi").groupBy("path")
             .applyInArrow(_value_type, "path array<string>, value_type string"))
    return widths.join(keys, "path", "left").join(types, "path", "left").select(
        "path", "max_keys", F.coalesce("distinct_keys", F.lit(0)).alias("distinct_keys"), "wide_objects", "value_type",
        (F.col("wide_objects") > 0).alias("as_map"))


def nested_objects(docs: DataFrame, map_keys: int = MAP_KEYS, doc_col: str = "doc") -> DataFrame:
    """What each task finds out about the objects at each path, to be summed up."""
    return docs.select(doc_col).mapInArrow(_nested_objects(map_keys), OBJECTS)
