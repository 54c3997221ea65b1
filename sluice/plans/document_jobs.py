"""Jobs over the profiles document collection: inference, coercion, scans, paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.json_text import INTEGER
from sluice.operators import documents as D
from sluice.operators import paging as P
from sluice.operators import schemas as S
from sluice.operators.exports import export_pages, export_parts, start_after
from sluice.plans.common import table
from sluice.session import new_run_dir, path_exists

PAGE_SIZE = 10_000
EXCLUDED_NAME = "Ava Marlow"
CURSOR = "6ae900000000000000000000"
SAMPLE_SIZE = 1_000
SAMPLE_POOL = 10_000

CONFORM_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.StringType()), T.StructField("apps", T.ArrayType(T.StringType())),
    T.StructField("address", T.StructType([T.StructField("city", T.StringType()),
                                           T.StructField("zip", T.IntegerType())])),
])
TYPED_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("sex", T.StringType()),
    T.StructField("apps", T.ArrayType(T.StringType())),
])


def _docs(spark, root) -> DataFrame:
    return table(spark, root, "profiles")


def _parsed(spark, root) -> DataFrame:
    return D.parse_documents(_docs(spark, root))


def schema_rows(spark, schema: T.StructType) -> DataFrame:
    """``field, data_type`` for every top-level field."""
    return spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in schema.fields],
                                 "field string, data_type string")


def document_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and documents per field path and value kind."""
    return S.field_profile(_docs(spark, root))


def infer_schema(spark: SparkSession, root: str) -> DataFrame:
    """The merged schema of every document, one row per top-level field."""
    return schema_rows(spark, S.infer_schema(_docs(spark, root)))


def sample_documents(docs: DataFrame, size: int, pool: int, key: str = "_id") -> DataFrame:
    """A repeatable bounded sample: a pool of the ``pool`` smallest key hashes,
    then the ``size`` smallest of a second hash.  Both are distributed top-k."""
    pooled = docs.orderBy(F.xxhash64(F.col(key), F.lit(17)), key).limit(pool)
    return pooled.orderBy(F.xxhash64(F.col(key), F.lit(29)), key).limit(size)


def infer_schema_sampled(spark: SparkSession, root: str) -> DataFrame:
    """The schema inferred from a repeatable sample of 1,000 from a pool of 10,000."""
    sample = sample_documents(_docs(spark, root), SAMPLE_SIZE, SAMPLE_POOL)
    return schema_rows(spark, S.infer_schema(sample))


def infer_map_fields(spark: SparkSession, root: str) -> DataFrame:
    """Nested object paths with their width and whether they type as maps."""
    stored = f"{new_run_dir(spark, 'nested-objects')}/objects"
    S.nested_objects(_docs(spark, root)).write.parquet(stored)
    return S.map_fields(spark.read.schema(S.OBJECTS).parquet(stored))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Top-level fields whose value kinds change between days of the collection.

    The day is read from the first eight hex digits of the ObjectId (seconds
    since the epoch, UTC), so no stored date column is needed.
    """
    parsed = _parsed(spark, root)
    day = F.to_date(F.timestamp_seconds(F.conv(F.substring("_id", 1, 8), 16, 10).cast("long")))
    return D.field_drift(parsed, day)


def collection_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole collection read as a typed table with the inferred schema."""
    docs = _docs(spark, root)
    schema = S.infer_schema(docs)
    readable = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.NullType)
                                           else f.dataType) for f in schema.fields])
    readable = T.StructType([f for f in readable if f.name.lower() != "_id"])
    return D.conform(D.parse_documents(docs), readable).select("_id", *[D.quoted(c) for c in readable.fieldNames()])


def collection_scan_typed(spark: SparkSession, root: str) -> DataFrame:
    """Only the declared fields, read with the declared schema (no inference)."""
    return (_docs(spark, root).select("_id", F.from_json("doc", TYPED_SCHEMA).alias("d"))
            .select("_id", "d.*"))


def conform_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents coerced to the declared profile schema; mismatches go to rejects."""
    conformed = D.conform(_parsed(spark, root), CONFORM_SCHEMA)
    out = new_run_dir(spark, "conform")
    outcome = F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("rejected"))
    (conformed.select(
        "_id", *[F.when(F.col("_ok"), F.col(c)).alias(c) for c in CONFORM_SCHEMA.fieldNames()],
        F.when(~F.col("_ok"), F.col("_doc")).alias("doc"), outcome.alias("outcome"))
     .write.mode("overwrite").partitionBy("outcome").parquet(out))
    stored = T.StructType(CONFORM_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in ("_id", "outcome")])
    return (spark.read.schema(stored).parquet(out).where(F.col("outcome") == "ok")
            .select("_id", *CONFORM_SCHEMA.fieldNames()))


def load_typed(docs: DataFrame, schema: T.StructType, rejects_to: str | None = None) -> DataFrame:
    """Documents ``_id, doc`` as rows of ``schema``; those that don't fit go to a rejects table.

    Without ``rejects_to`` a document that doesn't fit fails the job.
    """
    conformed = D.conform(D.parse_documents(docs), schema)
    if rejects_to is None:
        checked = F.when(F.col("_ok"), True).otherwise(F.raise_error(
            F.concat(F.lit("document does not fit the declared columns: "), F.col("_id").cast("string"))))
        return conformed.where(checked).select("_id", *schema.fieldNames())
    conformed.where(~F.col("_ok")).select("_id", F.col("_doc").alias("doc")).write.parquet(rejects_to)
    return conformed.where("_ok").select("_id", *schema.fieldNames())


def rows_to_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each account as a JSON document with explicit NULLs and exact decimals."""
    accts = table(spark, root, "accounts")
    opts = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}
    return accts.select("row_id", F.to_json(F.struct(*accts.columns), opts).alias("doc"))


def _kind(v, name):
    return D.value_kind(D.field_of(v, name))


def _num(v, name):
    return D.number(D.field_of(v, name), "double")


def _is_text(v, name, text):
    return (_kind(v, name) == "string") & (F.try_variant_get(D.field_of(v, name), "$", "string") == F.lit(text))


def raw_document_scan(spark: SparkSession, root: str) -> DataFrame:
    """Documents through match, project, sort and limit stages."""
    parsed = _parsed(spark, root)
    v = F.col("v")
    matched = parsed.where(P.all_of(_is_text(v, "sex", "02"), _num(v, "age") >= 60))
    return (matched.select("_id", D.json_of(D.pick_fields(v, ["name", "age"])).alias("doc"))
            .orderBy("_id").limit(100))


def _kept(spark, root) -> DataFrame:
    parsed = _parsed(spark, root)
    return parsed.where(~F.coalesce(_is_text(F.col("v"), "name", EXCLUDED_NAME), F.lit(False)))


def keyset_page(spark: SparkSession, root: str) -> DataFrame:
    """The next 10,000 kept documents after the cursor, and the new cursor."""
    page = P.next_page(_kept(spark, root), "_id", CURSOR, PAGE_SIZE)
    return page.select("_id", D.json_of(D.pick_fields(F.col("v"), ["name", "age"])).alias("doc"), "next_cursor")


def has_next_page(spark: SparkSession, root: str) -> DataFrame:
    """Whether any kept document lies past each of three cursors."""
    return P.has_next(_kept(spark, root), "_id",
                      ["000000000000000000000000", CURSOR, "ffffffffffffffffffffffff"])


def assign_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every document numbered once in _id order and cut into pages of 10,000."""
    return P.assign_pages(_docs(spark, root).select("_id"), "_id", PAGE_SIZE).select("_id", "ordinal", "page")


def page_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count, highest key and running total per page of 10,000."""
    return P.page_summary(P.assign_pages(_docs(spark, root).select("_id"), "_id", PAGE_SIZE), "_id")


def key_ranges(spark: SparkSession, root: str) -> DataFrame:
    """16 contiguous _id ranges of about equal document count."""
    return P.key_ranges(_docs(spark, root), "_id", 16).select("chunk", "min_id", "max_id", "n")


def document_filter(spark: SparkSession, root: str) -> DataFrame:
    """Documents kept by any_of(all_of(sex = '02', age >= 60), none_of(age < 100))."""
    v = F.col("v")
    keep = P.any_of(P.all_of(_is_text(v, "sex", "02"), _num(v, "age") >= 60), P.none_of(_num(v, "age") < 100))
    return _parsed(spark, root).where(keep).select("_id")


def project_fields(spark: SparkSession, root: str) -> DataFrame:
    """_id plus name and address.city; listed paths no document has are skipped."""
    return D.project_paths(_parsed(spark, root), ["name", "address.city", "nickname"])


def _export_rows(spark, root) -> DataFrame:
    kept = _kept(spark, root)
    picked = D.pick_fields(F.col("v"), ["name", "age"], drop_nulls=True)
    body = D.json_of(picked)
    head = F.to_json(F.struct(F.col("_id").alias("_id")))
    json = F.concat(head.substr(F.lit(1), F.length(head) - 1),
                    F.when(F.size(picked) > 0, F.concat(F.lit(","), body.substr(F.lit(2), F.length(body))))
                    .otherwise(F.lit("}")))
    return kept.select("_id", json.alias("json"))


EXPORT_COLUMNS = "_id string, page long, json string"


def _export(spark, rows: DataFrame, out: str) -> DataFrame:
    """Publish export messages page by page; a second call with the same ``out`` goes on where the first stopped."""
    def publish(pages: DataFrame, first: int) -> None:
        pages.write.mode("overwrite").partitionBy("page").parquet(f"{out}/topic=profiles_export/first_page={first}")

    export_pages(rows, out, publish, PAGE_SIZE)
    topic = f"{out}/topic=profiles_export"
    stored = spark.read.schema(EXPORT_COLUMNS).parquet(topic) if path_exists(spark, topic) else spark.createDataFrame([], EXPORT_COLUMNS)
    return stored.select("_id", "page", "json")


def paged_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Kept documents as JSON messages in pages of 10,000, published to an export topic.

    Given the folder ``out`` of an export that stopped, it goes on after the last finished page.
    """
    return _export(spark, _export_rows(spark, root), out or new_run_dir(spark, "export"))


def incremental_export_resume(spark: SparkSession, root: str) -> DataFrame:
    """Publish the documents after the last exported _id, with pages numbered from 0."""
    out = new_run_dir(spark, "export-resume")
    start_after(spark, out, CURSOR)
    return _export(spark, _export_rows(spark, root), out)


def sized_export(spark: SparkSession, root: str) -> DataFrame:
    """The whole collection in 16 parts of about equal size in bytes, and the manifest of the parts."""
    docs = _docs(spark, root).select("_id", "doc")
    return export_parts(docs, new_run_dir(spark, "sized-export"), 16, F.octet_length("doc"))


FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999
"""The first and last millisecond of the years 1 to 9999."""


def behaviour_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day and action in the histories of customers: how often it happened, and with how many customers.

    Elements without a whole number of milliseconds and a text as action are passed over.
    """
    history = _parsed(spark, root).select("_id", F.explode(D.elements(F.col("v"), "history")).alias("x"))
    ts, action = D.number_text(D.field_of(F.col("x"), "ts")), D.field_of(F.col("x"), "action")
    ms = F.when(ts.rlike(INTEGER), ts.try_cast("bigint"))
    acts = (history.select("_id", ms.alias("ms"), F.when(D.value_kind(action) == "string", D.text_of(action)).alias("action"))
            .where(F.col("ms").between(FIRST_MS, LAST_MS) & F.col("action").isNotNull()))
    return (acts.groupBy(F.to_date(F.timestamp_millis("ms")).alias("day"), "action", "_id").count()
            .groupBy("day", "action").agg(F.sum("count").alias("actions"), F.count("*").alias("customers")))


def extended_type_filter(spark: SparkSession, root: str) -> DataFrame:
    """Documents with an ObjectId between two hex literals, with the id's timestamp."""
    from sluice.functions.extended import object_id_time
    # Ids are stored as lower-case hex, which sorts like the ids themselves and is filtered in the scan.
    low, high = "6AE800000000000000000000".lower(), "6AEA00000000000000000000".lower()
    docs = _docs(spark, root)
    return (docs.where((F.col("_id") >= low) & (F.col("_id") < high))
            .select("_id", object_id_time(F.col("_id")).alias("oid_time")))
