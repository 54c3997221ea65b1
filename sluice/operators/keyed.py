"""Keyed-store data as long tables: hashes, sorted sets, lists, sets, strings.

A dump holds one row per stored item: ``key, kind, field, pos, value, score``.
Hashes pivot to one row per key, sorted sets and lists are ranked per key, and
keyed tables are log-structured folders where the latest write per key wins.
Per-key rankings use a salted two-stage top-k, so a hot key is spread over many
tasks instead of one.
"""

from __future__ import annotations

import re
from urllib.parse import quote
import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_K_FAN_IN = 256


def glob_to_regex(glob: str) -> str:
    """Translate a key glob (``*``, ``?``, ``[...]``, ``[!...]``, ``\\x``) to an anchored regex."""
    out, i = [], 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "\\" and i + 1 < len(glob):
            i += 1
            out.append(re.escape(glob[i]))
        elif ch == "[":
            j = glob.find("]", i + 2 if i + 1 < len(glob) and glob[i + 1] in "!^" else i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1:j]
                neg = body[:1] in ("!", "^")
                body = body[1:] if neg else body
                body = body.replace("\\", "\\\\")
                out.append("[" + ("^" if neg else "") + body + "]")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    return r"(?s)\A" + "".join(out) + "(?!.)"


def keys_matching(dump: DataFrame, glob: str, kind: str | None = None) -> DataFrame:
    """Items whose key matches ``glob`` (whole key, case-sensitive), optionally of one kind."""
    prefix = re.match(r"^[^*?\[\\]*", glob).group(0)
    cond = F.col("key").rlike(glob_to_regex(glob))
    if prefix:
        cond = F.col("key").startswith(prefix) & cond
    if kind is not None:
        cond = (F.col("kind") == kind) & cond
    return dump.where(cond)


def hashes_to_rows(items: DataFrame, fields: list[str], id_col: str, prefix: str | None) -> DataFrame:
    """One row per hash key with one column per named field (NULL when absent).

    Keys that hold none of the fields give a row of NULLs.

    The field's latest write wins, and of several at the same time the last value in byte
    order.  With ``prefix`` the id is the key text after
    it; otherwise the whole key.  Each column is a conditional maximum, a
    partial aggregate, so a hash with many fields never sits in one task whole.
    """
    ident = (F.col("key").substr(F.lit(len(prefix) + 1), F.length("key")) if prefix is not None
             else F.col("key"))
    aggs = [F.max(F.when(F.col("field") == F.lit(f), F.struct("written_at", "value")))["value"].alias(f) for f in fields]
    return (items.where(F.col("kind") == "hash")
            .groupBy("key").agg(*aggs)
            .select(ident.alias(id_col), *fields))


def hashes_matching(dump: DataFrame, pattern: str, fields: list[str], id_col: str = "_id") -> DataFrame:
    """Turn hashes whose key matches ``pattern`` into rows.

    A single trailing ``*`` makes the key suffix the id; any other pattern keeps
    the whole key.
    """
    single_star = pattern.endswith("*") and pattern.count("*") == 1 and not re.search(r"[?\[]", pattern)
    prefix = pattern[:-1] if single_star else None
    return hashes_to_rows(keys_matching(dump, pattern, "hash"), fields, id_col, prefix)


def hash_tables(dump: DataFrame) -> DataFrame:
    """All hashes as rows of one table per key prefix, with the columns found in the data.

    ``table_name`` is the key's text before the first ':', ``_id`` the text after it.
    ``column_names`` are the table's field names in byte order, ``column_values`` the
    row's values in that order.  The latest write of a field wins, then the larger value.
    """
    items = dump.where((F.col("kind") == "hash") & F.contains("key", F.lit(":"))).select(
        F.substring_index("key", ":", 1).alias("table_name"), "key", "field", "value", "written_at")
    names = items.groupBy("table_name").agg(F.sort_array(F.collect_set("field")).alias("column_names"))
    latest = items.groupBy("table_name", "key", "field").agg(
        F.max(F.struct("written_at", "value"))["value"].alias("value"))
    rows = latest.groupBy("table_name", "key").agg(F.map_from_entries(F.collect_list(
        F.when(F.col("field").isNotNull(), F.struct("field", "value")))).alias("values"))
    return rows.join(names, "table_name").select(
        "table_name", F.col("key").substr(F.length("table_name") + 2, F.length("key")).alias("_id"), "column_names",
        F.transform("column_names", lambda name: F.try_element_at("values", name)).alias("column_values"))


def write_hash_tables(tables: DataFrame, path: str) -> None:
    """Write what ``hash_tables`` returned as one Parquet table per name, with string columns.

    Field names may differ in case only, so the writes are case-sensitive.
    """
    spark = tables.sparkSession
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        for name, columns in tables.select("table_name", "column_names").distinct().collect():
            (tables.where(F.col("table_name") == name)
             .select("_id", *[F.col("column_values")[i].alias(c) for i, c in enumerate(columns) if c != "_id"])
             .write.parquet(f"{path}/{quote(name, safe='')}"))
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def members(dump: DataFrame, kind: str) -> DataFrame:
    """Distinct members of sets or sorted sets: ``key, member, score``."""
    return (dump.where(F.col("kind") == kind)
            .groupBy("key", F.col("field").alias("member"))
            .agg(F.max_by("score", "written_at").alias("score")))


def list_items(dump: DataFrame) -> DataFrame:
    """Distinct list items: ``key, pos, value``."""
    return (dump.where(F.col("kind") == "list")
            .groupBy("key", "pos").agg(F.max_by("value", "written_at").alias("value")))


def top_k_per_key(frame: DataFrame, key: str, order: list[Column], k: int, rank_col: str = "_rank",
                  fan_in: int = TOP_K_FAN_IN) -> DataFrame:
    """The first ``k`` rows of each key by ``order`` (which must be total), 0-based rank.

    Ranking is staged so no window partition grows with a hot key: first
    within (key, input partition), a group bounded by the input split; then
    within (key, input partition mod ``fan_in``) over at most ``k`` survivors
    per split; finally within the key over at most ``k * fan_in`` rows.
    """
    staged = frame.withColumn("_part", F.spark_partition_id())
    for group in (F.col("_part"), F.col("_part") % fan_in):
        w = Window.partitionBy(F.col(key), group).orderBy(*order)
        staged = staged.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")
    w = Window.partitionBy(key).orderBy(*order)
    return (staged.drop("_part").withColumn(rank_col, F.row_number().over(w) - 1)
            .where(F.col(rank_col) < k))


def rank_range(zset: DataFrame, start: int, stop: int) -> DataFrame:
    """Members whose 0-based rank in their own set (by score, then member) lies in
    ``[start, stop]``; negative ranks count from the end.
    """
    sizes = zset.groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
    asc = [F.col("score").asc(), F.col("member").asc()]
    desc = [F.col("score").desc(), F.col("member").desc()]
    if start < 0 and stop < 0:
        top = top_k_per_key(zset, "key", desc, -start, "_back").join(sizes, "key")
        top = top.withColumn("rank", (F.col("_n") - 1 - F.col("_back")).cast("long"))
        return top.where(F.col("_back") >= -stop - 1).select("key", "member", "score", "rank")
    if start >= 0 and stop >= 0:
        top = top_k_per_key(zset, "key", asc, stop + 1, "rank")
        return top.where(F.col("rank") >= start).select("key", "member", "score",
                                                        F.col("rank").cast("long"))
    from sluice.operators.ordinals import ordinals
    ranked = ordinals(zset, ["key"], ["score", "member"], "rank").join(sizes, "key")
    lo = F.lit(start) if start >= 0 else F.col("_n") + start
    hi = F.lit(stop) if stop >= 0 else F.col("_n") + stop
    return ranked.where(F.col("rank").between(lo, hi)).select("key", "member", "score", "rank")


def capped(items: DataFrame, size: int) -> DataFrame:
    """Keep each list's ``size`` items with the largest positions (the newest)."""
    top = top_k_per_key(items, "key", [F.col("pos").desc()], size)
    return top.drop("_rank")


def expiry(dump: DataFrame, as_of) -> DataFrame:
    """Stamp ``expires_at`` (written_at + ttl seconds, NULL for ttl below 1 or NULL)
    and keep the items still alive at ``as_of``."""
    expires = F.when(F.col("ttl") >= 1, F.expr("timestampadd(SECOND, ttl, written_at)"))
    return (dump.withColumn("expires_at", expires)
            .where(F.col("expires_at").isNull() | (F.col("expires_at") > F.lit(as_of))))


# --- keyed tables ------------------------------------------------------------

SAVE_MODES = ("append", "overwrite", "errorifexists", "ignore")


def keyed_rows(frame: DataFrame, table: str, key_col: str | None, order: list[str] | None = None) -> DataFrame:
    """Rows keyed ``<table>:<key>`` (or a generated key), the latest per key by ``order``."""
    key = (F.concat(F.lit(f"{table}:"), F.col(key_col)) if key_col is not None
           else F.concat(F.lit(f"{table}:"), F.expr("uuid()")))
    keyed = frame.withColumn("key", key)
    if not order:
        return keyed
    rest = [c for c in keyed.columns if c != "key"]
    return (keyed.groupBy("key").agg(F.max_by(F.struct(*rest), F.struct(*[F.col(o) for o in order])).alias("_w"))
            .select("key", *[F.col(f"_w.{c}").alias(c) for c in rest]))


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def save_keyed_table(keyed: DataFrame, path: str, mode: str = "append") -> None:
    """Store keyed rows as a log-structured table: each write adds a batch.

    ``append`` adds a batch whose rows replace earlier rows with the same key;
    ``overwrite`` replaces the whole table; ``errorifexists`` fails and
    ``ignore`` does nothing when the table exists.
    """
    mode = mode.lower()
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    spark = keyed.sparkSession
    exists = _exists(spark, path)
    if exists and mode == "errorifexists":
        raise FileExistsError(f"keyed table {path} already exists")
    if exists and mode == "ignore":
        return
    batch = time.time_ns()
    out = keyed.withColumn("_batch", F.lit(batch))
    out.write.mode("overwrite" if mode == "overwrite" else "append").parquet(path)


def read_keyed_table(spark, path: str) -> DataFrame:
    """The current rows of a keyed table: the latest batch's row per key."""
    log = spark.read.parquet(path)
    rest = [c for c in log.columns if c not in ("key", "_batch")]
    return (log.groupBy("key").agg(F.max_by(F.struct(*rest), F.col("_batch")).alias("_w"))
            .select("key", *[F.col(f"_w.{c}").alias(c) for c in rest]))


