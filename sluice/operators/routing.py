"""Regex routing of messages between topics.

All routes are evaluated in one pass over the source records: each record gets
the array of routes it matches and is exploded into one copy per match.  There
is no shuffle and no per-route rescan, and routes never chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regex_filter(records: DataFrame, pattern: str, column: str = "value") -> DataFrame:
    """Keep records whose value contains a match of a Java regex, anywhere.

    The whole value is searched, embedded newlines included, with the pattern's
    own flags.  NULL values never match.
    """
    return records.where(F.coalesce(F.col(column).rlike(pattern), F.lit(False)))


def route(records: DataFrame, routes: list[dict], keep: tuple[str, ...] = ()) -> DataFrame:
    """Copy each record once for every route whose source topic and regex it matches.

    ``routes`` are the rows of a small route spec (route, source_topic, regex,
    target_topic), read once per run and folded into literal expressions.
    Output keeps key and value unchanged plus the source coordinates and the
    ``keep`` columns.
    """
    routes = sorted(routes, key=lambda r: r["route"])
    if not routes:
        none = F.lit(None).cast("string")
        return records.where("false").select(none.alias("route"), none.alias("target_topic"), "key", "value",
                                             F.col("topic").alias("source_topic"), "partition", "offset", *keep)
    hits = [
        F.when((F.col("topic") == F.lit(r["source_topic"]))
               & F.coalesce(F.col("value").rlike(r["regex"]), F.lit(False)),
               F.struct(F.lit(r["route"]).alias("route"), F.lit(r["target_topic"]).alias("target_topic")))
        for r in routes]
    sources = sorted({r["source_topic"] for r in routes})
    return (records.where(F.col("topic").isin(sources))
            .select("*", F.explode(F.array_compact(F.array(*hits))).alias("hit"))
            .select(F.col("hit.route").alias("route"), F.col("hit.target_topic").alias("target_topic"),
                    "key", "value", F.col("topic").alias("source_topic"), "partition", "offset", *keep))


def publish_frame(routed: DataFrame) -> DataFrame:
    """Records to publish: topic, key and value, one per routed row."""
    return routed.select(F.col("target_topic").alias("topic"), "key", "value")


def write_topics(frame: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Publish ``topic, key, value`` rows: one destination per topic.

    With ``fmt='kafka'`` the frame goes to the brokers (each row to its own
    ``topic``); with a file format each topic gets its own folder.
    """
    if fmt == "kafka":
        frame.select("topic", "key", "value").write.format("kafka").options(**(options or {})).save()
        return
    frame.write.mode("append").partitionBy("topic").format(fmt).options(**(options or {})).save(path)
