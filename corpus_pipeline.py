"""From raw documents to packed training sequences, one stage after the other.

Every stage is a function of the session, the documents it is given and the folder of
tables; what it returns is written and read again before the next stage.  The first stage
gives every document an id of its own, on which the later ones rely.

Documents with null or empty texts fail the quality rules.  Empty tables pass through all stages.
Columns beside those of ``documents`` stay as they are until the last stage; the names
``n_words`` and ``n_removed`` are taken by the third.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.jobs import tokenizer_file
from sluice.llm.mixing import in_mixing_order, mixing_order
from sluice.llm.near_duplicates import near_duplicate_groups
from sluice.llm.packing import pack_documents, stored_place
from sluice.llm.quality import quality_verdicts
from sluice.llm.repeats import remove_repeats
from sluice.llm.tables import store
from sluice.sources.tables import read_table


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with an id of its own for every different row, and no null ids.

    Of different rows with the same ``doc_id`` the smallest by its other columns keeps it.  The others,
    and rows without an id, get a large one that follows from their content, so they come
    after the rest where the first of several documents is kept.  Exact repeats of a row count once.
    """
    others = [c for c in docs.columns if c != "doc_id"]
    made = F.shiftrightunsigned(F.xxhash64(*docs.columns), 2) + F.lit(1 << 62)
    repeated = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id")
    same = docs["doc_id"].eqNullSafe(repeated["doc_id"])
    rows = docs.join(repeated, same, "left_semi").distinct()
    first = rows.groupBy("doc_id").agg(F.min(F.struct(*others)).alias("first"))
    r, f = rows.withColumn("made", made).alias("r"), first.alias("f")
    keeps = F.col("r.doc_id").isNotNull() & F.struct(*[F.col(f"r.{c}") for c in others]).eqNullSafe(F.col("f.first"))
    renamed = r.join(f, F.col("r.doc_id").eqNullSafe(F.col("f.doc_id"))).select(
        *[F.when(keeps, F.col("r.doc_id")).otherwise(F.col("r.made")).alias(c) if c == "doc_id" else F.col(f"r.{c}") for c in docs.columns])
    return docs.join(repeated, same, "left_anti").unionByName(renamed)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, each with an id of its own."""
    docs = store(with_own_ids(docs), "documents")
    kept = quality_verdicts(docs, read_table(spark, sf_dir, "labels")).where("kept").select(F.col("doc").alias("doc_id"))
    return docs.join(kept, "doc_id", "left_semi")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    first = near_duplicate_groups(docs).where("doc = component").select(F.col("doc").alias("doc_id"))
    return docs.join(first, "doc_id", "left_semi")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; ``n_chars`` follows the new text."""
    return (remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents in an order that mixes their sources by target weight."""
    return in_mixing_order(docs, mixing_order(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents and their token ids, placed in training sequences in the order in which ``docs`` is stored."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), place=stored_place(docs))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", without_repeated_passages),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed training sequences from the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
