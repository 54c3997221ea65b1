"""Ready-made jobs over a folder of tables, one per operator of this package."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.chat import format_chats, read_loss_text, read_turns
from sluice.llm.clusters import cluster_vectors
from sluice.llm.decontamination import remove_leaks
from sluice.llm.licenses import find_licenses, known_licenses
from sluice.llm.main_text import extract_main_text
from sluice.llm.manifest import check_manifest
from sluice.llm.mixing import mixing_order
from sluice.llm.near_duplicates import near_duplicate_groups
from sluice.llm.nearest import nearest_vectors
from sluice.llm.packing import pack_documents
from sluice.llm.quality import quality_verdicts
from sluice.llm.repeats import remove_repeats
from sluice.llm.tables import store
from sluice.llm.token_counts import count_tokens
from sluice.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def one_line(text: Column) -> Column:
    """The words of a text joined by single spaces."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, then reads turns and trained text back and fingerprints them.

    ``turns`` has ``conv_id, turn, role, text``.
    """
    chats = format_chats(turns.select("conv_id", "turn", "role", "text"), content_col="text")
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (chats.select("conversation", "formatted", read_turns(F.col("formatted")).alias("turns"),
                         read_loss_text(F.col("segments")).alias("loss"))
            .select(F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Known licences that documents are, or that they have a notice of."""
    found = find_licenses(read_table(spark, root, "documents"), known_licenses(spark))
    return found.withColumnRenamed("doc", "doc_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))


def token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Words and unigram tokens of each document, to size a training run."""
    counts = count_tokens(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))
    return counts.withColumnRenamed("doc", "doc_id")


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where the tokens of each document lie in training sequences of 2048 tokens."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))
    return pieces.select(F.col("doc").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    found = nearest_vectors(read_table(spark, root, "embeddings"), "id % 20 = 0")
    return found.withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The place of each document in a mix that gives small sources more than their share."""
    return mixing_order(read_table(spark, root, "documents")).withColumnRenamed("doc", "doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    rated = quality_verdicts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return rated.select(F.col("doc").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps once passages of 50 words that an earlier one has are removed."""
    kept = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(one_line(F.col("text")), 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each embedding, how tight its cluster is, and a digest of the centroid."""
    first = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256)
    found, centroids = cluster_vectors(read_table(spark, root, "embeddings"), first)
    found = store(found, "clusters")
    digests = [(i, sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    clusters = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = (clusters.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
              .join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster"))
    return found.join(F.broadcast(totals), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Digests and proofs of each document, checked against a copy where every other one may have lost its line breaks."""
    text = F.col("text")
    damaged = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    checked = check_manifest(read_table(spark, root, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], {"text": damaged})
    return checked.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"),
                          F.col("found_root").alias("folded_root"), (F.col("found_root") == F.col("root")).alias("verified"))


def leaked_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document come from test items, and from which."""
    cleaned = remove_leaks(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    return cleaned.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
