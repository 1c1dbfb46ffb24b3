"""Corpus queries over the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billmesh.llm import (
    chat,
    decontamination,
    filter_audit,
    line_dedup,
    merge_transducer,
    packing,
    quality,
    ranked_search,
    secrets,
    set_join,
    token_counts,
    toxicity,
)
from billmesh.sources.tables import read_table
from billmesh.storage import new_workspace

CONTEXT_TOKENS = 2048


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"), CONTEXT_TOKENS
    )
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(checked, CONTEXT_TOKENS)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    counts = token_counts.token_counts(
        read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of at least 85 % common four-word shingles."""
    return set_join.similar_documents(read_table(spark, data_dir, "documents"), 4, 85, 100)


def _id_remainder(divisor: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the ids."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_id_remainder(5) != 0)
    scores = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels))
    return scores.select(
        "doc_id", (_id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of the ids."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_id_remainder(3) != 1)
    scores = quality.quality_scores(docs, quality.fit_quality(docs, labels))
    return scores.select(
        "doc_id", (_id_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the plain kinds, their digest, and all spans with linked parts."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))

    def plain(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    strong = F.filter("spans", lambda s: s.kind < len(secrets.STRONG))
    return found.select(
        "doc_id",
        *map(plain, secrets.STRONG),
        F.sha2(secrets.spans_text(strong), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, as it stands or with other values."""
    return decontamination.contaminated_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the later copies of line runs of fifty words or more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs, min_words=50)


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text, once for each of its speakers."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def filter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language, in each of their 120 orders."""
    docs = read_table(spark, data_dir, "documents")
    population = docs.select("doc_id", F.col("lang").alias("part"))
    return filter_audit.filter_interactions(population, filter_audit.failing_ids(docs), read_table(spark, data_dir, "labels"))


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids, and of the text decoded from them."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    path = new_workspace(spark, "token_ids")
    merge_transducer.encode_texts(read_table(spark, data_dir, "documents"), ranks).write.parquet(path)
    # From storage, so that an executor doesn't need workers for both directions at once.
    return merge_transducer.decode_ids(spark.read.parquet(path), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def best_documents_for_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark question."""
    return ranked_search.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)
