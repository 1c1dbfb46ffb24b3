"""Clean a document table and pack it into training sequences.

Each stage reads what the one before it kept, as Parquet, and keeps the columns
of ``documents``; the last one returns where each piece of a document lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billmesh.llm import decontamination, line_dedup, packing, set_join, toxicity
from billmesh.llm.queries import CONTEXT_TOKENS, tokenizer_path
from billmesh.sources.tables import read_table
from billmesh.storage import new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on all labels, finds clean."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.clean_documents(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of line runs; those of which nothing is left go."""
    kept = line_dedup.dedup_lines(docs, min_words=50).where("removed_lines = 0 OR text != ''")
    changed = F.col("removed_lines") > 0
    n_chars = F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", n_chars).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    groups = set_join.similar_documents(docs, width=5, numerator=80, denominator=100)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no question of the benchmark, under any values."""
    leaks = decontamination.contaminated_documents(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document's pieces in sequences of 2048 tokens."""
    pieces = packing.token_pieces(docs, tokenizer_path("byte_bpe_50k.tiktoken"), CONTEXT_TOKENS).drop("ids")
    return packing.pack(pieces, CONTEXT_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    workspace = new_workspace(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{workspace}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
