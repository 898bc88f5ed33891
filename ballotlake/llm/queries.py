"""The corpus jobs over a folder of tables: one function ``(spark, base_dir) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm import (
    collocations, filter_audit, license_scan, line_dedup, mixing, near_duplicates, packing, page_text, quality_model,
    quality_rules, vector_search)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, less the lines that an earlier line repeats or nearly repeats."""
    return line_dedup.deduplicate_lines(spark, table(spark, base_dir, "documents"))


def packed_pieces(spark: SparkSession, base_dir: str, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, base_dir, "documents"), vocabulary(), capacity)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def mixed_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of each document, beside its source's size and target."""
    rows, _ = mixing.mixing_plan(spark, table(spark, base_dir, "documents"))
    return rows.select("doc_id", "size", "source_size", "target", "taken", "source", "shards")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(spark, table(spark, base_dir, "documents"), size=4, percent=80)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality probability for each document, learned from the labels that are not held out."""
    docs = table(spark, base_dir, "documents")
    net = quality_model.fit(docs, table(spark, base_dir, "labels"))
    scored = quality_model.score_documents(docs.select("doc_id", "text"), net)
    return scored.select("doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return vector_search.nearest_neighbours(spark, table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_by_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether the quality rules keep it."""
    return quality_rules.judge(spark, table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every stored page."""
    return page_text.extract_main_text(spark, table(spark, base_dir, "pages"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every license notice in the documents, with its place and coverage."""
    return license_scan.scan_licenses(table(spark, base_dir, "documents"))


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best phrases of two and three words in each language of the documents."""
    return collocations.collocations(spark, table(spark, base_dir, "documents"))


def filter_removals(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five text filters removes from the documents, in every order of the filters."""
    return filter_audit.audit_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
