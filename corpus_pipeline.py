"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents.  All stages but
the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm import line_dedup, mixing, near_duplicates, packing, quality_model
from ballotlake.llm.queries import table, vocabulary
from ballotlake.plans.storage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality model does not hold for junk."""
    net = quality_model.fit(docs, table(spark, base_dir, "labels"))
    return quality_model.score_documents(docs, net).where("quality_score >= 0.5").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without repeated lines; those of which nothing is left go.

    One that would lose over half of its text may be a near copy.  It stays whole, so
    that the next stage can tell, instead of leaving a shred that resembles nothing.
    """
    done = line_dedup.deduplicate_lines(spark, docs, most_lost=0.5)
    left = done.where("n_removed = 0 OR text <> ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of every group of near duplicates, and all that have none."""
    groups = near_duplicates.near_duplicate_groups(spark, docs)
    return docs.join(groups.where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for, in random order."""
    return mixing.mix_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids cut and packed into sequences of 2048."""
    return packing.pack_documents(docs, vocabulary())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base_dir``."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
