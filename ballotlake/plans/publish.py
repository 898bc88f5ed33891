"""Publishing one clean vote dataset for reporting tools."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.operators.clean_votes import CLEAN, CLEAN_COLUMNS, RESULT_COLUMNS, judge_votes, municipality_places
from ballotlake.plans.storage import materialize, output_dir


@dataclass
class PublishedVotes:
    clean: DataFrame       # the stored clean rows
    rejected: DataFrame    # the stored rejected results rows with their reason
    out_dir: str


def publish_clean_votes(spark: SparkSession, results: DataFrame, summaries: DataFrame, regions: DataFrame,
                        parties: DataFrame, out_dir: str | None = None) -> PublishedVotes:
    """Write every distinct results row once, clean and rejected rows in folders of their own.

    One pass writes ``<out_dir>/status=<status>/year=<year>``, so
    ``<out_dir>/status=clean`` is the table for reporting tools and the other
    folders hold the rows set aside, by reason.  ``out_dir`` must not exist yet.
    """
    root = output_dir(spark, out_dir, "publish_clean_votes")
    # Stored first, so that adaptive execution can split a large municipality in the join.
    places = materialize(spark, municipality_places(summaries, regions), "municipality_places")
    judge_votes(results, places, parties).write.mode("errorifexists").partitionBy("status", "year").parquet(root)
    return read_published(spark, root)


def read_published(spark: SparkSession, path: str) -> PublishedVotes:
    """The clean and the rejected rows that ``publish_clean_votes`` wrote to ``path``."""
    schema = ("region_id string, region_name string, municipality_id string, municipality_name string, "
              "precinct_no int, party_id bigint, party_name string, votes bigint, status string, year int")
    stored = spark.read.schema(schema).parquet(path)
    return PublishedVotes(stored.where(F.col("status") == CLEAN).select(*CLEAN_COLUMNS),
                          stored.where(F.col("status") != CLEAN).select(*RESULT_COLUMNS, F.col("status").alias("reason")),
                          path)
