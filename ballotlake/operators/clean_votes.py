"""Vote rows that can be counted, each once, and the reasons why others can't.

Joining ``results`` to dimension tables with repeated or differently written
keys multiplies or loses votes without a sign.  Here the dimensions are first
reduced to one row per key, so every distinct vote row meets at most one
municipality, region and party.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.functions.joins import checked_broadcast
from ballotlake.functions.text import normalize_key, strip_text
from ballotlake.schemas import RESULTS

RESULT_COLUMNS = RESULTS.fieldNames()
CLEAN_COLUMNS = ["year", "region_id", "region_name", "municipality_id", "municipality_name", "precinct_no",
                 "party_id", "party_name", "votes"]
CLEAN = "clean"


def region_names(regions: DataFrame) -> DataFrame:
    """``(region_id, region_name)``: each repaired code once, with its smallest name."""
    return (regions.groupBy(normalize_key(strip_text("region_id")).alias("region_id"))
            .agg(F.min(strip_text("region_name")).alias("region_name")))


def municipality_places(summaries: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per ``(year, municipality_id)`` with its name and region.

    Where summaries disagree the smallest non-empty name counts, and the smallest
    of the codes that ``regions`` has; both are null if there is none.
    """
    known = checked_broadcast(region_names(regions).withColumn("_known", F.lit(True)))
    name = strip_text("municipality_name")
    rows = summaries.select("year", "municipality_id", F.when(name != "", name).alias("municipality_name"),
                            normalize_key(strip_text("region_id")).alias("region_id"))
    return (rows.join(known, "region_id", "left").groupBy("year", "municipality_id").agg(
        F.min("municipality_name").alias("municipality_name"),
        # Each code has one name, so the smallest pair holds the smallest known code.
        F.min(F.when(F.col("_known"), F.struct("region_id", "region_name"))).alias("_region"))
        .select("year", "municipality_id", "municipality_name", "_region.region_id", "_region.region_name"))


def judge_votes(results: DataFrame, places: DataFrame, parties: DataFrame) -> DataFrame:
    """Every distinct results row with its names and a ``status``.

    ``status`` is ``clean`` or the first reason to reject the row: ``bad_votes``
    (null or negative), ``unknown_party``, ``unknown_municipality`` (not in
    ``places`` that year) or ``unknown_region``.
    """
    names = checked_broadcast(parties.select("party_id", "party_name"))
    joined = (results.select(*RESULT_COLUMNS).distinct()
              .join(names, "party_id", "left")
              .join(places.withColumn("_known", F.lit(True)), ["year", "municipality_id"], "left"))
    status = (F.when(F.col("votes").isNull() | (F.col("votes") < 0), "bad_votes")
              .when(F.col("party_name").isNull(), "unknown_party")
              .when(F.col("_known").isNull(), "unknown_municipality")
              .when(F.col("region_id").isNull(), "unknown_region").otherwise(CLEAN))
    return joined.select(*CLEAN_COLUMNS, status.alias("status"))


def clean_votes_by_party(results: DataFrame, places: DataFrame, parties: DataFrame) -> DataFrame:
    """Clean votes summed to ``(year, region_id, municipality_id, party_id, party_name, votes)``.

    Gives what summing the clean rows of ``judge_votes`` gives, but sums first:
    a large municipality shrinks to a row per party before it is joined.
    """
    names = checked_broadcast(parties.select("party_id", "party_name"))
    sums = (results.where(F.col("votes") >= 0).select(*RESULT_COLUMNS).distinct()
            .groupBy("year", "municipality_id", "party_id").agg(F.sum("votes").alias("votes")))
    located = places.where(F.col("region_id").isNotNull()).select("year", "municipality_id", "region_id")
    return (sums.join(names.where(F.col("party_name").isNotNull()), "party_id")
            .join(located, ["year", "municipality_id"])
            .select("year", "region_id", "municipality_id", "party_id", "party_name", "votes"))
